from flightops import schemas
from flightops.operators.cleaning import clean_flights, flight_reports
from tests import build
from tests.compare import assert_same_rows, collect_rows


def test_casts_raw_row_to_flight_schema():
    cleaned_df = clean_flights(build.raw({}))
    assert cleaned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.FLIGHT_SCHEMA
    ]
    assert_same_rows(cleaned_df, build.flights({}))


def test_missing_flags_get_defaults_and_missing_delays_stay_null():
    # The invalid values are synthetic.
    raw_df = build.raw(
        dict(
            cancelled="x",
            diverted=None,
            cancellationcode=None,
            depdelay="NaN",
            arrdelay="",
            origin="",
        )
    )
    assert_same_rows(
        clean_flights(raw_df),
        build.flights(dict(depdelay=None, arrdelay=None, origin=None)),
    )


def test_preserves_text_and_calendar_fields():
    raw_df = build.raw(
        dict(reporting_airline=" aa", dayofweek="9", origincityname='São "P", X')
    )
    expected_df = build.flights(
        dict(reporting_airline=" aa", dayofweek=9, origincityname='São "P", X')
    )
    assert_same_rows(clean_flights(raw_df), expected_df)


def test_drops_only_rows_with_unparseable_dates():
    raw_df = build.raw({}, {}, dict(flightdate="2024-02-30"), dict(flightdate=None))
    assert_same_rows(clean_flights(raw_df), build.flights({}, {}))


def test_report_requires_complete_key_and_monthly_source_file():
    raw_df = build.raw(
        dict(source_file="old/2025_03.csv", arrdelay=" 7 "),
        dict(source_file="notes.csv"),
        dict(flight_number=""),
        dict(origin=None),
    )
    assert collect_rows(flight_reports(raw_df)) == [
        (build.MONDAY, "AA", "100", "AAA", 202503, 0.0, 7.0)
    ]
