from pyspark.sql import functions as F

from flightops.operators.enrichment import build_airport_directory, enrich_flights
from flightops.operators.kpis import (
    aggregate_kpi_counters,
    compute_delay_kpis,
    build_kpi_cube,
    compute_kpis_from_counters,
)
from flightops.operators.marts import (
    MART_KEYS,
    build_cause_mart,
    aggregate_delay_causes,
    build_kpi_mart,
    compute_mart_metrics,
    split_marts,
)
from tests import build
from tests.compare import assert_same_rows, collect_rows

SAMPLE_FLIGHTS = (
    dict(depdelay=30, depdel15=1, arrdelay=20, carrierdelay=15, nasdelay=5),
    dict(depdelay=40, depdel15=1, arrdelay=None, cancelled=1),
    dict(depdelay=-5, arrdelay=-10, origincityname="Alfa, AL", month=7),
    dict(
        reporting_airline=None,
        origin=None,
        dest=None,
        deptimeblk="xx",
        year=None,
        month=None,
        dayofweek=None,
    ),
    dict(
        reporting_airline="aa",
        dest="AAA",
        deptimeblk=None,
        dayofweek=9,
        diverted=1,
        weatherdelay=20,
    ),
)


def test_computes_delay_kpis():
    assert collect_rows(compute_delay_kpis(build.flights(*SAMPLE_FLIGHTS[:3]))) == [
        (3, 1, 2, 21.67, 5.0, 100.0, 33.33)
    ]


def test_delay_rate_can_exceed_100_and_is_null_without_operated_flights():
    delayed = dict(depdel15=1)
    flights_df = build.flights(
        delayed, delayed | dict(diverted=1), delayed | dict(origin="ZZZ", cancelled=1)
    )
    assert_same_rows(
        compute_delay_kpis(flights_df, "origin").select("origin", "delay_rate"),
        [("AAA", 200.0), ("ZZZ", None)],
    )


def test_kpis_round_half_away_from_zero():
    flights_df = build.flights(dict(depdelay=1, arrdelay=-1), *[{}] * 7)
    assert collect_rows(
        compute_delay_kpis(flights_df).select("avg_dep_delay", "avg_arr_delay")
    ) == [(0.13, -0.13)]


def test_finer_grain_counters_roll_up_to_same_kpis():
    flights_df = build.flights(*SAMPLE_FLIGHTS)
    rollup_df = compute_kpis_from_counters(
        aggregate_kpi_counters(flights_df, "origin", "month", "cancellationcode"),
        "origin",
    )
    assert_same_rows(rollup_df, compute_delay_kpis(flights_df, "origin"))


def test_single_pass_marts_match_individually_built_marts():
    flights_df = build.flights(*SAMPLE_FLIGHTS)
    marts = split_marts(compute_mart_metrics(flights_df).cache())
    for name in MART_KEYS:
        assert_same_rows(marts[name], build_kpi_mart(flights_df, name))
    assert_same_rows(marts["agg_delay_cause"], build_cause_mart(flights_df))


def test_each_cube_level_counts_all_flights():
    cube_df = build_kpi_cube(build.flights(*SAMPLE_FLIGHTS), "origin", "month")
    totals_df = cube_df.groupBy("level").agg(F.sum("total_flights"), F.count("*"))
    assert_same_rows(
        totals_df,
        [("all", 5, 1), ("origin", 5, 2), ("month", 5, 3), ("origin+month", 5, 3)],
    )


def test_cause_shares_round_half_to_even():
    causes_df = aggregate_delay_causes(
        build.flights(dict(carrierdelay=1, nasdelay=0), dict(weatherdelay=799))
    )
    assert collect_rows(causes_df)[:3] == [
        ("Carrier", 1, 1.0, 0.12),
        ("Weather", 1, 799.0, 99.88),
        ("NAS", 0, 0.0, 0.0),
    ]


def test_cause_mart_lists_all_causes_with_null_shares_without_delay_minutes():
    causes = ("Carrier", "Weather", "NAS", "Security", "Late Aircraft")
    assert collect_rows(build_cause_mart(build.flights({}))) == [
        (cause, 0.0, None) for cause in causes
    ]


def test_unmatched_airline_label_falls_back_to_code():
    flights_df = build.flights(
        {}, dict(reporting_airline="aa"), dict(reporting_airline=None)
    )
    labels_df = enrich_flights(
        flights_df, build.make_airlines_df(AA="Alpha Air")
    ).select("airline_label")
    assert_same_rows(labels_df, [("Alpha Air (AA)",), ("aa (aa)",), (None,)])


def test_airport_directory_uses_most_frequent_city_name():
    flights_df = build.flights(
        {},
        dict(origin=" aaa", dest=" ", flightdate=build.make_date(3)),
        dict(origincityname="Alfa, AL", dest="CCC", destcityname=None),
    )
    assert_same_rows(
        build_airport_directory(flights_df),
        [
            ("AAA", "Alpha, AL", "AL", 2, 3, build.MONDAY, build.make_date(3)),
            ("BBB", "Beta, BE", "BE", 1, 1, build.MONDAY, build.MONDAY),
            ("CCC", None, None, 0, 1, build.MONDAY, build.MONDAY),
        ],
    )
