from datetime import date

import pytest

from flightops.jobs import incremental
from flightops.operators.marts import build_kpi_mart
from flightops.operators.sketches import estimate_distinct_aircraft
from flightops.sources import tables
from tests import build
from tests.compare import assert_same_rows, list_data_files, collect_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def facts(warehouse):
    table = warehouse.table(tables.FLIGHTS)
    table.replace(
        build.flights(dict(flightdate=JANUARY), *[dict(flightdate=FEBRUARY)] * 3)
    )
    return table


def test_reload_overwrites_only_month_partitions_present_in_input(warehouse, facts):
    january_files = list_data_files(facts.folder / "yyyymm=202401")
    raw_df = build.raw(
        dict(flightdate="2024-02-29", depdel15="1"),
        dict(flightdate="2024-03-01"),
        dict(flightdate=None),
    )
    first_run_report = [
        (JANUARY, "kept", 1, 1, 0),
        (FEBRUARY, "replaced", 3, 1, 1),
        (MARCH, "added", 0, 1, 0),
    ]
    rerun_report = [
        (JANUARY, "kept", 1, 1, 0),
        (FEBRUARY, "replaced", 1, 1, 1),
        (MARCH, "replaced", 1, 1, 0),
    ]
    for expected_report in (first_run_report, rerun_report):
        assert_same_rows(incremental.reload_months(raw_df, warehouse), expected_report)
    assert january_files and january_files <= list_data_files(facts.folder)


def test_explicit_months_prevent_late_record_from_overwriting_its_partition(
    warehouse, facts
):
    raw_df = build.raw(dict(flightdate="2024-02-29"), dict(flightdate="2024-03-01"))
    incremental.reload_months(raw_df, warehouse, [202403])
    assert dict(collect_rows(facts.read().groupBy("flightdate").count())) == {
        JANUARY: 1,
        FEBRUARY: 3,
        MARCH: 1,
    }


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_latest_report_regardless_of_file_arrival_order(warehouse, order):
    september, october = (
        dict(source_file=f"2024/2024_{month}.csv") for month in (9, 10)
    )
    batches = [
        [
            september | dict(arrdelay="99"),
            september | dict(flight_number="2", arrdelay=None),
        ],
        [
            october | dict(arrdelay=arr_delay, depdelay=dep_delay)
            for arr_delay, dep_delay in ("51", "52", "x9")
        ],
    ]
    for index in order:
        incremental.upsert_flight_reports(build.raw(*batches[index]), warehouse)
    latest_reports = warehouse.read(tables.FLIGHT_REPORTS).select(
        "flight_number", "file_month", "arrdelay", "depdelay"
    )
    assert_same_rows(
        latest_reports, [("100", 202410, 5.0, 2.0), ("2", 202409, None, 0.0)]
    )


def test_merged_route_mart_matches_full_recomputation(warehouse):
    initial_rows = [dict(depdelay=1), dict(origin=None, depdelay=None)]
    corrected_rows = [
        dict(depdelay=2, depdel15=1),
        dict(depdelay=2),
        dict(origin=None, cancelled=1),
    ]
    for period, rows in (
        (2023, initial_rows),
        (2024, [dict(dest="WRONG")]),
        (2024, corrected_rows),
    ):
        incremental.merge_route_period(build.flights(*rows), period, warehouse)
    assert_same_rows(
        warehouse.read(tables.AGG_ROUTE),
        build_kpi_mart(build.flights(*initial_rows, *corrected_rows), "agg_route"),
    )


def test_sketch_update_is_idempotent_per_source_file(warehouse):
    for source_file in ("a.csv", "b.csv", "a.csv"):
        raw_df = build.raw(
            dict(source_file=source_file),
            dict(source_file=source_file, tail_number=source_file),
        )
        incremental.update_aircraft_sketches(raw_df, warehouse)
    assert collect_rows(
        estimate_distinct_aircraft(warehouse.read(tables.AIRCRAFT_SKETCHES))
    ) == [("AAA", 4, 2, 3)]
