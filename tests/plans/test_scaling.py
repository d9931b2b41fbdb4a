"""Query plan tests for the scans and shuffles that determine each report's cost on a cluster."""

import re

import pytest
from flightops.operators.dashboards import build_totals_dashboard
from flightops.operators.marts import compute_mart_metrics
from flightops.plans.catalog import REPORTS
from flightops.sources.tables import FLIGHTS, FLIGHTS_LIVE
from flightops.sources.warehouse import read_table
from tests.build import write_raw_csv
from tests.compare import get_physical_plan

JIT_METHOD_SIZE_LIMIT = 8_000


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_mart_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample
):
    mart_df = REPORTS["agg_airline"](spark, sample)
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(mart_df, "formatted")
    )
    assert (
        re.findall(r"(\w+):", read_schema)
        == "reporting_airline depdelay depdel15 arrdelay cancelled diverted".split()
    )
    _, before_shuffle = get_physical_plan(mart_df).split("Exchange")
    assert "partial_count" in before_shuffle


def test_all_marts_share_single_scan(spark, sample):
    assert (
        get_physical_plan(
            compute_mart_metrics(read_table(spark, sample, FLIGHTS))
        ).count("FileScan")
        == 1
    )


def test_operations_dashboard_charts_share_single_scan(spark, sample):
    assert (
        get_executed_plan(
            build_totals_dashboard(read_table(spark, sample, FLIGHTS_LIVE)).points
        ).count("FileScan")
        == 1
    )


def test_itinerary_outlook_scans_predictions_only_for_aggregates(spark, sample):
    assert "delay_probability" not in get_executed_plan(
        REPORTS["itinerary_outlook"](spark, sample)
    )


def test_audit_shuffles_on_digest_instead_of_raw_columns(spark, sample):
    (shuffle_keys,) = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(REPORTS["flight_consistency_audit"](spark, sample)),
    )
    assert shuffle_keys.count("#") == 2 and "origin" not in shuffle_keys


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("live_dashboard_recent", 2),
        ("live_headline_metrics", 1),
        ("outlook_overview", 2),
        ("check_row_count", 1),
        ("delay_kpi_cube", 1),
    ],
)
def test_each_table_is_scanned_once(spark, sample, name, tables):
    assert get_executed_plan(REPORTS[name](spark, sample)).count("FileScan") == tables


@pytest.mark.parametrize(
    "name", ["delay_alert", "live_dashboard_recent", "live_latest_events"]
)
def test_time_filter_is_pushed_down_to_scan(spark, sample, name):
    plan = get_physical_plan(REPORTS[name](spark, sample), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time", plan)


def test_latest_events_avoids_global_sort(spark, sample):
    plan = get_physical_plan(REPORTS["live_latest_events"](spark, sample))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["itinerary_outlook", "day_curve", "segment_stats", "enrich_flights"]
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, rough, configure, tmp_path, name
):
    for table in ("flights", "airlines", "predictions", "outlook_requests"):
        spark.read.parquet(f"{rough}/{table}.parquet").repartition(3).write.parquet(
            str(tmp_path / table)
        )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        }
    )
    plan = get_executed_plan(REPORTS[name](spark, str(tmp_path)))
    assert "skew=true" in plan and "BroadcastExchange" not in plan
