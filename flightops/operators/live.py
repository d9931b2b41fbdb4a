"""Queries for the live dashboard, one function per panel.

``scope`` is a filter on ``event_time`` from ``functions.clock`` (``in_trailing_window`` or
``in_range``), or None for all rows. Rates are rounded half to even and are null if the denominator is zero.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import sum_counters, percent
from flightops.functions.clock import format_interval, in_trailing_window
from flightops.functions.flights import ON_TIME, arrived_late, display_status
from flightops.operators.events import delay_rate_from_counters

SHORT_WINDOW = timedelta(minutes=5)
LONG_WINDOW = timedelta(minutes=30)
VOLUME_BUCKET = timedelta(seconds=10)

LATEST_EVENT_COLUMNS = (
    "event_time",
    "airline",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "delay_category",
)


def live_counter_exprs() -> dict[str, Column]:
    """Return additive aggregate expressions over live flights. Spark prunes those that no selected metric uses."""
    not_cancelled = F.col("cancelled") == 0
    return {
        "flights": F.count("*"),
        "not_cancelled": F.count_if(not_cancelled),
        "not_on_time": F.count_if(not_cancelled & (F.col("delay_category") != ON_TIME)),
        "delayed_flights": F.count_if(arrived_late("arr_delay")),
        "cancelled_flights": F.count_if(F.col("cancelled") == 1),
        "arr_delay_minutes": F.sum("arr_delay"),
        "arr_delay_reports": F.count("arr_delay"),
    }


def with_live_metrics(counters: DataFrame) -> DataFrame:
    return counters.withColumns(
        {
            "delay_rate": F.bround(percent("not_on_time", "not_cancelled"), 1),
            "cancellation_rate": F.bround(percent("cancelled_flights", "flights"), 2),
            "avg_arr_delay": F.bround(
                F.try_divide("arr_delay_minutes", "arr_delay_reports"), 2
            ),
        }
    )


def aggregate_live_metrics(
    live_df: DataFrame, *keys: Column | str, scope: Column | None = None
) -> DataFrame:
    """Compute the live counters and metrics by ``keys`` for the rows matching ``scope``."""
    counters = [counter.alias(name) for name, counter in live_counter_exprs().items()]
    return with_live_metrics(
        _filter_by_scope(live_df, scope).groupBy(*keys).agg(*counters)
    )


def status_column() -> Column:
    return display_status("cancelled", "delay_category").alias("status")


def count_live_flights(live_df: DataFrame, scope: Column | None = None) -> DataFrame:
    return aggregate_live_metrics(live_df, scope=scope).select("flights")


def compute_delay_rate(live_df: DataFrame, scope: Column | None = None) -> DataFrame:
    """Compute the percentage of non-cancelled flights whose status is not on time."""
    return aggregate_live_metrics(live_df, scope=scope).select("delay_rate")


def count_delayed_flights(live_df: DataFrame, scope: Column | None = None) -> DataFrame:
    """Count flights that arrived more than 15 minutes late."""
    return aggregate_live_metrics(live_df, scope=scope).select("delayed_flights")


def compute_cancel_rate(live_df: DataFrame, scope: Column | None = None) -> DataFrame:
    return aggregate_live_metrics(live_df, scope=scope).select("cancellation_rate")


def count_flights_by_status(
    live_df: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Count flights per status, sorted by count descending."""
    return _order_by_metric(
        aggregate_live_metrics(live_df, status_column(), scope=scope),
        "status",
        "flights",
    )


def rank_airlines_by_avg_delay(
    live_df: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Rank airlines that reported an arrival delay by their average in minutes, highest first."""
    reported_df = live_df.filter(
        (F.col("airline") != "") & F.col("arr_delay").isNotNull()
    )
    return _order_by_metric(
        aggregate_live_metrics(reported_df, "airline", scope=scope),
        "airline",
        "avg_arr_delay",
    )


def rank_airlines_by_cancel_rate(
    live_df: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Rank airlines by the percentage of their flights that were cancelled, highest first."""
    with_airline_df = live_df.filter(F.col("airline") != "")
    return _order_by_metric(
        aggregate_live_metrics(with_airline_df, "airline", scope=scope),
        "airline",
        "cancellation_rate",
    )


def compute_airline_delay_rates(
    stats: DataFrame,
    now: datetime | None = None,
    window_duration: timedelta = LONG_WINDOW,
) -> DataFrame:
    """Compute each airline's delay rate over the trailing ``window_duration``, using only the stored counters."""
    recent_df = stats.filter(in_trailing_window(window_duration, now, "batch_time"))
    totals_df = recent_df.groupBy("airline").agg(
        *sum_counters(["flights", "delayed_flights"])
    )
    return totals_df.select("airline", delay_rate_from_counters().alias("delay_rate"))


def rank_airlines_by_delay_rate(
    stats: DataFrame,
    now: datetime | None = None,
    window_duration: timedelta = LONG_WINDOW,
) -> DataFrame:
    """Return ``compute_airline_delay_rates`` sorted by delay rate, highest first."""
    return _order_by_metric(
        compute_airline_delay_rates(stats, now, window_duration),
        "airline",
        "delay_rate",
    )


def count_flights_by_bucket(
    live_df: DataFrame, bucket: timedelta = VOLUME_BUCKET
) -> DataFrame:
    """Count flights per non-empty epoch-aligned bucket, in batch or streaming. ``time`` is the bucket start."""
    counts = live_df.groupBy(F.window("event_time", format_interval(bucket))).agg(
        F.count("*").alias("flights")
    )
    return counts.select(F.col("window.start").alias("time"), "flights")


def compute_volume_series(
    live_df: DataFrame, scope: Column | None = None, bucket: timedelta = VOLUME_BUCKET
) -> DataFrame:
    """Return ``count_flights_by_bucket`` for the rows matching ``scope``, sorted by time."""
    return count_flights_by_bucket(_filter_by_scope(live_df, scope), bucket).orderBy(
        "time"
    )


def airline_delay_windows(
    live_df: DataFrame, window_duration: timedelta, slide_duration: timedelta
) -> DataFrame:
    """Compute each airline's delay rate over sliding windows, in batch or streaming."""
    window = F.window(
        "event_time", format_interval(window_duration), format_interval(slide_duration)
    )
    counters = live_counter_exprs()
    return (
        live_df.filter(F.col("cancelled") == 0)
        .groupBy(window, "airline")
        .agg(
            counters["flights"].alias("flights"),
            counters["not_on_time"].alias("delayed"),
        )
        .select(
            F.col("window.end").alias("window_end"), "airline", "flights", "delayed"
        )
        .withColumn("delay_rate", F.bround(percent("delayed", "flights"), 1))
    )


def live_latest_events(
    live_df: DataFrame, scope: Column | None = None, count: int = 50
) -> DataFrame:
    """Return the latest ``count`` events. The remaining columns break ties, so the result is deterministic."""
    time_col, *tiebreaker_cols = LATEST_EVENT_COLUMNS
    sort_order = [F.desc(time_col), *map(F.asc_nulls_last, tiebreaker_cols)]
    return (
        _filter_by_scope(live_df, scope)
        .select(*LATEST_EVENT_COLUMNS)
        .orderBy(*sort_order)
        .limit(count)
    )


def _filter_by_scope(live_df: DataFrame, scope: Column | None) -> DataFrame:
    return live_df if scope is None else live_df.filter(scope)


def _order_by_metric(metrics_df: DataFrame, key: str, metric: str) -> DataFrame:
    return metrics_df.select(key, metric).orderBy(F.desc_nulls_last(metric), key)
