"""Gaps-and-islands interval merging, shared by feed sessions and alert episodes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null
from flightops.functions.clock import format_interval, shift_timestamp

FEED_SESSION_GAP = timedelta(minutes=5)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    bound_cols: tuple[str, str],
    max_gap: timedelta,
    *agg_exprs: Column,
) -> DataFrame:
    """Merge each key's consecutive, non-overlapping intervals when they are at most ``max_gap`` apart.

    ``bound_cols`` names the start and end columns. ``agg_exprs`` are evaluated over each merged group.
    """
    start_col, end_col = bound_cols
    window = Window.partitionBy(*keys).orderBy(start_col)
    exceeds_gap = F.col(start_col) > shift_timestamp(
        F.lag(end_col).over(window), max_gap
    )
    return (
        intervals.withColumn("breaks", exceeds_gap)
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *agg_exprs
        )
        .drop("run")
    )


def feed_spans(
    live_flights: DataFrame, session_gap: timedelta = FEED_SESSION_GAP
) -> DataFrame:
    """Compute each airport's first and last event time per tumbling window of length ``session_gap``.

    Supports batch and streaming input. Events in one window always belong to the same session, so this
    pre-aggregation preserves session boundaries and limits skew to one row per airport and window.
    """
    return (
        live_flights.filter(all_not_null("origin"))
        .groupBy("origin", F.window("event_time", format_interval(session_gap)))
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("flights"),
        )
        .select(
            "origin",
            F.col("window.start").alias("slot"),
            "first_event",
            "last_event",
            "flights",
        )
    )


def build_feed_sessions(
    intervals: DataFrame, session_gap: timedelta = FEED_SESSION_GAP
) -> DataFrame:
    """Sessionize each airport's feed intervals, starting a new session after a gap longer than ``session_gap``."""
    return merge_intervals(
        intervals,
        ["origin"],
        ("first_event", "last_event"),
        session_gap,
        F.sum("flights").alias("flights"),
    )
