"""Evaluate the high-delay alert in processing time, using only the records received before each tick.

A tick includes an event if its record arrived before the tick and its event time is at most the rule's span earlier.
Each record therefore maps to one contiguous range of ticks, so only two counts per range need to be stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, sum_counters, percent
from flightops.functions.clock import (
    DAY,
    bucket_start,
    to_microseconds,
    shift_timestamp,
)
from flightops.functions.flights import DELAY_MINUTES
from flightops.operators.alerts import (
    ALERTING,
    HIGH_DELAY_RULE,
    PENDING,
    AlertRule,
    tick_grid,
)
from flightops.operators.events import classify_events, parse_events
from flightops.session import checkpoint


def count_by_tick_range(
    records: DataFrame, rule: AlertRule = HIGH_DELAY_RULE
) -> DataFrame:
    """Count flights and delayed flights by the range of ticks (``first_tick`` to ``last_tick``) that includes them.

    A record excluded from every tick still produces a row of zeros, because evaluation starts at the first record.
    """
    events = classify_events(
        parse_events(records, ("event_time", "flight_date", "cancelled", "dep_delay"))
    )
    first = shift_timestamp(bucket_start("received_at", rule.every), rule.every)
    last = shift_timestamp(bucket_start("event_time", rule.every), rule.span)
    is_eligible = (
        all_not_null("event_time", "flight_date")
        & (F.col("cancelled") == 0)
        & (last >= first)
    )
    return events.groupBy(
        first.alias("first_tick"),
        F.when(is_eligible, last).otherwise(first).alias("last_tick"),
    ).agg(
        F.count_if(is_eligible).alias("flights"),
        F.count_if(is_eligible & (F.col("dep_delay") >= DELAY_MINUTES)).alias(
            "delayed"
        ),
    )


def _compute_tick_rates(
    range_counts: DataFrame, start: datetime, end: datetime, rule: AlertRule
) -> DataFrame:
    first = F.greatest("first_tick", F.lit(start))
    last = F.least("last_tick", F.lit(end))
    ticks = F.sequence(
        F.unix_micros(first), F.unix_micros(last), F.lit(to_microseconds(rule.every))
    )
    exploded = range_counts.filter(first <= last).withColumn("tick", F.explode(ticks))
    totals = exploded.groupBy(F.timestamp_micros("tick").alias("time")).agg(
        *sum_counters(["flights", "delayed"])
    )
    bounds = range_counts.sparkSession.range(1, numPartitions=1).select(
        F.lit(start).alias("first"), F.lit(end).alias("last")
    )
    series = (
        tick_grid(bounds, rule.every)
        .join(totals, "time", "left")
        .fillna({"flights": 0})
    )
    return series.select(
        "time",
        "flights",
        F.bround(percent("delayed", "flights"), 1).alias("delay_rate"),
    )


def _with_phase_starts(ticks: DataFrame) -> DataFrame:
    """Add ``phase_since``, the start time of each run of consecutive ticks with the same ``phase``.

    The input column ``began`` holds each tick's own start time. Runs are detected within daily partitions,
    then a one-row-per-day summary carries forward the start of runs that cross midnight.
    """
    day_window = Window.partitionBy("day").orderBy("time")
    global_window = Window.partitionBy(F.lit(0)).orderBy("day")
    changed_at = F.when(
        F.col("phase") != F.lag("phase").over(day_window), F.col("time")
    )
    with_changes = ticks.withColumn("day", bucket_start("time", DAY)).withColumn(
        "changed", changed_at
    )
    daily_summary = with_changes.groupBy("day").agg(
        F.min_by("phase", "time").alias("opens"),
        F.max_by("phase", "time").alias("closes"),
        F.min("began").alias("began"),
        F.max("changed").alias("changed"),
    )
    boundary_change = F.when(
        ~F.col("opens").eqNullSafe(F.lag("closes").over(global_window)), F.col("began")
    )
    carryover = daily_summary.withColumn(
        "carried", F.greatest(boundary_change, F.lag("changed").over(global_window))
    )
    carryover = carryover.select(
        "day", F.max("carried").over(global_window).alias("carried")
    )
    return with_changes.join(carryover, "day").withColumn(
        "phase_since", F.coalesce(F.max("changed").over(day_window), "carried")
    )


def evaluate_ticks(
    range_counts: DataFrame,
    start: datetime,
    end: datetime,
    previous_tick: DataFrame,
    rule: AlertRule = HIGH_DELAY_RULE,
) -> DataFrame:
    """Return ``time, flights, delay_rate, state, state_since`` for each tick from ``start`` to ``end``.

    ``range_counts`` is the output of ``count_by_tick_range``. ``previous_tick`` holds the tick before
    ``start``, if there is one, and provides the initial state.
    """
    was_alerting = F.col("state") == ALERTING
    initial_state = previous_tick.select(
        "time",
        F.when(was_alerting, PENDING).otherwise(F.col("state")).alias("phase"),
        shift_timestamp("state_since", rule.hold, -was_alerting.cast("int")).alias(
            "began"
        ),
    )
    new_ticks = _compute_tick_rates(range_counts, start, end, rule).withColumns(
        {"phase": rule.state(F.lit(False)), "began": F.col("time")}
    )
    ticks = _with_phase_starts(
        checkpoint(new_ticks.unionByName(initial_state, allowMissingColumns=True))
    )
    fires_at = shift_timestamp("phase_since", rule.hold)
    state = rule.state(F.col("time") >= fires_at)
    state_since = F.when(state == ALERTING, fires_at).otherwise(F.col("phase_since"))
    return ticks.filter(F.col("time") >= start).select(
        "time",
        "flights",
        "delay_rate",
        state.alias("state"),
        state_since.alias("state_since"),
    )
