"""Detect airport disruptions and estimate the risk of missed connections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import (
    all_not_null,
    sum_counters,
    percent,
    explode_records,
)
from flightops.functions.flights import is_delayed, is_operated

CONNECTION_SLACK_MINUTES = (0, 15, 30, 60, 90)


@dataclass(frozen=True)
class DisruptionRule:
    """Thresholds for flagging a day whose rate of delayed or cancelled flights exceeds a trailing baseline.

    The rate must be at least ``min_z`` standard deviations above the baseline, which excludes a couple
    of late flights at a small airport, and at least ``min_points`` percentage points above it, which
    excludes a slight increase at a hub.
    """

    baseline_days: int = 28
    baseline_flights: int = 30
    min_z: float = 3.0
    min_points: float = 10.0


DEFAULT_DISRUPTION_RULE = DisruptionRule()


def detect_airport_disruptions(
    flights: DataFrame, rule: DisruptionRule = DEFAULT_DISRUPTION_RULE
) -> DataFrame:
    """Return one row per run of consecutive disrupted days at an origin, with the affected flights above baseline."""
    daily_counts = (
        flights.filter(all_not_null("origin"))
        .groupBy("origin", "flightdate")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_delayed() | (F.col("cancelled") == 1)).alias("hit"),
        )
    )
    origin_window = Window.partitionBy("origin").orderBy(F.unix_date("flightdate"))
    baseline_window = origin_window.rangeBetween(-rule.baseline_days, -1)
    prior_flights = F.sum("flights").over(baseline_window)
    prior_affected = F.sum("hit").over(baseline_window)
    baseline_rate = F.col("usual")
    excess = F.col("excess")
    disrupted_days = (
        # Apply Laplace smoothing so that a baseline with no affected flights still has non-zero variance.
        daily_counts.withColumn(
            "usual",
            F.when(
                prior_flights >= rule.baseline_flights,
                (prior_affected + 1) / (prior_flights + 2),
            ),
        )
        .withColumn("excess", F.col("hit") - F.col("flights") * baseline_rate)
        .withColumn(
            "z", excess / F.sqrt(F.col("flights") * baseline_rate * (1 - baseline_rate))
        )
        .filter(
            (F.col("z") >= rule.min_z) & (percent(excess, "flights") >= rule.min_points)
        )
    )
    return (
        disrupted_days.withColumn(
            "run", F.unix_date("flightdate") - F.row_number().over(origin_window)
        )
        .groupBy("origin", "run")
        .agg(
            F.min("flightdate").alias("first_day"),
            F.max("flightdate").alias("last_day"),
            *sum_counters(["flights", "hit", "excess"]),
            F.max("z").alias("peak_z"),
        )
        .drop("run")
    )


def _build_delay_histograms(flights: DataFrame) -> DataFrame:
    """Count arrivals and departures by airport, airline, day and whole minutes of delay (null if cancelled)."""
    is_cancelled = F.col("cancelled") == 1
    movement_specs = (
        ("dest", "arrdelay", is_operated(), True),
        ("origin", "depdelay", ~is_cancelled, False),
    )
    movements = explode_records(
        {
            "airport": F.col(airport_col),
            "minutes": F.when(is_completed, F.floor(delay_col)),
            "arrives": F.lit(is_arrival),
        }
        for airport_col, delay_col, is_completed, is_arrival in movement_specs
    )
    return (
        flights.select("reporting_airline", "flightdate", "cancelled", movements)
        .filter(
            all_not_null("reporting_airline", "airport")
            & (all_not_null("minutes") | is_cancelled & ~F.col("arrives"))
        )
        .groupBy("airport", "reporting_airline", "flightdate", "minutes")
        .agg(
            F.count_if("arrives").alias("arrivals"),
            F.count_if(~F.col("arrives")).alias("departures"),
        )
    )


def compute_missed_connection_risk(
    flights: DataFrame, slack_minutes: Sequence[int] = CONNECTION_SLACK_MINUTES
) -> DataFrame:
    """Estimate the percent probability of missing a connection, per airport and slack in minutes.

    Assumes a passenger can connect from any arrival to any departure of the same airline and day.
    The connection is missed if the departure is cancelled, or the arrival delay exceeds the departure
    delay by more than the slack, so an equal delay to both flights does not cause a miss. Cancelled and
    diverted flights do not count as arrivals.

    To avoid joining every arrival to every departure, missed departures are counted with a running sum
    over each day's delay histogram, with cancellations sorted first.
    """
    day_window = Window.partitionBy(
        "airport", "reporting_airline", "flightdate"
    ).orderBy(F.asc_nulls_first("minutes"))

    def cumulative_departures(frame_end: int) -> Column:
        return F.coalesce(
            F.sum("departures").over(
                day_window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            F.lit(0),
        )

    missed_departures = {
        f"gone_{slack}": cumulative_departures(-slack - 1) for slack in slack_minutes
    }
    expected_misses = [
        F.sum(F.col("arrivals") * (F.col(name) / F.col("onward"))).alias(name)
        for name in missed_departures
    ]
    risks = explode_records(
        {
            "slack_minutes": F.lit(slack),
            "missed_pct": percent(f"gone_{slack}", "arrivals"),
        }
        for slack in slack_minutes
    )
    return (
        _build_delay_histograms(flights)
        .withColumns(
            {
                "onward": cumulative_departures(Window.unboundedFollowing),
                **missed_departures,
            }
        )
        .filter((F.col("arrivals") > 0) & (F.col("onward") > 0))
        .groupBy("airport")
        .agg(*sum_counters(["arrivals"]), *expected_misses)
        .select("airport", "arrivals", risks)
    )
