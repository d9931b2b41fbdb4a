"""Passenger time lost to cancellations, which average delay metrics do not capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null
from flightops.functions.clock import DAY, MINUTE, bucket_start, to_microseconds
from flightops.functions.flights import is_operated
from flightops.session import materialize

_ROUTE_KEYS = ["origin", "dest"]


def _has_valid_route_and_schedule() -> Column:
    return all_not_null(*_ROUTE_KEYS) & (F.col("sched_arr") > F.col("sched_dep"))


def _find_best_replacements(flights: DataFrame) -> DataFrame:
    """For each route and departure time with a cancellation, find the ``best`` flight departing at or after that time.

    This is a running minimum in descending departure order. To avoid skew on busy routes it is computed in
    two stages: within each day over one row per departure time, then across days over one row per day.
    """
    delay = F.coalesce("arrdelay", F.lit(0.0)).alias("delay")
    candidate = F.struct(
        F.unix_micros("sched_arr") + delay * to_microseconds(MINUTE),
        "flight_id",
        "sched_arr",
        delay,
    )
    departures = (
        flights.filter(_has_valid_route_and_schedule())
        .groupBy(*_ROUTE_KEYS, bucket_start("sched_dep", DAY).alias("day"), "sched_dep")
        .agg(
            F.min(F.when(is_operated(), candidate)).alias("offer"),
            F.max(F.col("cancelled") == 1).alias("wanted"),
        )
    )
    departures = materialize(departures, "departures")
    same_day_window = Window.partitionBy(*_ROUTE_KEYS, "day").orderBy(
        F.desc("sched_dep")
    )
    later_days_window = (
        Window.partitionBy(*_ROUTE_KEYS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_days_best = departures.groupBy(*_ROUTE_KEYS, "day").agg(
        F.min(F.min("offer")).over(later_days_window).alias("later")
    )
    same_day_best = departures.withColumn(
        "today", F.min("offer").over(same_day_window)
    ).filter("wanted")
    return same_day_best.join(later_days_best, [*_ROUTE_KEYS, "day"]).select(
        *_ROUTE_KEYS, "sched_dep", F.least("today", "later").alias("best")
    )


def rebook_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Return each cancelled flight's ``replacement_id`` and ``minutes_lost`` relative to its scheduled arrival.

    The replacement is the operated flight with the earliest actual arrival, on any airline, that serves the same
    route and is scheduled to depart no earlier. Ties are broken by lowest flight ID, and a null delay is treated
    as zero. Both columns are null if there is no replacement, or if the route or schedule is invalid.
    """
    cancelled_flights = flights.filter(F.col("cancelled") == 1)
    replacement = F.when(_has_valid_route_and_schedule(), F.col("best"))
    sched_arr_diff_minutes = (
        F.unix_micros(replacement["sched_arr"]) - F.unix_micros("sched_arr")
    ) / to_microseconds(MINUTE)
    return cancelled_flights.join(
        _find_best_replacements(flights), [*_ROUTE_KEYS, "sched_dep"], "left"
    ).select(
        "flight_id",
        replacement["flight_id"].alias("replacement_id"),
        (sched_arr_diff_minutes + replacement["delay"]).alias("minutes_lost"),
    )
