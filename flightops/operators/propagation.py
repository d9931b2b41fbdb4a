"""Delay propagation across an aircraft's consecutive legs within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, percent
from flightops.functions.flights import DELAY_MINUTES, left_late
from flightops.functions.parsing import to_date, to_number, to_text

_AIRCRAFT_DAY_KEYS = ("tail_number", "flightdate")


def build_aircraft_legs(raw_flights: DataFrame) -> DataFrame:
    """Deduplicate to one row per aircraft, date and scheduled departure, keeping the maximum reported delays."""
    return (
        raw_flights.filter(
            (F.col("tail_number") != "") & F.col("crsdeptime").rlike(r"^\d{4}\z")
        )
        .groupBy("tail_number", to_date("flightdate").alias("flightdate"), "crsdeptime")
        .agg(
            *(
                F.max(to_text(airport_col)).alias(airport_col)
                for airport_col in ("origin", "dest")
            ),
            *(
                F.max(to_number(delay_col)).alias(delay_col)
                for delay_col in ("depdelay", "arrdelay")
            ),
            F.max(to_number("lateaircraftdelay")).alias("inherited"),
        )
        .filter(all_not_null("flightdate"))
    )


def find_delay_propagation_chains(raw_flights: DataFrame) -> DataFrame:
    """Return one row per chain of legs, where each link is a late-aircraft delay following a late arrival.

    Records are deduplicated into legs first, so each aircraft-day partition has at most one row per
    departure time, even if the input is heavily skewed towards a placeholder tail number.
    """
    leg_window = Window.partitionBy(*_AIRCRAFT_DAY_KEYS).orderBy("crsdeptime")
    is_propagated = (
        (F.col("inherited") > 0) & (F.lag("arrdelay").over(leg_window) > 0)
    ).eqNullSafe(True)
    return (
        build_aircraft_legs(raw_flights)
        .withColumn("linked", is_propagated)
        .withColumn("chain", F.count_if(~F.col("linked")).over(leg_window))
        .groupBy(*_AIRCRAFT_DAY_KEYS, "chain")
        .agg(
            F.min("crsdeptime").alias("first_departure"),
            F.min_by("arrdelay", "crsdeptime").alias("root_arr_delay"),
            F.count("*").cast("int").alias("legs"),
            F.sum(F.when(F.col("linked"), F.col("inherited"))).alias(
                "passed_on_minutes"
            ),
        )
        .filter(F.col("legs") > 1)
        .drop("chain")
    )


def compute_turnaround_recovery(raw_flights: DataFrame) -> DataFrame:
    """Compute how much inbound delay is recovered during turnaround at each airport.

    A turnaround is included if the aircraft arrived at least 15 minutes late and its next leg that day
    departed from the same airport. ``recovered_pct`` is the percentage of those legs that departed on time.
    """
    leg_window = Window.partitionBy(*_AIRCRAFT_DAY_KEYS).orderBy("crsdeptime")
    is_late_turnaround = (F.col("landed_at") == F.col("origin")) & (
        F.col("inbound_delay") >= DELAY_MINUTES
    )
    return (
        build_aircraft_legs(raw_flights)
        .withColumns(
            {
                "landed_at": F.lag("dest").over(leg_window),
                "inbound_delay": F.lag("arrdelay").over(leg_window),
            }
        )
        .filter(is_late_turnaround & all_not_null("depdelay"))
        .groupBy(F.col("origin").alias("airport"))
        .agg(
            F.count("*").alias("late_turns"),
            F.avg("inbound_delay").alias("avg_inbound_delay"),
            F.avg("depdelay").alias("avg_outbound_delay"),
            percent(F.count_if(~left_late("depdelay")), F.count("*")).alias(
                "recovered_pct"
            ),
        )
    )
