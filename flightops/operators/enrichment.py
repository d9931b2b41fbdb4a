"""Enrich flights with derived columns and display names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions import ColumnOrName, as_column
from flightops.functions.aggregates import all_not_null, explode_records
from flightops.functions.clock import iso_weekday
from flightops.functions.flights import (
    departure_hour,
    is_delayed,
    is_operated,
    route,
    season,
)
from flightops.functions.labels import airline_label, weekday_name


def add_airline_names(
    df: DataFrame, airlines: DataFrame, code_col: ColumnOrName = "airline"
) -> DataFrame:
    """Add ``airline_name`` by looking up ``code_col`` in ``airlines``, falling back to the code itself.

    No broadcast hint is used: Spark decides whether to broadcast ``airlines`` based on its size.
    """
    lookup = airlines.select(
        F.col("airline").alias("listed_code"),
        F.col("airline_name").alias("listed_name"),
    )
    return (
        df.join(lookup, as_column(code_col) == F.col("listed_code"), "left")
        .withColumn("airline_name", F.coalesce("listed_name", code_col))
        .drop("listed_code", "listed_name")
    )


def enrich_flights(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the flags, grouping columns and labels used by marts and reports."""
    return add_airline_names(flights, airlines, "reporting_airline").withColumns(
        {
            "is_delayed": is_delayed().cast("int"),
            "is_operated": is_operated().cast("int"),
            "dep_hour": departure_hour("deptimeblk"),
            "route": route(),
            "season": season("month"),
            "weekday_name": weekday_name(iso_weekday("flightdate")),
            "airline_label": airline_label("airline_name", "reporting_airline"),
        }
    )


def build_airport_directory(flights: DataFrame) -> DataFrame:
    """Return one row per airport with its most frequent city and state, so spelling variants do not split reports.

    Airport codes are trimmed and upper-cased before grouping. Ties between equally frequent spellings
    are broken lexicographically.
    """
    endpoints = explode_records(
        {
            "code": F.col(prefix),
            "city": F.col(f"{prefix}cityname"),
            "state": F.col(f"{prefix}state"),
        }
        for prefix in ("origin", "dest")
    )
    spelling_counts = (
        flights.select("flightdate", endpoints)
        .groupBy(F.upper(F.trim("code")).alias("airport"), "city", "state")
        .agg(
            F.count("*").alias("uses"),
            F.min("flightdate").alias("first_day"),
            F.max("flightdate").alias("last_day"),
        )
        .filter(F.col("airport") != "")
    )
    has_location = all_not_null("city", "state")
    most_frequent = F.min(
        F.when(has_location, F.struct(-F.col("uses"), "city", "state"))
    )
    return spelling_counts.groupBy("airport").agg(
        most_frequent["city"].alias("city"),
        most_frequent["state"].alias("state"),
        F.count_if(has_location).alias("spellings"),
        F.sum("uses").alias("movements"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
