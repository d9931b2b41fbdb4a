"""Clean raw on-time reports, where every column is a string, into typed flight records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops import schemas
from flightops.functions.aggregates import all_not_null
from flightops.functions.parsing import parse_as, to_date, to_number, to_text

# Default values for missing fields. Delay columns stay null.
FLIGHT_DEFAULTS = {"cancelled": 0, "cancellationcode": "", "diverted": 0}

# Business key of a flight. Among reports with the same key, prefer the latest file, then the longest delays.
FLIGHT_KEY_COLUMNS = ("flightdate", "reporting_airline", "flight_number", "origin")
REPORT_PRECEDENCE = ("file_month", "arrdelay", "depdelay")

_FILE_YEAR_MONTH_PATTERN = r"(\d{4})_(\d\d?)\.csv\z"


def cast_flights(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Cast the 27 fact table columns and append ``extra_cols``. Malformed and empty values become null."""
    return raw.select(
        *(
            parse_as(field.name, field.dataType).alias(field.name)
            for field in schemas.FLIGHT_SCHEMA
        ),
        *extra_cols,
    )


def fill_flight_defaults(flights: DataFrame) -> DataFrame:
    return flights.fillna(FLIGHT_DEFAULTS)


def drop_undated(flights: DataFrame) -> DataFrame:
    return flights.filter(all_not_null("flightdate"))


def clean_flights(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert a raw batch or stream to fact rows. Only rows without a valid date are dropped; duplicates are kept."""
    return (
        cast_flights(raw, *extra_cols)
        .transform(fill_flight_defaults)
        .transform(drop_undated)
    )


def _file_year_month() -> Column:
    year, month = (
        F.regexp_extract("source_file", _FILE_YEAR_MONTH_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return year * 100 + month


def clean_flights_with_file_rank(raw: DataFrame) -> DataFrame:
    """Apply ``clean_flights``, adding ``flight_number``, ``source_file`` and ``file_rank``.

    ``file_rank`` is the ``yyyymm`` in the file name, or 0 if there is none.
    """
    file_rank = F.coalesce(_file_year_month(), F.lit(0)).alias("file_rank")
    return clean_flights(
        raw, to_text("flight_number").alias("flight_number"), "source_file", file_rank
    )


def find_corrected_flights(flights: DataFrame) -> DataFrame:
    """Return the key and ``last_rank`` of each flight reported under more than one file rank.

    Takes the output of ``clean_flights_with_file_rank``. The result is expected to be small.
    """
    rank_aggs = F.min("file_rank").alias("first_rank"), F.max("file_rank").alias(
        "last_rank"
    )
    rank_ranges = (
        flights.filter(all_not_null(*FLIGHT_KEY_COLUMNS))
        .groupBy(*FLIGHT_KEY_COLUMNS)
        .agg(*rank_aggs)
    )
    return rank_ranges.filter(F.col("first_rank") < F.col("last_rank")).drop(
        "first_rank"
    )


def drop_superseded_records(flights: DataFrame, corrected: DataFrame) -> DataFrame:
    """Keep only the highest-rank rows of each ``corrected`` flight, including duplicates. Other flights are unchanged."""
    is_current = F.col("last_rank").isNull() | (
        F.col("file_rank") == F.col("last_rank")
    )
    return (
        flights.join(corrected, list(FLIGHT_KEY_COLUMNS), "left")
        .filter(is_current)
        .select(*flights.columns)
    )


def flight_reports(raw: DataFrame) -> DataFrame:
    """Parse the flight key, source file ``yyyymm`` and delays, dropping rows with a null key column or file month."""
    key_exprs = {
        "flightdate": to_date("flightdate"),
        "reporting_airline": to_text("reporting_airline"),
        "flight_number": to_text("flight_number"),
        "origin": to_text("origin"),
        "file_month": _file_year_month(),
    }
    delay_exprs = {name: to_number(name) for name in ("depdelay", "arrdelay")}
    return (
        raw.withColumns(key_exprs | delay_exprs)
        .select(*key_exprs, *delay_exprs)
        .filter(all_not_null(*key_exprs))
    )
