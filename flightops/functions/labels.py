"""Threshold bands and display labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions import ColumnOrName, as_column

# Minimum delay probabilities for the moderate and high risk bands.
MODERATE_RISK_THRESHOLD = 0.20
HIGH_RISK_THRESHOLD = 0.35

# Percentages at which the live gauges change colour.
DELAY_RATE_THRESHOLDS = (20, 30, 40)
CANCELLATION_RATE_THRESHOLDS = (10, 30, 50)

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# One overnight block, followed by hourly blocks.
STANDARD_TIME_BLOCKS = (
    "0001-0559",
    *(f"{hour:02d}00-{hour:02d}59" for hour in range(6, 24)),
)


def risk_band(probability: ColumnOrName) -> Column:
    """Classify a probability as low, moderate or high risk. Null input returns null."""
    probability = as_column(probability)
    return (
        F.when(probability >= HIGH_RISK_THRESHOLD, "High risk")
        .when(probability >= MODERATE_RISK_THRESHOLD, "Moderate risk")
        .when(probability.isNotNull(), "Low risk")
    )


def threshold_band(value: ColumnOrName, thresholds: Sequence[int]) -> Column:
    """Return the highest of the positive ``thresholds`` that ``value`` reaches, or 0. Null input returns null."""
    value = as_column(value)
    return F.greatest(
        F.when(value.isNotNull(), 0),
        *(F.when(value >= threshold, threshold) for threshold in thresholds),
    )


def weekday_name(dow: ColumnOrName) -> Column:
    """Return the English name of ISO weekday 1 to 7, or null for any other value."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), as_column(dow) - 1)


def block_hour_label(block: ColumnOrName) -> Column:
    """Format a time block such as ``1800-1859`` as ``18:00``."""
    return F.concat(F.substring(block, 1, 2), F.lit(":00"))


def block_range_label(block: ColumnOrName) -> Column:
    """``1800-1859`` as ``18:00 to 18:59``."""

    def format_time(start_pos: int) -> Column:
        return F.concat(
            F.substring(block, start_pos, 2),
            F.lit(":"),
            F.substring(block, start_pos + 2, 2),
        )

    return F.concat(format_time(1), F.lit(" to "), format_time(6))


def airline_label(name: ColumnOrName, code: ColumnOrName) -> Column:
    """Format an airline as ``Name (CODE)``, or return null if either part is null."""
    return F.concat(name, F.lit(" ("), code, F.lit(")"))


def period_label(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Format a date range as ``05 Jan 2025 to 31 Dec 2025``."""
    pattern = "dd MMM yyyy"
    return F.concat(
        F.date_format(start_date, pattern),
        F.lit(" to "),
        F.date_format(end_date, pattern),
    )
