"""Business definitions of delayed, operated, route and season.

"Delayed" has four intentionally distinct definitions:

=============  ==========================================  ==============================
used by        a flight is delayed when                    denominator
=============  ==========================================  ==============================
KPI marts      its reported departure flag is 1            flights that were operated
live panels    it departed 15 or more minutes late         flights that were not cancelled
live counters  it arrived more than 15 minutes late        all flights
risk lookups   its reported arrival flag is 1              flights that arrived
=============  ==========================================  ==============================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions import ColumnOrName, as_column

# Thresholds, in minutes, for delayed and severely delayed flights.
DELAY_MINUTES = 15
SEVERE_DELAY_MINUTES = 60

# Live flight statuses.
CANCELLED = "Cancelled"
SEVERE_DELAY = "Severe delay"
DELAYED = "Delayed"
ON_TIME = "On time"

UNKNOWN_AIRLINE = "UNKNOWN"

# Months of each season. Any other month, including null, maps to the default season.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
DEFAULT_SEASON = "Fall"


def is_delayed() -> Column:
    """Return the delay predicate for the KPI marts. Flights later cancelled or diverted still count."""
    return F.col("depdel15").eqNullSafe(1)


def is_operated() -> Column:
    return F.col("cancelled").eqNullSafe(0) & F.col("diverted").eqNullSafe(0)


def left_late(dep_delay: ColumnOrName) -> Column:
    """Return the delay predicate for the live panels: departed at least 15 minutes late."""
    return as_column(dep_delay) >= DELAY_MINUTES


def arrived_late(arr_delay: ColumnOrName) -> Column:
    """Return the delay predicate for the live counters. Arriving exactly 15 minutes late counts as on time."""
    return as_column(arr_delay) > DELAY_MINUTES


def departure_hour(block: ColumnOrName) -> Column:
    """Extract the start hour of a time block; the overnight block ``0001-0559`` gives 0."""
    return F.substring(block, 1, 2).try_cast("int")


def route(origin: ColumnOrName = "origin", dest: ColumnOrName = "dest") -> Column:
    """Format a route as ``ORIGIN-DEST``. A null airport is omitted along with the separator."""
    return F.concat_ws("-", origin, dest)


def season(month: ColumnOrName) -> Column:
    season_cases = [
        F.when(as_column(month).isin(*months), name)
        for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*season_cases, F.lit(DEFAULT_SEASON))


def airline_code(text: ColumnOrName) -> Column:
    """Trim the airline code, preserving case. Null or blank values become ``UNKNOWN``."""
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit(UNKNOWN_AIRLINE))


def delay_category(cancelled: ColumnOrName, dep_delay: ColumnOrName) -> Column:
    """Classify a live flight's status. A null delay counts as on time."""
    severity = F.when(
        as_column(dep_delay) >= SEVERE_DELAY_MINUTES, SEVERE_DELAY
    ).otherwise(DELAYED)
    category = F.when(left_late(dep_delay), severity).otherwise(ON_TIME)
    return display_status(cancelled, category)


def display_status(cancelled: ColumnOrName, category: ColumnOrName) -> Column:
    """Return ``Cancelled`` if the cancellation flag is set, otherwise ``category``."""
    return F.when(as_column(cancelled) == 1, CANCELLED).otherwise(as_column(category))
