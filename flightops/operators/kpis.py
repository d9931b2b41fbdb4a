"""Historical delay and cancellation KPIs for any grouping of flights.

Flights are first aggregated into additive counters. Spark partially aggregates these before the
shuffle, so a dominant airline or airport does not cause skew, and stored counters can be merged
later without rescanning the flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import sum_counters, percent
from flightops.functions.flights import is_delayed, is_operated
from flightops.schemas import KPI_COUNTER_FIELDS


def kpi_counter_exprs() -> list[Column]:
    """Return the aggregate expressions that compute ``schemas.KPI_COUNTER_FIELDS`` from flights."""
    return [
        F.count("*").alias("total_flights"),
        F.sum("cancelled").alias("cancelled"),
        F.count_if(is_delayed()).alias("delayed"),
        F.count_if(is_operated()).alias("operated"),
        F.sum("depdelay").alias("dep_delay_minutes"),
        F.count("depdelay").alias("dep_delay_reports"),
        F.sum("arrdelay").alias("arr_delay_minutes"),
        F.count("arrdelay").alias("arr_delay_reports"),
    ]


def kpi_metric_exprs() -> list[Column]:
    """Return the expressions that derive ``schemas.KPI_FIELDS`` from the counters, rounded half up to two decimals.

    A flight that departed late and was then cancelled or diverted counts as delayed but not
    operated, so ``delay_rate`` can exceed 100.
    """
    ratios = {
        "avg_dep_delay": F.try_divide("dep_delay_minutes", "dep_delay_reports"),
        "avg_arr_delay": F.try_divide("arr_delay_minutes", "arr_delay_reports"),
        "delay_rate": percent("delayed", "operated"),
        "cancellation_rate": percent("cancelled", "total_flights"),
    }
    counts = [F.col(name) for name in ("total_flights", "cancelled", "delayed")]
    return counts + [F.round(ratio, 2).alias(name) for name, ratio in ratios.items()]


def aggregate_kpi_counters(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the KPI counters by ``keys``."""
    return flights.groupBy(*keys).agg(*kpi_counter_exprs())


def compute_delay_kpis(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute the KPIs by ``keys``. Null keys form their own group."""
    return aggregate_kpi_counters(flights, *keys).select(*keys, *kpi_metric_exprs())


def compute_kpis_from_counters(counters: DataFrame, *keys: str) -> DataFrame:
    """Compute the KPIs by ``keys`` by rolling up counters stored at a finer grain."""
    return (
        counters.groupBy(*keys)
        .agg(*sum_counters(KPI_COUNTER_FIELDS))
        .select(*keys, *kpi_metric_exprs())
    )


def build_kpi_cube(flights: DataFrame, *dimensions: str) -> DataFrame:
    """Compute the KPIs for every subset of ``dimensions``, identified by ``level`` (e.g. ``airline+month``, ``all``).

    The cube runs on counters pre-aggregated at the finest grain, so flight rows are not
    replicated for each grouping set.
    """
    grouped_dimensions = F.concat_ws(
        "+", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    level = F.when(grouped_dimensions == "", "all").otherwise(grouped_dimensions)
    return (
        aggregate_kpi_counters(flights, *dimensions)
        .cube(*dimensions)
        .agg(level.alias("level"), *sum_counters(KPI_COUNTER_FIELDS))
        .select("level", *dimensions, *kpi_metric_exprs())
    )
