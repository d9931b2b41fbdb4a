"""Build the six KPI marts and the delay-cause mart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import (
    sum_counters,
    percent,
    row_sum,
    explode_records,
    total,
)
from flightops.functions.flights import departure_hour, route, season
from flightops.operators.kpis import (
    compute_delay_kpis,
    kpi_counter_exprs,
    kpi_metric_exprs,
    compute_kpis_from_counters,
)
from flightops.schemas import DELAY_CAUSE_COLUMNS, KPI_COUNTER_FIELDS, KPI_FIELDS

MART_KEYS = {
    "agg_airline": ("airline",),
    "agg_airport": ("airport", "city", "state"),
    "agg_hour": ("dep_hour",),
    "agg_month": ("year", "month"),
    "agg_dayofweek": ("day_of_week",),
    "agg_route": ("origin", "dest"),
}
CAUSE_MART = "agg_delay_cause"

_KEY_TO_MART = {key: mart for mart, keys in MART_KEYS.items() for key in keys}
_COUNTER_COLUMNS = (*KPI_COUNTER_FIELDS, *DELAY_CAUSE_COLUMNS.values())

# Pairs of marts whose combined keys still have low cardinality.
_MART_PAIRS = (
    ("agg_airport", "agg_route"),
    ("agg_airline", "agg_hour"),
    ("agg_month", "agg_dayofweek"),
)


def _with_mart_keys(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "airline": F.col("reporting_airline"),
            "airport": F.col("origin"),
            "city": F.col("origincityname"),
            "state": F.col("originstate"),
            "dep_hour": departure_hour("deptimeblk"),
            "day_of_week": F.col("dayofweek"),
        }
    )


def _format_mart(kpis: DataFrame, mart: str) -> DataFrame:
    """Select a mart's output columns. Season and route depend only on the keys, so they are derived after aggregation."""
    columns: list[Column | str] = list(MART_KEYS[mart])
    if mart == "agg_month":
        columns.append(season("month").alias("season"))
    if mart == "agg_route":
        columns.insert(0, route().alias("route"))
    return kpis.select(*columns, *KPI_FIELDS)


def build_kpi_mart(flights: DataFrame, mart: str) -> DataFrame:
    """Build one of the marts in ``MART_KEYS`` from flights."""
    return _format_mart(
        compute_delay_kpis(_with_mart_keys(flights), *MART_KEYS[mart]), mart
    )


def build_kpi_mart_from_counters(counters: DataFrame, mart: str) -> DataFrame:
    """Build a KPI mart from pre-aggregated counters that include its key columns."""
    return _format_mart(compute_kpis_from_counters(counters, *MART_KEYS[mart]), mart)


def _sum_cause_minutes() -> list[Column]:
    return [total(column).alias(column) for column in DELAY_CAUSE_COLUMNS.values()]


def aggregate_delay_causes(flights: DataFrame, *keys: str) -> DataFrame:
    """Return five rows per group, one per cause, with affected flights, delay minutes and share of the group's minutes."""
    affected_counts = [
        F.count_if(F.col(column) > 0).alias(f"{column}_flights")
        for column in DELAY_CAUSE_COLUMNS.values()
    ]
    causes = explode_records(
        {
            "cause": F.lit(cause),
            "affected_flights": F.col(f"{column}_flights"),
            "minutes": F.col(column),
        }
        for cause, column in DELAY_CAUSE_COLUMNS.items()
    )
    return (
        flights.groupBy(*keys)
        .agg(*_sum_cause_minutes(), *affected_counts)
        .select(
            *keys, row_sum(DELAY_CAUSE_COLUMNS.values()).alias("all_minutes"), causes
        )
        .select(
            *keys,
            "cause",
            "affected_flights",
            F.col("minutes").alias("total_delay_minutes"),
            F.bround(percent("minutes", "all_minutes"), 2).alias("pct"),
        )
    )


def build_cause_mart(flights: DataFrame) -> DataFrame:
    """Build the delay-cause mart, which always has five rows. ``pct`` is null if total delay minutes are zero."""
    return aggregate_delay_causes(flights).drop("affected_flights")


def mart_counters(flights: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate the counters and cause minutes for all marts in a single scan, also grouped by ``period_cols``.

    Flights are aggregated with one grouping set per pair of marts, and only the aggregated rows
    are then exploded and rolled up to each mart.
    """
    masked_keys = (
        F.when(F.col("mart") == mart, F.col(key)).alias(key)
        for key, mart in _KEY_TO_MART.items()
    )
    grouping_sets = [
        period_cols + MART_KEYS[first] + MART_KEYS[second]
        for first, second in _MART_PAIRS
    ]
    target_marts = F.array(
        *(F.when(F.grouping(keys[0]) == 0, mart) for mart, keys in MART_KEYS.items())
    )
    return (
        _with_mart_keys(flights)
        .groupingSets(grouping_sets, *period_cols, *_KEY_TO_MART)
        .agg(target_marts.alias("marts"), *kpi_counter_exprs(), *_sum_cause_minutes())
        .withColumn("mart", F.explode(F.array_compact("marts")))
        .groupBy(*period_cols, "mart", *masked_keys)
        .agg(*sum_counters(_COUNTER_COLUMNS))
    )


def _select_mart_metrics(counters: DataFrame) -> DataFrame:
    return counters.select(
        "mart", *_KEY_TO_MART, *kpi_metric_exprs(), *DELAY_CAUSE_COLUMNS.values()
    )


def compute_mart_metrics(flights: DataFrame) -> DataFrame:
    """Compute the KPIs and cause minutes for all marts in a single scan."""
    return _select_mart_metrics(mart_counters(flights))


def compute_mart_metrics_from_counters(counters: DataFrame) -> DataFrame:
    """Compute the KPIs and cause minutes for all marts by merging ``mart_counters`` output across periods."""
    return _select_mart_metrics(
        counters.groupBy("mart", *_KEY_TO_MART).agg(*sum_counters(_COUNTER_COLUMNS))
    )


def split_marts(metrics_df: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``compute_mart_metrics`` into all seven marts, keyed by name."""
    metrics_by_mart = {
        mart: metrics_df.filter(F.col("mart") == mart) for mart in MART_KEYS
    }
    # Every flight is in exactly one group of each mart, so any mart's minutes add up to the totals.
    causes = build_cause_mart(metrics_by_mart["agg_dayofweek"])
    return {mart: _format_mart(df, mart) for mart, df in metrics_by_mart.items()} | {
        CAUSE_MART: causes
    }


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union KPI marts into one table with a ``mart`` discriminator column. Keys that do not apply to a mart are null."""
    labeled_dfs = [
        df.select(F.lit(name).alias("mart"), "*") for name, df in marts.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return union_df.select(
        *(name for name in union_df.columns if name not in KPI_FIELDS), *KPI_FIELDS
    )
