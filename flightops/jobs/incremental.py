"""Incremental updates to the historical tables, with cost proportional to the new data rather than the full history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.clock import month_start
from flightops.jobs.history import store_marts
from flightops.operators.cleaning import (
    REPORT_PRECEDENCE,
    clean_flights,
    find_corrected_flights,
    flight_reports,
    clean_flights_with_file_rank,
    drop_superseded_records,
)
from flightops.operators.kpis import aggregate_kpi_counters
from flightops.operators.marts import (
    build_kpi_mart_from_counters,
    mart_counters,
    compute_mart_metrics_from_counters,
)
from flightops.operators.sketches import aircraft_sketches
from flightops.session import SMALL_SCAN_SETTINGS, checkpoint, configured, materialize
from flightops.sources import tables
from flightops.sources.raw_csv import SOURCE_FILE, Multiline, read_csv_tree
from flightops.sources.warehouse import ParquetWarehouse


def run_monthly_update(
    input_dir: str, warehouse: ParquetWarehouse, multiline: Multiline = False
) -> set[int]:
    """Merge the CSV files under ``input_dir`` into the fact table, update the seven marts and return the affected months.

    A flight's report in a later file supersedes earlier ones, a late-arriving report removes no other flight,
    and a redelivered file replaces its own rows. Files can therefore arrive in any order and batching,
    and an interrupted run can simply be rerun. Only the affected month partitions are read and rewritten,
    because the marts are aggregated from counters stored per month.
    """
    fact_table = warehouse.table(tables.REVISABLE_FLIGHTS)
    counters_table = warehouse.table(tables.MART_COUNTERS)
    fact_table.create_if_missing()
    incoming_df = materialize(
        clean_flights_with_file_rank(
            read_csv_tree(warehouse.spark, input_dir, None, multiline)
        ),
        "delivery",
    )
    months = fact_table.partitions_of(incoming_df)
    existing_df = fact_table.read_partitions(months).join(
        incoming_df.select(SOURCE_FILE).distinct(), SOURCE_FILE, "anti"
    )
    combined_df = incoming_df.unionByName(existing_df)
    # Keep scan tasks small: each holds the key of every flight it reads, and one writer sorts all its rows for a month.
    with configured(warehouse.spark, SMALL_SCAN_SETTINGS):
        fact_table.replace_partitions(
            drop_superseded_records(
                combined_df,
                materialize(find_corrected_flights(combined_df), "corrections"),
            )
        )

    updated_df = fact_table.read_partitions(months).withColumn(
        "month_start", month_start("flightdate")
    )
    counters_table.replace_partitions(mart_counters(updated_df, "month_start"))
    store_marts(compute_mart_metrics_from_counters(counters_table.read()), warehouse)
    return months


def reload_months(
    raw_df: DataFrame,
    warehouse: ParquetWarehouse,
    months: Collection[int] | None = None,
) -> DataFrame:
    """Overwrite the fact table's month partitions that appear in ``raw_df`` and return a summary of every month.

    Partitions are overwritten in full, so a single late-arriving report for an old month would become that month's
    only row. Pass ``months``, such as ``[202512]``, to limit the reload to months that are complete in the input.
    """
    table = warehouse.table(tables.FLIGHTS)
    table.create_if_missing()

    def compute_monthly_counts() -> DataFrame:
        return aggregate_kpi_counters(
            table.read(), month_start("flightdate").alias("month_start")
        )

    counts_before_df = checkpoint(
        compute_monthly_counts().select(
            "month_start", F.col("total_flights").alias("rows_before")
        )
    )
    flights_df = clean_flights(raw_df)
    partitioning = tables.FLIGHTS.partitioning
    if months is not None:
        flights_df = flights_df.filter(partitioning.of_rows().isin(list(months)))
    write_result = table.replace_partitions(flights_df)
    is_reloaded = partitioning.transform(F.col("month_start")).isin(
        list(write_result.partitions)
    )
    action = (
        F.when(F.col("rows_before").isNull(), "added")
        .when(is_reloaded, "replaced")
        .otherwise("kept")
    )
    return (
        compute_monthly_counts()
        .join(counts_before_df, "month_start", "left")
        .select(
            "month_start",
            action.alias("action"),
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            F.col("total_flights").alias("rows_after"),
            "delayed",
        )
    )


def upsert_flight_reports(raw_df: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Upsert raw reports, keeping the latest record for each flight regardless of file arrival order."""
    warehouse.table(tables.FLIGHT_REPORTS).upsert(
        flight_reports(raw_df), REPORT_PRECEDENCE
    )


def merge_route_period(
    flights_df: DataFrame, period: int, warehouse: ParquetWarehouse
) -> None:
    """Update the route mart with the flights of one ``period``, such as 2025 or 202503.

    Route counters are stored per period and summed to build the mart, so earlier flights are never
    rescanned. Reprocessing a period overwrites its counters instead of adding to them.
    """
    counters_table = warehouse.table(tables.ROUTE_COUNTERS)
    period_counters_df = aggregate_kpi_counters(
        flights_df, "origin", "dest"
    ).withColumn("period", F.lit(period))
    counters_table.replace_partitions(period_counters_df, [period])
    warehouse.table(tables.AGG_ROUTE).replace(
        build_kpi_mart_from_counters(counters_table.read(), tables.AGG_ROUTE.name)
    )


def update_aircraft_sketches(raw_df: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Upsert the tail-number sketches for the files in ``raw_df``, preserving those of other files."""
    warehouse.table(tables.AIRCRAFT_SKETCHES).upsert(aircraft_sketches(raw_df))
