"""Query plans for data quality checks on the raw files, the fact table and the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.jobs import publishing
from flightops.operators import quality
from flightops.sources.tables import FLIGHT_EVENTS, FLIGHTS, RAW_FLIGHTS
from flightops.sources.warehouse import WarehouseSource, read_table


def check_row_count(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare row counts per raw file to detect rows dropped when loading the fact table."""
    return quality.check_row_count(read_table(spark, source, RAW_FLIGHTS))


def raw_column_quality(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count missing, parseable and malformed values per raw file and typed field."""
    return quality.raw_column_quality(read_table(spark, source, RAW_FLIGHTS))


def report_timeliness(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count late-reported and re-reported flights per month, to determine when a month's data is final."""
    return quality.report_timeliness(read_table(spark, source, RAW_FLIGHTS))


def event_field_quality(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count missing, parseable and malformed values per hour and typed event field."""
    return quality.event_field_quality(read_table(spark, source, FLIGHT_EVENTS))


def flight_consistency_audit(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count consistency violations in the fact table that pass the row count check but distort the marts."""
    return quality.flight_consistency_audit(read_table(spark, source, FLIGHTS))


def replay_reconciliation(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Replay the raw reports through the batch and streaming pipelines and reconcile the results by airline."""
    return publishing.replay_reconciliation(read_table(spark, source, RAW_FLIGHTS))
