"""Batch reports over the archived event topic and the live counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops import schemas
from flightops.jobs import retention
from flightops.operators import events, sketches
from flightops.sources.tables import (
    AIRLINE_MINUTE_STATS,
    FLIGHT_EVENTS,
    LIVE_AIRLINE_STATS,
)
from flightops.sources.warehouse import (
    WarehouseSource,
    read_table,
    create_temp_warehouse,
)


def parse_events(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Parse each record into the eleven event fields; malformed records yield nulls."""
    return events.parse_events(read_table(spark, source, FLIGHT_EVENTS)).select(
        "record_id", *schemas.EVENT_SCHEMA.names
    )


def airline_batch_stats(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Recompute the airline counters for each five-second micro-batch from the archived topic."""
    counter_input_fields = ("airline", "dep_delay", "arr_delay", "cancelled")
    return events.compute_airline_batch_stats(
        events.get_valid_events(
            read_table(spark, source, FLIGHT_EVENTS), counter_input_fields
        )
    )


def batch_audit(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count input records, valid flights and counter rows per five-second micro-batch."""
    return events.audit_batches(read_table(spark, source, FLIGHT_EVENTS))


def approx_event_lag(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate hourly percentiles of ingestion lag, to help choose a late-data threshold."""
    return sketches.estimate_event_lag_percentiles(
        events.get_valid_events(read_table(spark, source, FLIGHT_EVENTS), ())
    )


def compact_airline_counters(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compact the per-batch airline counters to one row per minute and airline, and return the stored table."""
    warehouse = create_temp_warehouse(spark, "counters")
    retention.compact_airline_counters(
        read_table(spark, source, LIVE_AIRLINE_STATS), warehouse
    )
    return warehouse.read(AIRLINE_MINUTE_STATS)
