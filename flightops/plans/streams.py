"""Backfill plans that run each streaming job to completion over the archived topic and return its output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightops.functions.clock import MINUTE
from flightops.jobs.outlook import refresh_outlook_levels
from flightops.jobs.publishing import republish_quarantined
from flightops.jobs.training import train_delay_model
from flightops.operators.runs import build_feed_sessions
from flightops.plans.live import SNAPSHOT_TIME
from flightops.sources import tables
from flightops.sources.topics import FolderTopic, open_archived_topic
from flightops.sources.warehouse import (
    ParquetWarehouse,
    WarehouseSource,
    read_table,
    create_temp_warehouse,
)
from flightops.streaming import ingest, monitors, scoring
from flightops.streaming.alert_monitor import run_alert_monitor
from flightops.streaming.runner import StreamSettings

MONITOR_END_TIME = SNAPSHOT_TIME + 30 * MINUTE


def _backfill(
    warehouse: ParquetWarehouse,
    source: WarehouseSource,
    start: Callable[..., StreamingQuery],
) -> ParquetWarehouse:
    topic = open_archived_topic(warehouse.spark, source)
    start(
        topic, warehouse, StreamSettings.backfill(warehouse.root / "checkpoint")
    ).awaitTermination()
    return warehouse


def live_ingest(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Ingest and classify valid events and return the live detail table. Also writes the airline counters."""
    return _backfill(
        create_temp_warehouse(spark, "live"), source, ingest.start_live_ingest
    ).read(tables.FLIGHTS_LIVE)


def quarantine_events(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the records that fail streaming validation, with the rejection reason."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "quarantine"), source, ingest.start_quarantine
    )
    return warehouse.read(tables.QUARANTINED_EVENTS)


def replay_quarantined_events(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Repair and re-ingest quarantined records, and return the recovered live flights."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "repair"), source, ingest.start_quarantine
    )
    repaired_topic = FolderTopic(str(warehouse.root / "repaired"))
    republish_quarantined(warehouse, repaired_topic)
    settings = StreamSettings.backfill(warehouse.root / "replay-checkpoint")
    ingest.start_live_ingest(repaired_topic, warehouse, settings).awaitTermination()
    return warehouse.read(tables.FLIGHTS_LIVE)


def stream_dedup_events(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return valid events with the duplicates caused by delivery retries removed."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "distinct"),
        source,
        ingest.start_deduplicated_ingest,
    )
    return warehouse.read(tables.DISTINCT_EVENTS).drop(
        "route", "cancellation_code", "distance", "delay_category"
    )


def stream_volume(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count flights per ten-second tumbling window, including late-arriving events."""
    return _backfill(
        create_temp_warehouse(spark, "volume"), source, monitors.start_volume
    ).read(tables.VOLUME)


def stream_airline_delay_rate(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Compute each airline's delay rate over a five-minute window that slides every minute."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "rates"), source, monitors.start_airline_delay_rate
    )
    return warehouse.read(tables.AIRLINE_DELAY_WINDOWS)


def stream_alert_episodes(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the high-delay alert episodes, with the times each fired and cleared."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "alert"), source, monitors.start_alert_episodes
    )
    return warehouse.read(tables.ALERT_EPISODES)


def stream_alert_monitor(
    spark: SparkSession, source: WarehouseSource, now: datetime = MONITOR_END_TIME
) -> DataFrame:
    """Evaluate the high-delay alert every minute up to ``now``, using only records received before each tick."""
    warehouse = create_temp_warehouse(spark, "monitor")
    settings = StreamSettings.backfill(warehouse.root / "checkpoint")
    run_alert_monitor(open_archived_topic(spark, source), warehouse, settings, now)
    return warehouse.read(tables.ALERT_TICKS)


def stream_feed_sessions(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Sessionize each airport's event feed; the alert cannot detect delays during gaps between sessions."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "feed"), source, monitors.start_feed_spans
    )
    return build_feed_sessions(warehouse.read(tables.FEED_SPANS))


def stream_route_status(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the latest status for each airline and route."""
    warehouse = _backfill(
        create_temp_warehouse(spark, "board"), source, monitors.start_route_status
    )
    return warehouse.read(tables.ROUTE_STATUS)


def stream_event_outlook(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Enrich each event with the delay risk of comparable scored flights."""
    warehouse = create_temp_warehouse(spark, "event-outlook")
    refresh_outlook_levels(
        read_table(spark, source, tables.PREDICTIONS), warehouse, weekdays=False
    )
    return (
        _backfill(warehouse, source, scoring.start_event_outlook)
        .read(tables.EVENT_OUTLOOK)
        .drop("event_time")
    )


def stream_score_events(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Train and save a delay model on the full fact table, then use it to score each event."""
    warehouse = create_temp_warehouse(spark, "event-scores")
    models_dir = str(warehouse.root / "models")
    train_delay_model(spark, source, models_dir)
    _backfill(
        warehouse, source, partial(scoring.start_event_scoring, models=models_dir)
    )
    return warehouse.read(tables.EVENT_SCORES).drop("event_time")
