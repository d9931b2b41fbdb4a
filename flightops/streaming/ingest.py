"""Streaming ingestion jobs: live events, archiving, quarantine, deduplication and monthly file loads."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightops import schemas
from flightops.functions.clock import format_interval
from flightops.operators.cleaning import clean_flights
from flightops.operators.events import (
    get_valid_events,
    compute_airline_batch_stats,
    classify_events,
    drop_invalid,
    parse_events,
    get_rejected_records,
)
from flightops.session import cached
from flightops.sources import tables
from flightops.sources.raw_csv import Multiline, watch_csv_tree
from flightops.sources.tables import BatchId
from flightops.sources.topics import Topic
from flightops.sources.warehouse import Warehouse
from flightops.streaming.runner import StreamJob, StreamSettings

log = logging.getLogger(__name__)

# Typical size of a CSV line containing all fields of an on-time report.
_BYTES_PER_REPORT = 450


def start_live_ingest(
    topic: Topic, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Append each micro-batch's valid events, including late ones, and its airline counters to the live tables."""
    flights_table, stats_table = map(warehouse.table, tables.LIVE_TABLES)
    flights_table.create_if_missing()
    stats_table.create_if_missing()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            received_count, valid_count, stats_count = batch_df.count(), 0, 0
            if received_count:
                valid_df = drop_invalid(batch_df)
                valid_count = flights_table.append_batch(valid_df, batch_id)
                stats_count = stats_table.append_batch(
                    compute_airline_batch_stats(valid_df), batch_id
                )
        log.info(
            "batch %d: %d records, %d valid flights, %d counter rows",
            batch_id.number,
            received_count,
            valid_count,
            stats_count,
        )

    job = StreamJob(warehouse.spark, settings)
    events_df = classify_events(parse_events(job.subscribe(topic))).drop(
        "record_id", "value"
    )
    return job.start(events_df, process_batch, appends_to=[flights_table, stats_table])


def start_archive(
    topic: Topic, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Archive every raw record, so that audits and backfills do not depend on the topic's retention."""
    job = StreamJob(warehouse.spark, settings)
    return job.append_to(warehouse.table(tables.FLIGHT_EVENTS), job.subscribe(topic))


def start_quarantine(
    topic: Topic, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Quarantine the records that the live job rejects, with the rejection reason, for inspection and replay."""
    job = StreamJob(warehouse.spark, settings)
    return job.append_to(
        warehouse.table(tables.QUARANTINED_EVENTS),
        get_rejected_records(job.subscribe(topic)),
    )


def _deduplicate_within_partitions(events_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition. Streaming deduplication has no map-side
    step before its shuffle, so a retry storm would otherwise send all its duplicates to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("digest")
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    return events_df.mapInArrow(deduplicate_batches, events_df.schema)


def start_deduplicated_ingest(
    topic: Topic,
    warehouse: Warehouse,
    settings: StreamSettings,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate and append valid events. Events have no ID, so duplicates are records with an identical payload.

    The state store holds a 32-byte digest per event and is unbounded by default. ``max_lateness``
    sets a watermark that bounds it, at the cost of dropping events that arrive later than that.
    """
    job = StreamJob(warehouse.spark, settings)
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    events_df = _deduplicate_within_partitions(
        get_valid_events(job.subscribe(topic)).select(
            digest, *schemas.LIVE_FLIGHT_SCHEMA.names
        )
    )
    if max_lateness is not None:
        events_df = events_df.withWatermark("event_time", format_interval(max_lateness))
    return job.append_to(
        warehouse.table(tables.DISTINCT_EVENTS),
        events_df.dropDuplicates(["event_time", "digest"]),
    )


def start_monthly_file_load(
    landing_dir: str,
    warehouse: Warehouse,
    settings: StreamSettings,
    multiline: Multiline = False,
) -> StreamingQuery:
    """Append each CSV file under ``landing_dir`` to the fact table once, including files already present."""
    raw_df = watch_csv_tree(
        warehouse.spark,
        landing_dir,
        settings.max_records * _BYTES_PER_REPORT,
        multiline,
    )
    return StreamJob(warehouse.spark, settings).append_to(
        warehouse.table(tables.FLIGHTS), clean_flights(raw_df)
    )
