import logging
import os
import random
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq

from flightops import schemas
from flightops.sources import tables
from flightops.sources.parquet import ParquetTable
from flightops.sources.topics import ArchivedTopic, FolderTopic
from flightops.streaming import ingest
from flightops.streaming.runner import StreamSettings
from tests import build
from tests.build import NOON, at, make_event_json
from tests.compare import assert_same_rows, list_data_files, collect_rows
from tests.faults import stopped_after

# Deliberately invalid records: a null payload, truncated JSON and an unparseable event time.
MALFORMED_EVENTS = (None, make_event_json()[:30], make_event_json(event_time="soon"))


def test_live_ingest_writes_to_jdbc_warehouse(feed, database):
    feed.warehouse = database
    feed.run(ingest.start_live_ingest, make_event_json(origin=None), *MALFORMED_EVENTS)
    assert_same_rows(
        database.read(tables.FLIGHTS_LIVE), build.live(dict(origin=None, route="BBB"))
    )
    assert collect_rows(database.read(tables.LIVE_AIRLINE_STATS)) == [
        (at(0, 5), "AA", 1, 0, 1, 0, 0.0)
    ]


def test_live_ingest_starts_from_latest_and_limits_batch_size(warehouse, tmp_path):
    assert StreamSettings("x") == StreamSettings(
        "x", "latest", timedelta(seconds=5), 5_000
    )
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()

    def publish_event(origin):
        (tmp_path / origin).write_text(make_event_json(origin=origin))
        (tmp_path / origin).rename(topic_dir / origin)

    publish_event("OLD")
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), trigger=timedelta(milliseconds=100), max_records=1
    )
    query = ingest.start_live_ingest(FolderTopic(str(topic_dir)), warehouse, settings)
    try:
        publish_event("ONE")
        publish_event("TWO")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(tables.FLIGHTS_LIVE).select("origin"), [("ONE",), ("TWO",)]
    )
    assert max(progress.numInputRows for progress in query.recentProgress) == 1


def test_archive_stores_all_records_unmodified(feed, warehouse):
    feed.run(ingest.start_archive, make_event_json(), *MALFORMED_EVENTS)
    assert_same_rows(
        warehouse.read(tables.FLIGHT_EVENTS),
        build.make_records_df(make_event_json(), *MALFORMED_EVENTS),
    )


def test_quarantine_stores_each_rejected_record_exactly_once(feed, warehouse):
    with stopped_after(ParquetTable, "append_batch"):
        feed.run(ingest.start_quarantine, *MALFORMED_EVENTS, make_event_json())
    feed.run(ingest.start_quarantine, None)
    reasons_df = warehouse.read(tables.QUARANTINED_EVENTS).select("record_id", "reason")
    assert_same_rows(
        reasons_df,
        [(0, "malformed"), (1, "malformed"), (2, "bad_event_time"), (4, "malformed")],
    )


def test_deduplicates_across_batches_and_restarts(feed, warehouse):
    compact_json = make_event_json().replace(", ", ",")
    with stopped_after(ParquetTable, "append_batch"):
        feed.run(
            ingest.start_deduplicated_ingest,
            *[make_event_json()] * 50,
            make_event_json(event_time=at(5_000)),
            *MALFORMED_EVENTS,
        )
    feed.run(ingest.start_deduplicated_ingest, make_event_json(), compact_json)
    feed.run(ingest.start_deduplicated_ingest, compact_json, make_event_json())
    assert_same_rows(
        warehouse.read(tables.DISTINCT_EVENTS).select("event_time"),
        [(NOON,), (NOON,), (at(5_000),)],
    )


def test_watermark_bounds_deduplication_state(feed, warehouse):
    start_query = partial(
        ingest.start_deduplicated_ingest, max_lateness=timedelta(minutes=10)
    )
    feed.run(start_query, make_event_json(), make_event_json(event_time=at(60)))
    query = feed.run(start_query, make_event_json(), make_event_json(event_time=at(60)))
    assert warehouse.read(tables.DISTINCT_EVENTS).count() == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_file_load_splits_large_month_across_write_tasks(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    settings = StreamSettings.backfill(tmp_path / "checkpoint")
    row_count = build.write_large_month_csv(landing_dir / "2024/2024_1.csv")

    ingest.start_monthly_file_load(
        str(landing_dir), warehouse, settings
    ).awaitTermination()

    flights_table = warehouse.table(tables.FLIGHTS)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(flights_table.folder)
        )
        < 0.6 * row_count
    )
    assert_same_rows(
        flights_table.read().select("depdelay"), [(float(i),) for i in range(row_count)]
    )


def test_file_load_keeps_write_tasks_small_with_low_parallelism(
    spark, warehouse, configure, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": 1})
    landing_dir = tmp_path / "landing"
    settings = StreamSettings.backfill(tmp_path / "checkpoint")
    row_count = build.write_large_month_csv(landing_dir / "2024/2024_1.csv")
    original_conf = spark.conf.getAll

    query = ingest.start_monthly_file_load(str(landing_dir), warehouse, settings)
    assert spark.conf.getAll == original_conf
    query.awaitTermination()

    flights_table = warehouse.table(tables.FLIGHTS)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(flights_table.folder)
        )
        < 0.2 * row_count
    )
    assert_same_rows(
        flights_table.read().select("depdelay"), [(float(i),) for i in range(row_count)]
    )


def test_archive_keeps_write_tasks_small_for_large_input(
    warehouse, configure, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": 1})
    archive_path = tmp_path / "archive.parquet"
    settings = StreamSettings.backfill(tmp_path / "checkpoint")
    # Synthetic data: 40 MB of random hex digits, so that shuffle compression cannot shrink it.
    records = build.make_record_rows(
        random.Random(seed).randbytes(5_000).hex() for seed in range(4_000)
    )
    pq.write_table(
        build.make_arrow_table(schemas.RECORD_SCHEMA, records),
        archive_path,
        row_group_size=100,
        compression="none",
    )

    ingest.start_archive(
        ArchivedTopic(str(archive_path)), warehouse, settings
    ).awaitTermination()

    events_table = warehouse.table(tables.FLIGHT_EVENTS)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(events_table.folder)
        )
        <= 1_000
    )
    assert_same_rows(
        events_table.read().select("record_id"), [(i,) for i in range(4_000)]
    )
