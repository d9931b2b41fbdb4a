"""Tests for file-based topics: file discovery, micro-batching and the resulting table contents."""

import os
import time
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from flightops import schemas
from flightops.jobs.live import run_live
from flightops.operators.events import flights_to_events
from flightops.sources import tables
from flightops.sources.parquet import ParquetTable
from flightops.sources.topics import ArchivedTopic, FolderTopic
from flightops.streaming.ingest import start_live_ingest, start_quarantine
from flightops.streaming.runner import StreamSettings
from tests import build
from tests.build import NOON, at, make_event_json
from tests.compare import collect_rows
from tests.faults import stopped_after


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


@pytest.fixture
def settings(tmp_path):
    return StreamSettings.backfill(tmp_path / "checkpoint")


def as_lines(path, *values):
    path.write_text("\n".join(values))


def as_archive(path, *values):
    pq.write_table(
        build.make_arrow_table(schemas.RECORD_SCHEMA, build.make_record_rows(values)),
        path,
    )


@pytest.mark.parametrize(
    ("kind", "write"), [(FolderTopic, as_lines), (ArchivedTopic, as_archive)]
)
def test_late_file_with_old_mtime_is_ingested_once_after_restart(
    warehouse, folder, settings, kind, write
):
    write(folder / "new", make_event_json(origin="NEW"))
    start_live_ingest(kind(str(folder)), warehouse, settings).awaitTermination()
    write(folder / "old", make_event_json(origin="OLD"))
    os.utime(folder / "old", (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        start_live_ingest(kind(str(folder)), warehouse, settings).awaitTermination()
    assert sorted(
        collect_rows(warehouse.read(tables.FLIGHTS_LIVE).select("origin"))
    ) == [("NEW",), ("OLD",)]


def test_starting_from_latest_skips_backlog_in_one_batch(warehouse, folder, settings):
    for i in range(8):
        as_lines(folder / f"old-{i}", make_event_json(origin="OLD"))
    settings = replace(settings, start="latest", max_records=1)
    start_live_ingest(FolderTopic(str(folder)), warehouse, settings).awaitTermination()
    as_lines(folder / "new", make_event_json(origin="NEW"))
    query = start_live_ingest(FolderTopic(str(folder)), warehouse, settings)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert collect_rows(warehouse.read(tables.FLIGHTS_LIVE).select("origin")) == [
        ("NEW",)
    ]


def test_duplicate_json_keys_are_ingested_and_trailing_garbage_is_quarantined(
    warehouse, folder, settings, tmp_path
):
    # Adversarial records for the JSON parser.
    duplicate_key_events = [
        make_event_json(dep_delay=70)[:-1] + ', "dep_delay": "x"}',
        make_event_json(cancelled=1)[:-1] + ', "cancelled": 1.0}',
    ]
    as_lines(folder / "events", *duplicate_key_events, make_event_json() + ",{}] junk")
    start_live_ingest(FolderTopic(str(folder)), warehouse, settings).awaitTermination()
    start_quarantine(
        FolderTopic(str(folder)), warehouse, StreamSettings.backfill(tmp_path / "q")
    ).awaitTermination()
    ingested_df = warehouse.read(tables.FLIGHTS_LIVE).select(
        "dep_delay", "cancelled", "delay_category"
    )
    assert (
        set(collect_rows(ingested_df)) == {(None, 0, "On time"), (0.0, 0, "On time")}
        and ingested_df.count() == 2
    )
    assert collect_rows(warehouse.read(tables.QUARANTINED_EVENTS).select("reason")) == [
        ("malformed",)
    ]


def test_live_pipeline_recovers_from_interruption_and_reports_two_hour_range(
    warehouse, folder, settings
):
    event_times = map(at, (-1440, -136, -135, -15, 5))
    as_lines(
        folder / "events",
        *(
            make_event_json(event_time=event_time, arr_delay=30)
            for event_time in event_times
        ),
    )
    job_args = (
        FolderTopic(str(folder)),
        warehouse,
        settings,
        NOON,
        timedelta(days=1),
        at(-135),
        at(-15),
    )
    with stopped_after(ParquetTable, "keep_only"):
        run_live(*job_args)
    points_df, latest_events_df = run_live(*job_args)
    panel_values = {panel: value for panel, _, _, value in collect_rows(points_df)}
    assert (panel_values["flights"], panel_values["delayed_flights"]) == (4, 2)
    assert collect_rows(latest_events_df.select("event_time")) == [
        (at(-15),),
        (at(-135),),
    ]
