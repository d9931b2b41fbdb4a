import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq

from flightops import schemas
from flightops.operators.alerts import AlertRule
from flightops.sources import tables
from flightops.sources.parquet import ParquetTable
from flightops.sources.topics import ArchivedTopic, FolderTopic
from flightops.streaming.alert_monitor import (
    read_current_alert_state,
    run_alert_monitor,
)
from flightops.streaming.runner import StreamSettings
from tests import build
from tests.build import at, make_event_json
from tests.compare import assert_same_rows, collect_rows
from tests.faults import stopped_after


def tick_time(minutes):
    """Return the timestamp ``minutes`` after 23:57, so that tick 3 falls on midnight."""
    return at(717 + minutes)


def test_ticks_use_only_received_records_and_keep_state_across_restarts_and_midnight(
    warehouse, tmp_path
):
    (tmp_path / "topic").mkdir()
    monitor_args = (
        ArchivedTopic(str(tmp_path / "topic")),
        warehouse,
        StreamSettings.backfill(tmp_path / "checkpoint"),
    )

    def run_until(end_tick, *records):
        rows = build.make_record_rows(
            dict(received_at=received_at, value=value) for received_at, value in records
        )
        if rows:
            pq.write_table(
                build.make_arrow_table(schemas.RECORD_SCHEMA, rows),
                tmp_path / f"topic/{end_tick}",
            )
        run_alert_monitor(*monitor_args, tick_time(end_tick))

    run_until(
        4,
        (tick_time(-1), None),
        (tick_time(0), make_event_json(event_time=tick_time(1), dep_delay=15)),
    )
    with stopped_after(ParquetTable, "append_batch"):
        run_until(
            5,
            *[(tick_time(3), make_event_json(event_time=tick_time(-1)))] * 2,
            (tick_time(3), make_event_json(event_time=tick_time(-60))),
        )
    run_until(6)
    run_until(3_000)
    assert_same_rows(
        warehouse.read(tables.ALERT_TICKS, until=tick_time(7)),
        [
            (tick_time(0), 0, None, "NoData", tick_time(0)),
            (tick_time(1), 1, 100.0, "Pending", tick_time(1)),
            (tick_time(2), 1, 100.0, "Alerting", tick_time(2)),
            (tick_time(3), 1, 100.0, "Alerting", tick_time(2)),
            (tick_time(4), 3, 33.3, "Normal", tick_time(4)),
            (tick_time(5), 1, 100.0, "Pending", tick_time(5)),
            (tick_time(6), 1, 100.0, "Alerting", tick_time(6)),
            (tick_time(7), 0, None, "NoData", tick_time(7)),
        ],
    )
    assert warehouse.read(tables.ALERT_TICKS).count() == 3_001
    assert collect_rows(read_current_alert_state(warehouse)) == [
        (tick_time(3_000), 0, None, "NoData", tick_time(7))
    ]


def test_running_monitor_emits_ticks_without_new_records(
    spark, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic/only").write_text(make_event_json())
    one_second = timedelta(seconds=1)
    writes = []
    original_upsert = ParquetTable.upsert
    monkeypatch.setattr(
        ParquetTable, "upsert", lambda *args: writes.append(original_upsert(*args))
    )
    settings = StreamSettings(str(tmp_path / "checkpoint"), "earliest", one_second)
    rule = AlertRule(span=one_second, every=one_second, hold=one_second)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_alert_monitor,
            FolderTopic(str(tmp_path / "topic")),
            warehouse,
            settings,
            None,
            rule,
        )
        deadline = time.monotonic() + 120
        while len(writes) < 2 and not future.done() and time.monotonic() < deadline:
            time.sleep(0.2)
        ticked_while_running = len(writes) >= 2
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert (
        ticked_while_running
        and read_current_alert_state(warehouse).first().state == "NoData"
    )
