"""Evaluate the high-delay alert on a wall-clock schedule, so that a stalled feed is reported as NoData."""

from __future__ import annotations

from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.clock import last_tick, collect_timestamp
from flightops.operators.alert_clock import evaluate_ticks, count_by_tick_range
from flightops.operators.alerts import HIGH_DELAY_RULE, AlertRule
from flightops.session import cached
from flightops.sources import tables
from flightops.sources.tables import BatchId
from flightops.sources.topics import Topic
from flightops.sources.warehouse import ParquetWarehouse
from flightops.streaming.runner import StreamJob, StreamSettings

_CLOCK_CHECKS_PER_TICK = 4


def read_current_alert_state(warehouse: ParquetWarehouse) -> DataFrame:
    """Return the latest stored tick, if any. Only the latest daily partition is read."""
    ticks_table = warehouse.table(tables.ALERT_TICKS)
    return (
        ticks_table.read_partitions(sorted(ticks_table.stored_partitions())[-1:])
        .orderBy(F.desc("time"))
        .limit(1)
    )


class _AlertMonitor:
    """Evaluates alert ticks on each micro-batch and on a timer, with a lock to serialize the updates."""

    def __init__(
        self, warehouse: ParquetWarehouse, now: datetime | None, rule: AlertRule
    ):
        self._warehouse = warehouse
        self._now = now
        self._rule = rule
        self.seen = warehouse.table(tables.ALERT_SIGHTINGS)
        self.ticks = warehouse.table(tables.ALERT_TICKS)
        self.seen.create_if_missing()
        self.ticks.create_if_missing()
        self._turn = Lock()

    def take(self, records_df: DataFrame, batch_id: BatchId) -> None:
        """Append a micro-batch's counts and update the ticks, re-evaluating past ones if the batch was read late."""
        with cached(
            count_by_tick_range(records_df, self._rule)
        ) as counts_df, self._turn:
            self.seen.append_batch(counts_df, batch_id)
            self._store_ticks(collect_timestamp(counts_df, F.min("first_tick")))

    def follow_clock(self) -> None:
        with self._turn:
            self._store_ticks(None)

    def _store_ticks(self, recompute_from: datetime | None) -> None:
        interval = self._rule.every
        last_stored_tick = collect_timestamp(
            read_current_alert_state(self._warehouse), F.max("time")
        )
        start = min(
            filter(
                None, [recompute_from, last_stored_tick and last_stored_tick + interval]
            ),
            default=None,
        )
        end = max(filter(None, [last_tick(self._now, interval), last_stored_tick]))
        if last_stored_tick is None:
            start = collect_timestamp(self.seen.read(), F.min("first_tick"))
        if start is not None and start <= end:
            previous_tick_df = self.ticks.read(start - interval, start - interval)
            self.ticks.upsert(
                evaluate_ticks(
                    self.seen.read(since=start),
                    start,
                    end,
                    previous_tick_df,
                    self._rule,
                )
            )

    def compact(self) -> None:
        with self._turn:
            self.seen.compact()


def run_alert_monitor(
    topic: Topic,
    warehouse: ParquetWarehouse,
    settings: StreamSettings,
    now: datetime | None = None,
    rule: AlertRule = HIGH_DELAY_RULE,
) -> None:
    """Store the alert state for every tick from the first record up to ``now``, blocking until the stream ends.

    ``now`` defaults to the current time, in which case ticks advance even when no records arrive.
    """
    monitor = _AlertMonitor(warehouse, now, rule)
    job = StreamJob(warehouse.spark, settings)

    def process_batch(records_df: DataFrame, batch_id: BatchId) -> None:
        monitor.take(records_df, batch_id)
        if settings.compacts_after(batch_id):
            monitor.compact()

    query = job.start(job.subscribe(topic).drop("record_id"), process_batch)
    try:
        while not query.awaitTermination(
            rule.every.total_seconds() / _CLOCK_CHECKS_PER_TICK
        ):
            monitor.follow_clock()
    finally:
        query.stop()
    monitor.follow_clock()
