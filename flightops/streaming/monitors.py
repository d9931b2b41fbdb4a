"""Streaming jobs that maintain time series, alert and route status tables from the event stream.

By default, the aggregations count every event, however late it arrives. Their state is one row per time
bucket and group, so it grows with time rather than event volume. ``max_lateness`` sets a watermark
that bounds the state, at the cost of dropping events that arrive later than that.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightops.functions.aggregates import all_not_null
from flightops.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    format_interval,
    last_tick,
    collect_timestamp,
)
from flightops.operators.alerts import (
    HIGH_DELAY_RULE,
    AlertRule,
    alert_episodes,
    slot_counts,
)
from flightops.operators.events import get_valid_events
from flightops.operators.live import (
    SHORT_WINDOW,
    airline_delay_windows,
    count_flights_by_bucket,
)
from flightops.operators.runs import FEED_SESSION_GAP, feed_spans
from flightops.session import cached
from flightops.sources import tables
from flightops.sources.tables import BatchId
from flightops.sources.topics import Topic
from flightops.sources.warehouse import ParquetWarehouse, Warehouse
from flightops.streaming.runner import StreamJob, StreamSettings

DEFAULT_WATERMARK_DELAY = 10 * MINUTE


def _read_live_flights(
    job: StreamJob, topic: Topic, max_lateness: timedelta | None, *columns: str
) -> DataFrame:
    flights = get_valid_events(job.subscribe(topic), columns)
    return (
        flights
        if max_lateness is None
        else flights.withWatermark("event_time", format_interval(max_lateness))
    )


def start_volume(
    topic: Topic,
    warehouse: ParquetWarehouse,
    settings: StreamSettings,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert flight counts per ten-second bucket; a late event updates its stored bucket."""
    job = StreamJob(warehouse.spark, settings)
    return job.upsert_into(
        warehouse.table(tables.VOLUME),
        count_flights_by_bucket(_read_live_flights(job, topic, max_lateness)),
    )


def start_closed_volume(
    topic: Topic,
    warehouse: Warehouse,
    settings: StreamSettings,
    max_lateness: timedelta = DEFAULT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Append the final count of each ten-second bucket once the ``max_lateness`` watermark passes its end."""
    job = StreamJob(warehouse.spark, settings)
    buckets = count_flights_by_bucket(_read_live_flights(job, topic, max_lateness))
    return job.append_to(warehouse.table(tables.CLOSED_VOLUME), buckets)


def start_airline_delay_rate(
    topic: Topic,
    warehouse: ParquetWarehouse,
    settings: StreamSettings,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each airline's delay rate over five-minute windows that slide every minute."""
    job = StreamJob(warehouse.spark, settings)
    flights = _read_live_flights(
        job, topic, max_lateness, "airline", "cancelled", "delay_category"
    )
    delay_rates = airline_delay_windows(flights, SHORT_WINDOW, MINUTE)
    return job.upsert_into(warehouse.table(tables.AIRLINE_DELAY_WINDOWS), delay_rates)


def start_feed_spans(
    topic: Topic,
    warehouse: ParquetWarehouse,
    settings: StreamSettings,
    max_lateness: timedelta | None = None,
    silence: timedelta = FEED_SESSION_GAP,
) -> StreamingQuery:
    """Upsert the intervals from which ``runs.build_feed_sessions`` derives each airport's reporting sessions.

    The sessions themselves are not stored, because a single late event can merge two of them.
    """
    job = StreamJob(warehouse.spark, settings)
    intervals = feed_spans(
        _read_live_flights(job, topic, max_lateness, "origin"), silence
    )
    return job.upsert_into(warehouse.table(tables.FEED_SPANS), intervals)


def start_alert_episodes(
    topic: Topic,
    warehouse: ParquetWarehouse,
    settings: StreamSettings,
    max_lateness: timedelta | None = None,
    rule: AlertRule = HIGH_DELAY_RULE,
) -> StreamingQuery:
    """Maintain the table of alert episodes, recording when each fired and resolved.

    A late event can extend, split or retract an earlier episode, so each batch recomputes episodes from
    two counts per minute. Only episodes that overlap the earliest affected day or a later one are recomputed.
    """
    counts_table = warehouse.table(tables.ALERT_COUNTS)
    episodes_table = warehouse.table(tables.ALERT_EPISODES)
    counts_table.create_if_missing()
    episodes_table.create_if_missing()

    def update_episodes(updated_counts: DataFrame, _: BatchId) -> None:
        with cached(updated_counts):
            counts_table.upsert(updated_counts)
            earliest_slot = collect_timestamp(
                updated_counts, F.min(F.greatest("slot", F.lit(EPOCH)))
            )
        if earliest_slot == EPOCH:
            # A corrupt timestamp may be too far in the past for date arithmetic, so recompute everything.
            episodes_table.replace(alert_episodes(counts_table.read(), rule))
        elif earliest_slot is not None:
            start_day = last_tick(earliest_slot - rule.hold, DAY)
            first_fired_at = (
                collect_timestamp(
                    episodes_table.read(since=start_day),
                    F.min(F.greatest("fired_at", F.lit(EPOCH))),
                )
                or start_day
            )
            since = min(first_fired_at, start_day) - rule.hold
            updated_episodes = alert_episodes(
                counts_table.read(since - rule.span), rule, since
            ).filter(F.col("resolved_at") >= start_day)
            episodes_table.replace_partitions(
                updated_episodes, episodes_table.stored_partitions(since=start_day)
            )

    job = StreamJob(warehouse.spark, settings)
    flights = _read_live_flights(
        job, topic, max_lateness, "cancelled", "delay_category"
    )
    return job.start(slot_counts(flights, rule), update_episodes, "update")


def start_route_status(
    topic: Topic,
    warehouse: ParquetWarehouse,
    settings: StreamSettings,
    buckets: int = tables.ROUTE_STATUS_BUCKETS,
) -> StreamingQuery:
    """Upsert the latest event for each airline and route. A late event never overwrites a newer one.

    A new table is hash-partitioned by origin into ``buckets`` partitions; a batch rewrites only those with changed rows.
    """
    status_table = warehouse.table(
        replace(tables.ROUTE_STATUS, partitioning=tables.hashed("origin", buckets))
    )
    status_table.create_if_missing()
    job = StreamJob(warehouse.spark, settings)
    columns = status_table.spec.columns
    route_events = (
        get_valid_events(job.subscribe(topic), columns)
        .filter(all_not_null("origin", "dest"))
        .select(*columns)
    )
    return job.start(
        route_events,
        lambda events, _: status_table.upsert(
            events, precedence=("event_time", "record_id")
        ),
    )
