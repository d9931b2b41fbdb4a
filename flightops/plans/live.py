"""Dashboard, panel and alert reports over a snapshot of the live tables.

For reproducibility, ``now`` defaults to a fixed timestamp in these reports, whereas the underlying
operators default to the current time. A panel's time range ends at ``now`` and starts at ``since``,
which defaults to 30 minutes earlier.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from flightops.functions.clock import resolve_timestamp
from flightops.jobs.live import refresh_dashboard
from flightops.operators import alerts, dashboards, live
from flightops.operators.dashboards import (
    SCOPE_LAST_5_MINUTES,
    SCOPE_RANGE,
    build_time_scopes,
)
from flightops.sources.tables import FLIGHTS_LIVE, LIVE_AIRLINE_STATS, TableSpec
from flightops.sources.warehouse import (
    WarehouseSource,
    open_warehouse,
    read_table,
    create_temp_warehouse,
)

SNAPSHOT_TIME = datetime(2026, 1, 16, 12, tzinfo=timezone.utc)


def _read_recent(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime,
    spec: TableSpec = FLIGHTS_LIVE,
) -> DataFrame:
    return read_table(
        spark, source, spec, since=resolve_timestamp(now) - live.LONG_WINDOW
    )


def _read_time_range(
    spark: SparkSession, source: WarehouseSource, now: datetime, since: datetime | None
) -> tuple[DataFrame, Column]:
    """Return live flights covering both the time range and the last 30 minutes, and the range's filter predicate."""
    default_start = resolve_timestamp(now) - live.LONG_WINDOW
    flights = read_table(
        spark,
        source,
        FLIGHTS_LIVE,
        min(resolve_timestamp(since or default_start), default_start),
    )
    return flights, build_time_scopes(now, since)[SCOPE_RANGE]


def live_dashboard_recent(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Build the recent-traffic dashboard: flight count, delay rate, status mix, volume and delay rate by airline."""
    flights, _ = _read_time_range(spark, source, now, since)
    return dashboards.build_recent_dashboard(
        flights, _read_recent(spark, source, now, LIVE_AIRLINE_STATS), now, since
    )


def live_dashboard_totals(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
    target: WarehouseSource | None = None,
) -> DataFrame:
    """Write the operations dashboard's eight charts and latest-events panel to ``target``, and return the chart data."""
    warehouse = (
        create_temp_warehouse(spark, "dashboard")
        if target is None
        else open_warehouse(spark, target)
    )
    return refresh_dashboard(
        read_table(spark, source, FLIGHTS_LIVE), warehouse, since, now
    ).points


def live_latest_events(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Return the 50 most recent events in the time range."""
    return live.live_latest_events(*_read_time_range(spark, source, now, since))


def live_headline_metrics(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Compute counts, rates and their colour bands for each time scope."""
    return dashboards.compute_headline_metrics(
        read_table(spark, source, FLIGHTS_LIVE), now, since
    )


def live_status_mix(
    spark: SparkSession, source: WarehouseSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the share of flights in each status, overall and for the last 30 minutes."""
    return dashboards.compute_status_shares(
        read_table(spark, source, FLIGHTS_LIVE), now
    )


def live_flight_count(
    spark: SparkSession, source: WarehouseSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count flights in the last five minutes."""
    return live.count_live_flights(
        _read_recent(spark, source, now), build_time_scopes(now)[SCOPE_LAST_5_MINUTES]
    )


def live_delay_rate(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the percentage of all non-cancelled live flights that are not on time."""
    return live.compute_delay_rate(read_table(spark, source, FLIGHTS_LIVE))


def live_delayed_count(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Count flights in the time range that arrived more than 15 minutes late."""
    return live.count_delayed_flights(*_read_time_range(spark, source, now, since))


def live_cancel_rate(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Compute the percentage of flights in the time range that were cancelled."""
    return live.compute_cancel_rate(*_read_time_range(spark, source, now, since))


def live_volume(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count flights per ten-second bucket, ordered by time."""
    return live.compute_volume_series(read_table(spark, source, FLIGHTS_LIVE))


def live_airline_delay_rate(
    spark: SparkSession, source: WarehouseSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank airlines by delay rate over the last 30 minutes, using only the pre-aggregated counters."""
    return live.rank_airlines_by_delay_rate(
        _read_recent(spark, source, now, LIVE_AIRLINE_STATS), now
    )


def live_airline_avg_delay(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Rank airlines by average arrival delay in minutes."""
    return live.rank_airlines_by_avg_delay(read_table(spark, source, FLIGHTS_LIVE))


def live_airline_cancel_rate(
    spark: SparkSession,
    source: WarehouseSource,
    now: datetime = SNAPSHOT_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Rank airlines by cancellation rate in the time range."""
    return live.rank_airlines_by_cancel_rate(
        *_read_time_range(spark, source, now, since)
    )


def delay_alert(
    spark: SparkSession, source: WarehouseSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check whether the delay rate over the last five minutes exceeds 35 percent."""
    return alerts.delay_alert(_read_recent(spark, source, now), now)


def alert_current_state(
    spark: SparkSession, source: WarehouseSource, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the high-delay alert's state at ``now``, or NoData if events have stopped arriving."""
    return alerts.alert_state_at(_read_recent(spark, source, now), now)


def alert_states(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the high-delay alert's state for each minute covered by the live table."""
    return alerts.alert_states(read_table(spark, source, FLIGHTS_LIVE))


def alert_episodes(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Derive the times at which the high-delay alert fired and resolved from the live table."""
    return alerts.alert_episodes(
        alerts.slot_counts(read_table(spark, source, FLIGHTS_LIVE))
    )


def alert_threshold_sweep(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Backtest how often and for how long the alert would have fired at thresholds from 25 to 50 percent."""
    return alerts.alert_threshold_sweep(read_table(spark, source, FLIGHTS_LIVE))
