"""Live pipeline from the topic to the operations dashboard."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from flightops.functions.clock import resolve_timestamp
from flightops.jobs.retention import RETENTION, enforce_retention
from flightops.operators.dashboards import TotalsDashboard, build_totals_dashboard
from flightops.sources import tables
from flightops.sources.topics import Topic
from flightops.sources.warehouse import Warehouse
from flightops.streaming.ingest import start_live_ingest
from flightops.streaming.runner import StreamSettings

_PANEL_TABLES = (tables.DASHBOARD_POINTS, tables.DASHBOARD_EVENTS)


def refresh_dashboard(
    live_df: DataFrame,
    target: Warehouse,
    start: datetime | None = None,
    end: datetime | None = None,
) -> TotalsDashboard:
    """Overwrite and return the two tables backing all nine panels. The time range defaults to the last 30 minutes."""
    for spec, panel_df in zip(
        _PANEL_TABLES, build_totals_dashboard(live_df, start, end)
    ):
        target.table(spec).replace(panel_df)
    return TotalsDashboard(*map(target.read, _PANEL_TABLES))


def run_live(
    topic: Topic,
    warehouse: Warehouse,
    settings: StreamSettings,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
    start: datetime | None = None,
    end: datetime | None = None,
) -> TotalsDashboard:
    """Ingest the available messages, enforce retention as of ``now``, and refresh the dashboard for a time range.

    Each step is idempotent, so an interrupted run can be restarted with the same checkpoint.
    """
    start_live_ingest(
        topic, warehouse, replace(settings, trigger=None)
    ).awaitTermination()
    now = resolve_timestamp(now)
    enforce_retention(warehouse, now, retention)
    return refresh_dashboard(
        warehouse.read(tables.FLIGHTS_LIVE), warehouse, start, end or now
    )
