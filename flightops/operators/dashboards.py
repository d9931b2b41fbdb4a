"""Live dashboard queries. Each scans the live flights once, regardless of the number of panels and scopes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, any_of, percent, total
from flightops.functions.clock import (
    bucket_start,
    in_range,
    in_trailing_window,
    resolve_timestamp,
)
from flightops.functions.labels import (
    CANCELLATION_RATE_THRESHOLDS,
    DELAY_RATE_THRESHOLDS,
    threshold_band,
)
from flightops.operators.live import (
    LONG_WINDOW,
    SHORT_WINDOW,
    VOLUME_BUCKET,
    compute_airline_delay_rates,
    live_counter_exprs,
    live_latest_events,
    status_column,
    aggregate_live_metrics,
    with_live_metrics,
)

SCOPE_ALL = "all"
SCOPE_LAST_5_MINUTES = "last_5_minutes"
SCOPE_LAST_30_MINUTES = "last_30_minutes"
SCOPE_RANGE = "range"


class Panel(NamedTuple):
    """A metric from ``live.aggregate_live_metrics`` in one scope, optionally grouped ``by`` status, airline or time."""

    name: str
    figure: str
    scope: str
    by: str | None = None


class TotalsDashboard(NamedTuple):
    """Data points for the eight chart panels, plus the latest events for the table panel."""

    points: DataFrame
    latest_events: DataFrame


RECENT_PANELS = (
    Panel("flights", "flights", SCOPE_LAST_5_MINUTES),
    Panel("delay_rate", "delay_rate", SCOPE_LAST_5_MINUTES),
    Panel("status_mix", "flights", SCOPE_LAST_30_MINUTES, by="status"),
    Panel("volume", "flights", SCOPE_RANGE, by="time"),
)
TOTALS_PANELS = (
    Panel("flights", "flights", SCOPE_ALL),
    Panel("delay_rate", "delay_rate", SCOPE_ALL),
    Panel("status_mix", "flights", SCOPE_ALL, by="status"),
    Panel("volume", "flights", SCOPE_ALL, by="time"),
    Panel("airline_avg_delay", "avg_arr_delay", SCOPE_ALL, by="airline"),
    Panel("delayed_flights", "delayed_flights", SCOPE_RANGE),
    Panel("cancellation_rate", "cancellation_rate", SCOPE_RANGE),
    Panel("airline_cancel_rate", "cancellation_rate", SCOPE_RANGE, by="airline"),
)


def build_time_scopes(
    now: datetime | None = None, start: datetime | None = None
) -> dict[str, Column]:
    """Map each scope name to its filter. The range runs from ``start`` (default: 30 minutes earlier) to ``now``."""
    now = resolve_timestamp(now)
    return {
        SCOPE_ALL: F.lit(True),
        SCOPE_LAST_5_MINUTES: in_trailing_window(SHORT_WINDOW, now),
        SCOPE_LAST_30_MINUTES: in_trailing_window(LONG_WINDOW, now),
        SCOPE_RANGE: in_range(start or now - LONG_WINDOW, now),
    }


def _aggregate_by_scope(
    live: DataFrame, scopes: Mapping[str, Column], *keys: Column
) -> DataFrame:
    """Return partial aggregates to be summed by ``scope`` and ``keys``.

    Aggregation runs before the explode, so groups are duplicated per scope rather than individual flights.
    """
    membership_cols = [
        F.when(condition, name).alias(f"in_{name}")
        for name, condition in scopes.items()
    ]
    partial_aggs = aggregate_live_metrics(
        live, *membership_cols, *keys, scope=any_of(scopes.values())
    )
    scope = F.explode(F.array(*(f"in_{name}" for name in scopes)))
    return partial_aggs.withColumn("scope", scope).filter(all_not_null("scope"))


def _add_default_scope_rows(
    partial_aggs: DataFrame, scopes: Mapping[str, Column]
) -> DataFrame:
    """Add a placeholder row per scope so that scopes with no flights still report zero counts."""
    placeholders = partial_aggs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(scopes))).alias("scope")
    )
    return partial_aggs.unionByName(placeholders, allowMissingColumns=True)


def _sum_live_counters() -> list[Column]:
    return [total(name).alias(name) for name in live_counter_exprs()]


def _build_panel_point(panel: Panel) -> Column:
    is_visible = (F.col("scope") == panel.scope) & F.col("by").eqNullSafe(panel.by)
    if panel.by:
        is_visible &= (F.col("flights") > 0) & F.col(panel.figure).isNotNull()
    if panel.by == "airline":
        is_visible &= F.col("airline") != ""
    label = F.col(panel.by) if panel.by in ("status", "airline") else F.lit(None)
    time = F.col("time") if panel.by == "time" else F.lit(None)
    point = F.struct(
        F.lit(panel.name).alias("panel"),
        label.cast("string").alias("label"),
        time.cast("timestamp").alias("time"),
        F.col(panel.figure).cast("double").alias("value"),
    )
    return F.when(is_visible, point)


def build_dashboard(
    live: DataFrame, panels: Sequence[Panel], scopes: Mapping[str, Column]
) -> DataFrame:
    """Return one row per panel data point, with columns ``panel``, ``label``, ``time`` and ``value``."""
    scopes = {panel.scope: scopes[panel.scope] for panel in panels}
    dimensions = {
        "status": status_column(),
        "airline": F.col("airline"),
        "time": bucket_start("event_time", VOLUME_BUCKET).alias("time"),
    }
    used_dims = [dim for dim in dimensions if any(panel.by == dim for panel in panels)]
    partial_aggs = _add_default_scope_rows(
        _aggregate_by_scope(live, scopes, *(dimensions[dim] for dim in used_dims)),
        scopes,
    )
    grouped_by = F.coalesce(
        *(F.when(F.grouping(dim) == 0, dim) for dim in used_dims),
        F.lit(None).cast("string"),
    )
    totals = partial_aggs.groupingSets(
        [["scope"], *(["scope", dim] for dim in used_dims)], "scope", *used_dims
    ).agg(grouped_by.alias("by"), *_sum_live_counters())
    points = with_live_metrics(totals).select(
        F.explode(F.array(*map(_build_panel_point, panels))).alias("point")
    )
    return points.filter(all_not_null("point")).select("point.*")


def build_recent_dashboard(
    live: DataFrame,
    stats: DataFrame,
    now: datetime | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Build the recent traffic dashboard: four panels from live flights and one from the airline counters."""
    now = resolve_timestamp(now)
    airline_points = compute_airline_delay_rates(stats, now).select(
        F.lit("airline_delay_rate").alias("panel"),
        F.col("airline").alias("label"),
        F.col("delay_rate").alias("value"),
    )
    return build_dashboard(
        live, RECENT_PANELS, build_time_scopes(now, start)
    ).unionByName(airline_points, allowMissingColumns=True)


def build_totals_dashboard(
    live: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> TotalsDashboard:
    """Build totals over all live flights, plus the delays, cancellations and events from ``start`` to ``end``."""
    scopes = build_time_scopes(end, start)
    return TotalsDashboard(
        build_dashboard(live, TOTALS_PANELS, scopes),
        live_latest_events(live, scopes[SCOPE_RANGE]),
    )


def compute_headline_metrics(
    live: DataFrame, now: datetime | None = None, start: datetime | None = None
) -> DataFrame:
    """Return the single-value metrics and their colour bands, one row per time scope."""
    scopes = build_time_scopes(now, start)
    totals = (
        _add_default_scope_rows(_aggregate_by_scope(live, scopes), scopes)
        .groupBy("scope")
        .agg(*_sum_live_counters())
    )
    return with_live_metrics(totals).select(
        "scope",
        "flights",
        "delayed_flights",
        "delay_rate",
        "cancellation_rate",
        threshold_band("delay_rate", DELAY_RATE_THRESHOLDS).alias("delay_band"),
        threshold_band("cancellation_rate", CANCELLATION_RATE_THRESHOLDS).alias(
            "cancellation_band"
        ),
    )


def compute_status_shares(
    live: DataFrame,
    now: datetime | None = None,
    scopes: Sequence[str] = (SCOPE_ALL, SCOPE_LAST_30_MINUTES),
) -> DataFrame:
    """Return the flight count, percentage share and rank of each status within each named scope."""
    conditions = build_time_scopes(now)
    partial_aggs = _aggregate_by_scope(
        live, {name: conditions[name] for name in scopes}, status_column()
    )
    scope_window = Window.partitionBy("scope")
    return (
        partial_aggs.groupBy("scope", "status")
        .agg(F.sum("flights").alias("flights"))
        .withColumn("share", percent("flights", F.sum("flights").over(scope_window)))
        .withColumn(
            "position",
            F.row_number().over(scope_window.orderBy(F.desc("flights"), "status")),
        )
    )
