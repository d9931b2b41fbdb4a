"""CLI commands for the live streaming pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightops.cli.options import Command, CommandContext
from flightops.jobs import live, publishing, retention
from flightops.sources import tables
from flightops.streaming import alert_monitor, ingest, monitors, scoring
from flightops.streaming.runner import StreamSettings


def run_live(run: CommandContext) -> DataFrame:
    """Ingest the topic's available records, enforce retention and refresh the operations dashboard for a time range."""
    options = run.options
    settings = StreamSettings.backfill(options.checkpoint, options.max_records)
    panels = live.run_live(
        run.topic,
        run.warehouse,
        settings,
        options.now,
        options.retention,
        options.since,
        options.until,
    )
    return panels.points.orderBy("panel", "label", "time")


def publish(run: CommandContext) -> None:
    """Publish every row of the input files as a JSON flight event."""
    options = run.options
    publishing.publish_flight_events(
        run.spark, options.files, run.writable_topic, options.file, options.multiline
    )


def republish(run: CommandContext) -> None:
    """Repair quarantined records where possible and publish those not already sent."""
    publishing.republish_quarantined(
        run.warehouse, run.writable_topic, run.options.received_since
    )


def expire(run: CommandContext) -> DataFrame:
    """Enforce the retention period on the live flights and airline counters."""
    report = retention.expire_live_tables(
        run.warehouse, run.options.now, run.options.retention
    )
    return report.orderBy("table_name", "hour_start")


def compact(run: CommandContext) -> str:
    """Compact the airline counters into one row per minute and airline."""
    stats_df = run.warehouse.read(tables.LIVE_AIRLINE_STATS)
    return f"stored {retention.compact_airline_counters(stats_df, run.target)} rows"


def stream_live(run: CommandContext) -> None:
    """Append valid events and each micro-batch's airline counters to the live tables."""
    ingest.start_live_ingest(
        run.topic, run.warehouse, run.stream_settings
    ).awaitTermination()


def stream_archive(run: CommandContext) -> None:
    """Archive every record of the topic for audits and backfills."""
    ingest.start_archive(
        run.topic, run.warehouse, run.stream_settings
    ).awaitTermination()


def stream_quarantine(run: CommandContext) -> None:
    """Quarantine records that fail validation, along with the rejection reason."""
    ingest.start_quarantine(
        run.topic, run.warehouse, run.stream_settings
    ).awaitTermination()


def stream_distinct(run: CommandContext) -> None:
    """Append valid events, dropping duplicates caused by retries."""
    max_lateness = run.options.max_lateness
    ingest.start_deduplicated_ingest(
        run.topic, run.warehouse, run.stream_settings, max_lateness
    ).awaitTermination()


def stream_files(run: CommandContext) -> None:
    """Append CSV files to the fact table as they land, processing each file once."""
    options = run.options
    ingest.start_monthly_file_load(
        options.files, run.warehouse, run.stream_settings, options.multiline
    ).awaitTermination()


def _run_monitor(
    run: CommandContext, start_query: Callable[..., StreamingQuery]
) -> None:
    start_query(
        run.topic, run.folder_warehouse, run.stream_settings, run.options.max_lateness
    ).awaitTermination()


def stream_volume(run: CommandContext) -> None:
    """Maintain flight counts per ten-second window."""
    _run_monitor(run, monitors.start_volume)


def stream_closed_volume(run: CommandContext) -> None:
    """Append each ten-second window once it is finalized, by default ten minutes after it ends."""
    watermark_delay = run.options.max_lateness or monitors.DEFAULT_WATERMARK_DELAY
    monitors.start_closed_volume(
        run.topic, run.warehouse, run.stream_settings, watermark_delay
    ).awaitTermination()


def stream_airline_rates(run: CommandContext) -> None:
    """Maintain each airline's five-minute delay rate."""
    _run_monitor(run, monitors.start_airline_delay_rate)


def stream_alert(run: CommandContext) -> None:
    """Maintain the history of when the high-delay alert fired and cleared."""
    _run_monitor(run, monitors.start_alert_episodes)


def monitor_alert(run: CommandContext) -> None:
    """Evaluate the high-delay alert every minute of wall-clock time, whether or not events arrive."""
    alert_monitor.run_alert_monitor(
        run.topic, run.folder_warehouse, run.stream_settings, run.options.now
    )


def alert_state(run: CommandContext) -> DataFrame:
    """Show the latest alert state stored by monitor-alert and when that state began."""
    return alert_monitor.read_current_alert_state(run.folder_warehouse)


def stream_feeds(run: CommandContext) -> None:
    """Track the intervals during which each airport's feed was active."""
    _run_monitor(run, monitors.start_feed_spans)


def stream_routes(run: CommandContext) -> None:
    """Maintain a table of the latest status per airline and route."""
    num_buckets = run.options.buckets
    monitors.start_route_status(
        run.topic, run.folder_warehouse, run.stream_settings, num_buckets
    ).awaitTermination()


def stream_outlook(run: CommandContext) -> None:
    """Enrich each event with the delay risk of comparable flights, using the groups stored by outlook-levels."""
    scoring.start_event_outlook(
        run.topic, run.warehouse, run.stream_settings
    ).awaitTermination()


def stream_scores(run: CommandContext) -> None:
    """Score each event with the latest saved delay model."""
    scoring.start_event_scoring(
        run.topic, run.warehouse, run.stream_settings, run.options.models
    ).awaitTermination()


_LOCATION_OPTIONS = ("--topic", "--warehouse", "--checkpoint")
_BATCH_OPTIONS = ("--trigger", "--once", "--max-records")
_STREAM_OPTIONS = ("--start", *_BATCH_OPTIONS)
_STATEFUL_STREAM_OPTIONS = (*_STREAM_OPTIONS, "--max-lateness")

COMMANDS = (
    Command(
        "live",
        run_live,
        _LOCATION_OPTIONS,
        ("--max-records", "--now", "--retention", "--since", "--until"),
    ),
    Command("publish", publish, ("--files", "--topic"), ("--file", "--multiline")),
    Command("republish", republish, ("--warehouse", "--topic"), ("--received-since",)),
    Command("expire", expire, ("--warehouse",), ("--now", "--retention")),
    Command("compact", compact, ("--warehouse",), ("--target",)),
    Command("stream-live", stream_live, _LOCATION_OPTIONS, _STREAM_OPTIONS),
    Command("stream-archive", stream_archive, _LOCATION_OPTIONS, _STREAM_OPTIONS),
    Command("stream-quarantine", stream_quarantine, _LOCATION_OPTIONS, _STREAM_OPTIONS),
    Command(
        "stream-distinct", stream_distinct, _LOCATION_OPTIONS, _STATEFUL_STREAM_OPTIONS
    ),
    Command(
        "stream-files",
        stream_files,
        ("--files", "--warehouse", "--checkpoint"),
        (*_BATCH_OPTIONS, "--multiline"),
    ),
    Command(
        "stream-volume", stream_volume, _LOCATION_OPTIONS, _STATEFUL_STREAM_OPTIONS
    ),
    Command(
        "stream-closed-volume",
        stream_closed_volume,
        _LOCATION_OPTIONS,
        _STATEFUL_STREAM_OPTIONS,
    ),
    Command(
        "stream-airline-rates",
        stream_airline_rates,
        _LOCATION_OPTIONS,
        _STATEFUL_STREAM_OPTIONS,
    ),
    Command("stream-alert", stream_alert, _LOCATION_OPTIONS, _STATEFUL_STREAM_OPTIONS),
    Command(
        "monitor-alert", monitor_alert, _LOCATION_OPTIONS, (*_STREAM_OPTIONS, "--now")
    ),
    Command("alert-state", alert_state, ("--warehouse",)),
    Command("stream-feeds", stream_feeds, _LOCATION_OPTIONS, _STATEFUL_STREAM_OPTIONS),
    Command(
        "stream-routes",
        stream_routes,
        _LOCATION_OPTIONS,
        (*_STREAM_OPTIONS, "--buckets"),
    ),
    Command("stream-outlook", stream_outlook, _LOCATION_OPTIONS, _STREAM_OPTIONS),
    Command(
        "stream-scores",
        stream_scores,
        (*_LOCATION_OPTIONS, "--models"),
        _STREAM_OPTIONS,
    ),
)
