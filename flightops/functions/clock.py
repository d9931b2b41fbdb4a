"""Date parts, epoch-aligned time buckets and time range filters for the live dashboard panels."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def resolve_timestamp(timestamp: datetime | None = None) -> datetime:
    """Return ``timestamp`` as a timezone-aware datetime, assuming UTC if naive and the current time if None."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def last_tick(timestamp: datetime | None, interval: timedelta) -> datetime:
    """Floor ``timestamp``, or the current time if None, to the start of its epoch-aligned bucket."""
    return EPOCH + (resolve_timestamp(timestamp) - EPOCH) // interval * interval


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate of ``df``, such as a minimum, in UTC regardless of the system time zone."""
    (epoch_micros,) = df.agg(F.unix_micros(agg_expr)).first()
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark's window, watermark and trigger arguments."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def bucket_start(time_col: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket that contains ``time_col``."""
    epoch_micros = F.unix_micros(time_col)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_microseconds(width)))
    )


def shift_timestamp(
    time_col: ColumnOrName, step: timedelta, num_steps: Column | int = 1
) -> Column:
    """Shift ``time_col`` by ``num_steps`` whole steps of elapsed time, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(time_col) + F.lit(num_steps).cast("long") * to_microseconds(step)
    )


def format_utc(time_col: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format ``time_col`` as a string in UTC."""
    return F.to_csv(F.struct(time_col), {"timestampFormat": pattern, "timeZone": "UTC"})


def iso_weekday(date_col: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def in_trailing_window(
    duration: timedelta,
    now: datetime | None = None,
    time_col: ColumnOrName = "event_time",
) -> Column:
    """Return true at or after ``now - duration``. There is no upper bound, so events from a fast clock are kept."""
    return as_column(time_col) >= F.lit(resolve_timestamp(now) - duration)


def in_range(
    start: datetime, end: datetime, time_col: ColumnOrName = "event_time"
) -> Column:
    """Return true where ``time_col`` is between ``start`` and ``end``, inclusive."""
    return as_column(time_col).between(
        F.lit(resolve_timestamp(start)), F.lit(resolve_timestamp(end))
    )
