"""Warehouse table definitions: schemas, partitioning and sort order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from flightops import schemas
from flightops.functions.aggregates import all_of
from flightops.functions.clock import resolve_timestamp
from flightops.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIME,
    build_schema,
)


class BatchId(NamedTuple):
    """Identifies a micro-batch. Batch numbers restart with each new checkpoint, so ``stream`` disambiguates them."""

    stream: str
    number: int


@dataclass(frozen=True)
class Partitioning:
    """Partitions a Parquet table into ``<name>=<value>`` directories, where the value is ``transform(column)``.

    For a date or timestamp column, ``clock`` is the ``strftime`` format that produces the same value.
    """

    name: str
    column: str
    transform: Callable[[Column], Column]
    clock: str | None = None

    def of_rows(self) -> Column:
        return F.coalesce(self.transform(F.col(self.column)), F.lit(0)).cast("long")

    def of_moment(self, timestamp: date) -> int:
        utc_time = (
            resolve_timestamp(timestamp).astimezone(timezone.utc)
            if isinstance(timestamp, datetime)
            else timestamp
        )
        return int(utc_time.strftime(self.clock))

    def rows_within(self, since: date | None, until: date | None) -> Column:
        """Return a predicate that ``column`` is within the inclusive bounds; None means unbounded."""
        lower = (
            [] if since is None else [F.col(self.column) >= _bound_to_literal(since)]
        )
        upper = (
            [] if until is None else [F.col(self.column) <= _bound_to_literal(until)]
        )
        return all_of(lower + upper)

    def can_hold(self, number: int, since: date | None, until: date | None) -> bool:
        """Return whether partition ``number`` can contain rows within the inclusive bounds."""
        return (since is None or number >= self.of_moment(since)) and (
            until is None or number <= self.of_moment(until)
        )


def _bound_to_literal(bound: date) -> Column:
    return F.lit(resolve_timestamp(bound) if isinstance(bound, datetime) else bound)


# Spark replaces a partition only after its new rows are written, but truncates an unpartitioned
# table before writing. Tables that need no partitioning are therefore stored as a single partition.
UNPARTITIONED = Partitioning("whole", "*", lambda _: F.lit(0))


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``key`` is set on tables that support upserts and must determine a row's partition.
    The ``indexed`` columns are indexed in a database and are never null.
    """

    name: str
    schema: StructType
    sort_by: tuple[str, ...] = ()
    partitioning: Partitioning = UNPARTITIONED
    key: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns from ``rows`` and cast them to its schema."""
        return rows.select(*self.columns).to(self.schema)

    def bounded(
        self, rows: DataFrame, since: date | None, until: date | None
    ) -> DataFrame:
        """Filter ``rows`` to inclusive bounds on this table's date or timestamp partitioning column."""
        if since is None and until is None:
            return rows
        return rows.filter(self.partitioning.rows_within(since, until))


def _yyyymm(day: Column) -> Column:
    return F.year(day).cast("long") * 100 + F.month(day)


def _yyyymmdd(time: Column) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return _yyyymm(day) * 100 + F.dayofmonth(day)


def _yyyymmddhh(time: Column) -> Column:
    return _yyyymmdd(time) * 100 + F.pmod(
        F.floor(F.unix_seconds(time) / 3_600), F.lit(24)
    )


def monthly(column: str) -> Partitioning:
    return Partitioning("yyyymm", column, _yyyymm, "%Y%m")


def partition_by_day(column: str) -> Partitioning:
    return Partitioning("yyyymmdd", column, _yyyymmdd, "%Y%m%d")


def partition_by_hour(column: str) -> Partitioning:
    return Partitioning("yyyymmddhh", column, _yyyymmddhh, "%Y%m%d%H")


def hashed(column: str, buckets: int) -> Partitioning:
    return Partitioning(
        f"bucket_of_{buckets}",
        column,
        lambda value: F.pmod(F.xxhash64(value), F.lit(buckets)),
    )


def _build_kpi_mart_spec(name: str, **dimensions: DataType) -> TableSpec:
    return TableSpec(
        name, build_schema(**dimensions, **schemas.KPI_FIELDS), tuple(dimensions)
    )


# Historical data

RAW_FLIGHTS = TableSpec(
    "raw_flights",
    build_schema(
        source_file=STRING,
        **dict.fromkeys(schemas.FLIGHT_SCHEMA.fieldNames(), STRING),
        tail_number=STRING,
        flight_number=STRING,
        crsdeptime=STRING,
    ),
)
FLIGHTS = TableSpec(
    "flights",
    schemas.FLIGHT_SCHEMA,
    ("flightdate", "origin", "reporting_airline"),
    monthly("flightdate"),
    indexed=("flightdate",),
)
TIMED_FLIGHTS = TableSpec(
    "timed_flights",
    build_schema(
        flight_id=LONG,
        reporting_airline=STRING,
        origin=STRING,
        dest=STRING,
        sched_dep=TIME,
        sched_arr=TIME,
        depdelay=DOUBLE,
        arrdelay=DOUBLE,
        cancelled=INT,
        diverted=INT,
    ),
    ("origin", "dest", "sched_dep"),
    partition_by_day("sched_dep"),
)
AIRLINES = TableSpec("airlines", schemas.AIRLINE_SCHEMA, ("airline",))

AGG_AIRLINE = _build_kpi_mart_spec("agg_airline", airline=STRING)
AGG_AIRPORT = _build_kpi_mart_spec(
    "agg_airport", airport=STRING, city=STRING, state=STRING
)
AGG_HOUR = _build_kpi_mart_spec("agg_hour", dep_hour=INT)
AGG_MONTH = _build_kpi_mart_spec("agg_month", year=INT, month=INT, season=STRING)
AGG_DAYOFWEEK = _build_kpi_mart_spec("agg_dayofweek", day_of_week=INT)
AGG_ROUTE = _build_kpi_mart_spec("agg_route", route=STRING, origin=STRING, dest=STRING)
KPI_MARTS = (AGG_AIRLINE, AGG_AIRPORT, AGG_HOUR, AGG_MONTH, AGG_DAYOFWEEK, AGG_ROUTE)
AGG_DELAY_CAUSE = TableSpec(
    "agg_delay_cause",
    build_schema(cause=STRING, total_delay_minutes=DOUBLE, pct=DOUBLE),
    ("cause",),
)

ROUTE_COUNTERS = TableSpec(
    "route_counters",
    build_schema(period=LONG, origin=STRING, dest=STRING, **schemas.KPI_COUNTER_FIELDS),
    partitioning=Partitioning("increment", "period", lambda period: period),
)
MART_COUNTERS = TableSpec(
    "mart_counters",
    build_schema(
        month_start=DATE,
        **dict.fromkeys(
            ("mart", "airline", "airport", "city", "state", "origin", "dest"), STRING
        ),
        **dict.fromkeys(("dep_hour", "year", "month", "day_of_week"), INT),
        **schemas.KPI_COUNTER_FIELDS,
        **dict.fromkeys(schemas.DELAY_CAUSE_COLUMNS.values(), DOUBLE),
    ),
    ("mart",),
    monthly("month_start"),
)
FLIGHT_REPORTS = TableSpec(
    "flight_reports",
    build_schema(
        flightdate=DATE,
        reporting_airline=STRING,
        flight_number=STRING,
        origin=STRING,
        file_month=INT,
        depdelay=DOUBLE,
        arrdelay=DOUBLE,
    ),
    ("flightdate", "origin"),
    monthly("flightdate"),
    key=("flightdate", "reporting_airline", "flight_number", "origin"),
)
AIRCRAFT_SKETCHES = TableSpec(
    "aircraft_sketches",
    build_schema(source_file=STRING, origin=STRING, n_rows=LONG, tails=schemas.BINARY),
    ("source_file", "origin"),
    hashed("source_file", 4),
    key=("source_file", "origin"),
)

# Live traffic

FLIGHT_EVENTS = TableSpec(
    "flight_events",
    schemas.RECORD_SCHEMA,
    ("received_at",),
    partition_by_day("received_at"),
)
FLIGHTS_LIVE = TableSpec(
    "flights_live",
    schemas.LIVE_FLIGHT_SCHEMA,
    ("event_time",),
    partition_by_hour("event_time"),
    indexed=("event_time",),
)
LIVE_AIRLINE_STATS = TableSpec(
    "live_airline_stats",
    build_schema(batch_time=TIME, airline=STRING, **schemas.AIRLINE_COUNTER_FIELDS),
    ("batch_time", "airline"),
    partition_by_hour("batch_time"),
    indexed=("batch_time", "airline"),
)
LIVE_TABLES = (FLIGHTS_LIVE, LIVE_AIRLINE_STATS)
DASHBOARD_POINTS = TableSpec(
    "dashboard_points",
    build_schema(panel=STRING, label=STRING, time=TIME, value=DOUBLE),
)
DASHBOARD_EVENTS = TableSpec(
    "dashboard_events",
    build_schema(
        event_time=TIME,
        airline=STRING,
        origin=STRING,
        dest=STRING,
        dep_delay=DOUBLE,
        arr_delay=DOUBLE,
        cancelled=INT,
        delay_category=STRING,
    ),
)
AIRLINE_MINUTE_STATS = TableSpec(
    "airline_minute_stats",
    build_schema(
        minute_start=TIME,
        airline=STRING,
        **schemas.AIRLINE_COUNTER_FIELDS,
        delay_rate=DOUBLE,
    ),
    ("minute_start", "airline"),
)
QUARANTINED_EVENTS = TableSpec(
    "quarantined_events",
    build_schema(record_id=LONG, received_at=TIME, value=STRING, reason=STRING),
    ("received_at",),
    partition_by_day("received_at"),
)
REPUBLISHED_RECORDS = TableSpec(
    "republished_records",
    build_schema(record_id=LONG, received_at=TIME),
    ("received_at",),
    partition_by_day("received_at"),
)
DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    schemas.LIVE_FLIGHT_SCHEMA,
    ("event_time",),
    partition_by_day("event_time"),
)
VOLUME = TableSpec(
    "volume",
    build_schema(time=TIME, flights=LONG),
    ("time",),
    partition_by_day("time"),
    key=("time",),
)
CLOSED_VOLUME = TableSpec(
    "closed_volume", VOLUME.schema, ("time",), partition_by_day("time")
)
AIRLINE_DELAY_WINDOWS = TableSpec(
    "airline_delay_windows",
    build_schema(
        window_end=TIME, airline=STRING, flights=LONG, delayed=LONG, delay_rate=DOUBLE
    ),
    ("window_end", "airline"),
    partition_by_day("window_end"),
    key=("window_end", "airline"),
)
ALERT_COUNTS = TableSpec(
    "alert_counts",
    build_schema(slot=TIME, flights=LONG, delayed=LONG),
    ("slot",),
    partition_by_day("slot"),
    key=("slot",),
)
ALERT_EPISODES = TableSpec(
    "alert_episodes",
    build_schema(fired_at=TIME, resolved_at=TIME, peak_rate=DOUBLE),
    ("fired_at",),
    partition_by_day("resolved_at"),
)
ALERT_SIGHTINGS = TableSpec(
    "alert_sightings",
    build_schema(first_tick=TIME, last_tick=TIME, flights=LONG, delayed=LONG),
    ("last_tick",),
    partition_by_hour("last_tick"),
)
ALERT_TICKS = TableSpec(
    "alert_ticks",
    build_schema(
        time=TIME, flights=LONG, delay_rate=DOUBLE, state=STRING, state_since=TIME
    ),
    ("time",),
    partition_by_day("time"),
    key=("time",),
)
FEED_SPANS = TableSpec(
    "feed_spans",
    build_schema(
        origin=STRING, slot=TIME, first_event=TIME, last_event=TIME, flights=LONG
    ),
    ("origin", "slot"),
    partition_by_day("slot"),
    key=("origin", "slot"),
)
ROUTE_STATUS_BUCKETS = 32
ROUTE_STATUS = TableSpec(
    "route_status",
    build_schema(
        airline=STRING,
        origin=STRING,
        dest=STRING,
        record_id=LONG,
        event_time=TIME,
        dep_delay=DOUBLE,
        delay_category=STRING,
    ),
    ("origin", "dest", "airline"),
    hashed("origin", ROUTE_STATUS_BUCKETS),
    key=("airline", "origin", "dest"),
)

# Scores and risk lookups

PREDICTIONS = TableSpec(
    "predictions", schemas.PREDICTION_SCHEMA, ("origin", "dest"), monthly("flightdate")
)
OUTLOOK_REQUESTS = TableSpec(
    "outlook_requests", schemas.REQUEST_SCHEMA, ("request_id",)
)
OUTLOOK_LEVELS = TableSpec(
    "outlook_levels",
    build_schema(
        level=INT,
        airline=STRING,
        origin=STRING,
        dest=STRING,
        block=STRING,
        dow=INT,
        n=LONG,
        p=DOUBLE,
        a=DOUBLE,
    ),
    ("origin",),
)
OUTLOOK_AVERAGE = TableSpec("outlook_average", build_schema(average_p=DOUBLE))
OUTLOOK_ANSWERS = TableSpec(
    "outlook_answers",
    build_schema(
        request_id=LONG,
        n=LONG,
        p=DOUBLE,
        a=DOUBLE,
        label=STRING,
        exact=BOOLEAN,
        risk=STRING,
        points_vs_average=DOUBLE,
        direction=STRING,
        late_per_100=INT,
    ),
    ("request_id",),
)
EVENT_OUTLOOK = TableSpec(
    "event_outlook",
    build_schema(
        record_id=LONG, event_time=TIME, level=INT, n=LONG, p=DOUBLE, risk=STRING
    ),
    ("event_time",),
    partition_by_day("event_time"),
)
EVENT_SCORES = TableSpec(
    "event_scores",
    build_schema(
        record_id=LONG, event_time=TIME, delay_probability=DOUBLE, arr_delay=DOUBLE
    ),
    ("event_time",),
    partition_by_day("event_time"),
)
BACKTEST_SCORES = TableSpec(
    "backtest_scores",
    build_schema(
        quarter_start=DATE,
        **schemas.SCORED_FLIGHT_FIELDS,
        delay_probability=DOUBLE,
        actual_delayed=INT,
    ),
    ("flightdate",),
    monthly("quarter_start"),
)

SPECS_BY_NAME = {
    spec.name: spec for spec in tuple(globals().values()) if isinstance(spec, TableSpec)
}

# The fact table as written by monthly updates, with extra columns to distinguish corrections from new flights.
# Compatible with any reader of ``FLIGHTS``.
REVISABLE_FLIGHTS = replace(
    FLIGHTS,
    schema=StructType(
        [
            *schemas.FLIGHT_SCHEMA,
            *build_schema(flight_number=STRING, source_file=STRING, file_rank=INT),
        ]
    ),
)
