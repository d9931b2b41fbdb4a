"""Test data builders. All flights, codes and events are synthetic.

Each row is specified as overrides to a default on-time flight.
"""

from __future__ import annotations

import csv
import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from flightops import schemas
from flightops.sources import tables
from tests.compare import collect_rows

NOON = datetime(2026, 1, 16, 12)
MONDAY = date(2024, 1, 1)

DEFAULT_FLIGHT = dict(
    year=2024,
    quarter=1,
    month=1,
    dayofmonth=1,
    dayofweek=1,
    flightdate=MONDAY,
    reporting_airline="AA",
    origin="AAA",
    origincityname="Alpha, AL",
    originstate="AL",
    dest="BBB",
    destcityname="Beta, BE",
    deststate="BE",
    deptimeblk="0800-0859",
    depdelay=0.0,
    depdel15=0.0,
    arrdelay=0.0,
    arrdel15=0.0,
    cancelled=0,
    cancellationcode="",
    diverted=0,
    distance=500.0,
)
DEFAULT_RAW_FLIGHT = {
    name: str(value) for name, value in DEFAULT_FLIGHT.items()
} | dict(
    source_file="2024/2024_1.csv",
    tail_number="N1",
    flight_number="100",
    crsdeptime="0800",
)
RAW_HEADER = tables.RAW_FLIGHTS.columns[1:]
DEFAULT_EVENT = dict(
    event_time=str(NOON),
    flight_date=str(MONDAY),
    airline="AA",
    origin="AAA",
    dest="BBB",
    dep_time_blk="0800-0859",
    dep_delay=0.0,
    arr_delay=0.0,
    cancelled=0,
    cancellation_code=None,
    distance=500.0,
)
DEFAULT_LIVE_FLIGHT = DEFAULT_EVENT | dict(
    event_time=NOON,
    flight_date=MONDAY,
    route="AAA-BBB",
    cancellation_code="",
    delay_category="On time",
)
DEFAULT_COUNTERS = dict(batch_time=NOON, airline="AA") | dict.fromkeys(
    schemas.AIRLINE_COUNTER_FIELDS, 0
)
DEFAULT_PREDICTION = {
    name: DEFAULT_FLIGHT[name] for name in schemas.SCORED_FLIGHT_FIELDS
} | dict(delay_probability=0.25, actual_delayed=0)
DEFAULT_REQUEST = dict(origin="AAA", dest="BBB", block="0800-0859")


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def make_date(offset_days: int) -> date:
    """Return the date ``offset_days`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset_days)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    assert all(
        row.keys() <= set(schema.names) for row in rows
    ), "a row has a field that the table lacks"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    schema: StructType, rows: Iterable[dict], defaults: dict | None = None
) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, ((defaults or {}) | row for row in rows)), schema
    )


def evaluate_expression(
    expression: Column, data_type: DataType, values: Iterable
) -> list:
    """Evaluate ``expression`` on each of ``values``, provided as the ``value`` column."""
    df = make_df(
        schemas.build_schema(value=data_type), (dict(value=value) for value in values)
    )
    return [result for (result,) in collect_rows(df.select(expression))]


def flights(*rows: dict) -> DataFrame:
    return make_df(schemas.FLIGHT_SCHEMA, rows, DEFAULT_FLIGHT)


def raw(*rows: dict) -> DataFrame:
    return make_df(tables.RAW_FLIGHTS.schema, rows, DEFAULT_RAW_FLIGHT)


def live(*rows: dict) -> DataFrame:
    return make_df(schemas.LIVE_FLIGHT_SCHEMA, rows, DEFAULT_LIVE_FLIGHT)


def make_counters_df(*rows: dict) -> DataFrame:
    return make_df(tables.LIVE_AIRLINE_STATS.schema, rows, DEFAULT_COUNTERS)


def make_predictions_df(*rows: dict) -> DataFrame:
    return make_df(schemas.PREDICTION_SCHEMA, rows, DEFAULT_PREDICTION)


def requests(*rows: dict) -> DataFrame:
    """Build a requests DataFrame with sequential IDs starting at 0."""
    return make_df(
        schemas.REQUEST_SCHEMA,
        (dict(request_id=request_id) | row for request_id, row in enumerate(rows)),
        DEFAULT_REQUEST,
    )


def make_airlines_df(**names_by_code: str) -> DataFrame:
    return make_df(
        schemas.AIRLINE_SCHEMA,
        (dict(airline=code, airline_name=name) for code, name in names_by_code.items()),
    )


def make_event_json(**overrides: object) -> str:
    return json.dumps(DEFAULT_EVENT | overrides, default=str)


def make_record_rows(
    values: Iterable[str | dict | None], first_id: int = 0
) -> list[dict]:
    """Build topic records with sequential IDs from payload strings or dicts of record fields."""
    rows = (value if isinstance(value, dict) else dict(value=value) for value in values)
    return [
        dict(record_id=record_id, received_at=NOON) | row
        for record_id, row in enumerate(rows, first_id)
    ]


def make_records_df(*values: str | dict | None) -> DataFrame:
    return make_df(schemas.RECORD_SCHEMA, make_record_rows(values))


def write_raw_csv(path: Path, *rows: dict, header: Sequence[str] = RAW_HEADER) -> Path:
    """Write raw flight rows to a CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(DEFAULT_RAW_FLIGHT | row for row in rows)
    return path


def write_large_month_csv(path: Path) -> int:
    """Write a 50 MB CSV of one month's flights, with delays increasing from 0, and return the row count.

    City names are random hex strings so that they do not compress during a shuffle.
    """
    rows = [
        dict(depdelay=n, origincityname=random.Random(n).randbytes(5_000).hex())
        for n in range(5_000)
    ]
    write_raw_csv(path, *rows)
    return len(rows)
