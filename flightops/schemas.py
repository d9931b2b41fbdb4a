"""Schemas of the records and tables shared between jobs.

Delays are in minutes (negative means early), distances are in miles and timestamps are UTC. Weekdays
range from 1 (Monday) to 7. A block is a scheduled departure hour such as ``1800-1859``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIME = TimestampType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# One row per scheduled flight. The table has no primary key.
FLIGHT_SCHEMA = build_schema(
    year=INT,
    quarter=INT,
    month=INT,
    dayofmonth=INT,
    dayofweek=INT,
    flightdate=DATE,
    reporting_airline=STRING,
    origin=STRING,
    origincityname=STRING,
    originstate=STRING,
    dest=STRING,
    destcityname=STRING,
    deststate=STRING,
    deptimeblk=STRING,
    depdelay=DOUBLE,
    depdel15=DOUBLE,
    arrdelay=DOUBLE,
    arrdel15=DOUBLE,
    cancelled=INT,
    cancellationcode=STRING,
    diverted=INT,
    distance=DOUBLE,
    carrierdelay=DOUBLE,
    weatherdelay=DOUBLE,
    nasdelay=DOUBLE,
    securitydelay=DOUBLE,
    lateaircraftdelay=DOUBLE,
)

# Maps each of the five reported arrival delay causes to the flight column that holds its minutes.
DELAY_CAUSE_COLUMNS = {
    "Carrier": "carrierdelay",
    "Weather": "weatherdelay",
    "NAS": "nasdelay",
    "Security": "securitydelay",
    "Late Aircraft": "lateaircraftdelay",
}

# A raw record from the event topic: record ID, ingestion time and JSON payload.
RECORD_SCHEMA = build_schema(record_id=LONG, received_at=TIME, value=STRING)

# The JSON payload of a record.
EVENT_SCHEMA = build_schema(
    event_time=STRING,
    flight_date=STRING,
    airline=STRING,
    origin=STRING,
    dest=STRING,
    dep_time_blk=STRING,
    dep_delay=DOUBLE,
    arr_delay=DOUBLE,
    cancelled=INT,
    cancellation_code=STRING,
    distance=DOUBLE,
)

# One row per validated event.
LIVE_FLIGHT_SCHEMA = build_schema(
    event_time=TIME,
    flight_date=DATE,
    airline=STRING,
    origin=STRING,
    dest=STRING,
    route=STRING,
    dep_time_blk=STRING,
    dep_delay=DOUBLE,
    arr_delay=DOUBLE,
    cancelled=INT,
    cancellation_code=STRING,
    distance=DOUBLE,
    delay_category=STRING,
)

# Live per-airline counters, additive across batches.
AIRLINE_COUNTER_FIELDS = dict(
    flights=LONG,
    delayed_flights=LONG,
    flights_with_arr_delay=LONG,
    cancelled_flights=LONG,
    total_dep_delay=DOUBLE,
)

# Historical counters, additive across any set of flights. The KPIs are derived from them.
KPI_COUNTER_FIELDS = dict(
    total_flights=LONG,
    cancelled=LONG,
    delayed=LONG,
    operated=LONG,
    dep_delay_minutes=DOUBLE,
    dep_delay_reports=LONG,
    arr_delay_minutes=DOUBLE,
    arr_delay_reports=LONG,
)

# Measures common to all KPI marts.
KPI_FIELDS = dict(
    total_flights=LONG,
    cancelled=LONG,
    delayed=LONG,
    avg_dep_delay=DOUBLE,
    avg_arr_delay=DOUBLE,
    delay_rate=DOUBLE,
    cancellation_rate=DOUBLE,
)

# Columns that identify a flight in model score tables.
SCORED_FLIGHT_FIELDS = dict(
    flightdate=DATE,
    reporting_airline=STRING,
    origin=STRING,
    dest=STRING,
    deptimeblk=STRING,
)

# One row per flight, with the predicted probability of arriving 15 or more minutes late and the actual outcome.
PREDICTION_SCHEMA = build_schema(
    **SCORED_FLIGHT_FIELDS, delay_probability=DOUBLE, actual_delayed=INT
)

# One row per itinerary to assess. A null airline or weekday matches any value.
REQUEST_SCHEMA = build_schema(
    request_id=LONG, origin=STRING, dest=STRING, airline=STRING, block=STRING, dow=INT
)

AIRLINE_SCHEMA = build_schema(airline=STRING, airline_name=STRING)
