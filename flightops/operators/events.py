"""Build and encode flight events for the topic, and parse, validate and aggregate consumed records.

Row-level transformations support both batch and streaming DataFrames and pass other columns through.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from flightops import schemas
from flightops.functions.aggregates import all_not_null, sum_counters, percent, total
from flightops.functions.clock import (
    MINUTE,
    bucket_start,
    shift_timestamp,
    resolve_timestamp,
    format_utc,
)
from flightops.functions.flights import (
    UNKNOWN_AIRLINE,
    airline_code,
    arrived_late,
    delay_category,
    route,
)
from flightops.functions.parsing import finite_or_null, parse_as, to_date, to_utc_time

BATCH_INTERVAL = timedelta(seconds=5)

# Maps each event field to its source column in the raw data.
EVENT_TO_RAW_FIELD = {
    "flight_date": "flightdate",
    "airline": "reporting_airline",
    "origin": "origin",
    "dest": "dest",
    "dep_time_blk": "deptimeblk",
    "dep_delay": "depdelay",
    "arr_delay": "arrdelay",
    "cancelled": "cancelled",
    "cancellation_code": "cancellationcode",
    "distance": "distance",
}

# Default values for missing event fields. Missing delays stay null.
EVENT_DEFAULTS = {"cancelled": 0, "cancellation_code": ""}

# Fields required for a valid event, and the source fields of each derived live flight column.
_REQUIRED_FIELDS = ("event_time", "flight_date")
_DERIVED_FIELD_DEPENDENCIES = {
    "route": ("origin", "dest"),
    "delay_category": ("cancelled", "dep_delay"),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "end_of_record"

# Alternative formats that are safe to normalize: ISO 8601 UTC timestamps and US (month/day/year) dates.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(?:\.\d+)?Z?\z"
_US_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(\d{4})(?: .*)?\z"


def flights_to_events(
    raw_df: DataFrame, published_at: datetime | None = None
) -> DataFrame:
    """Convert each raw row to an event timestamped with ``published_at`` (default: the current time).

    Dates and codes are passed through as reported; the consumer is responsible for validating them.
    """
    event_time = (
        F.current_timestamp()
        if published_at is None
        else F.lit(resolve_timestamp(published_at))
    )
    fields = [
        parse_as(raw_field, schemas.EVENT_SCHEMA[name].dataType).alias(name)
        for name, raw_field in EVENT_TO_RAW_FIELD.items()
    ]
    return raw_df.select(format_utc(event_time).alias("event_time"), *fields).fillna(
        {"cancelled": 0}
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON string in ``value``, including null fields."""
    payload = F.struct(*schemas.EVENT_SCHEMA.fieldNames())
    return events.select(
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value")
    )


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so Spark does not inline it into every filter that uses it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json_object(records: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Parse ``value`` into the struct column ``name``, which is null unless ``value`` is exactly one JSON object."""
    # The JSON parser stops after the first value and ignores trailing content. Wrapping the record
    # as the first element of a two-element array forces all of it to be well formed. The sentinel
    # element is longer than the record, so a record that closes the array itself cannot forge it.
    length = F.octet_length("value")
    wrapped_json = F.concat(
        F.lit("["),
        "value",
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        F.repeat(F.lit(" "), length),
        F.lit('"}]'),
    )
    array_schema = ArrayType(
        StructType([*schema, StructField(_SENTINEL_FIELD, schemas.STRING)])
    )
    parsed_df = _with_pushdown_barrier(
        records, name, F.from_json(wrapped_json, array_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(
        name,
        F.when(
            F.octet_length(F.get(name, 1)[_SENTINEL_FIELD]) == length, F.get(name, 0)
        ),
    )


def build_event_schema(field_names: Collection[str]) -> StructType:
    """Build the parsing schema for the given fields. Numbers are read as variants, so the last duplicate key always wins."""
    return schemas.build_schema(
        **{
            field.name: (
                field.dataType if field.dataType == schemas.STRING else VariantType()
            )
            for field in schemas.EVENT_SCHEMA
            if field.name in field_names
        }
    )


def extract_event_field(event_col: str, field_name: str) -> Column:
    """Extract a typed field from a ``build_event_schema`` struct; null if a numeric field has the wrong JSON type."""
    raw_value = F.col(event_col)[field_name]
    data_type = schemas.EVENT_SCHEMA[field_name].dataType
    if data_type == schemas.STRING:
        return raw_value
    if data_type == schemas.INT:
        return F.when(
            F.schema_of_variant(raw_value) == "BIGINT",
            raw_value.try_cast("long").try_cast(data_type),
        )
    # Only JSON numbers cast successfully after serialization, because strings keep their quotes.
    return finite_or_null(F.to_json(raw_value).try_cast(data_type))


def parse_events(
    records: DataFrame, field_names: Collection[str] = tuple(schemas.EVENT_SCHEMA.names)
) -> DataFrame:
    """Add the eleven event fields to each record. Fields not in ``field_names`` are set to null without being parsed.

    A malformed record yields null for every field; a type mismatch in a numeric field nulls only that field.
    """

    def field_expr(field: StructField) -> Column:
        return (
            extract_event_field("event", field.name)
            if field.name in field_names
            else F.lit(None).cast(field.dataType)
        )

    parsed_df = with_json_object(records, "event", build_event_schema(field_names))
    return parsed_df.withColumns(
        {field.name: field_expr(field) for field in schemas.EVENT_SCHEMA}
    ).drop("event")


def classify_events(events: DataFrame) -> DataFrame:
    """Conform events to the live flight schema: normalize the airline code, fill defaults, add route and delay category.

    ``event_time`` and ``flight_date`` are parsed to timestamp and date, and are null if parsing fails.
    """
    typed_fields = F.struct(
        to_utc_time("event_time").alias("time"), to_date("flight_date").alias("day")
    )
    derived_cols = {
        "event_time": F.col("typed.time"),
        "flight_date": F.col("typed.day"),
        "airline": airline_code("airline"),
        "route": route(),
        "delay_category": delay_category("cancelled", "dep_delay"),
    }
    return (
        _with_pushdown_barrier(events, "typed", typed_fields)
        .fillna(EVENT_DEFAULTS)
        .withColumns(derived_cols)
        .drop("typed")
    )


def drop_invalid(classified_df: DataFrame) -> DataFrame:
    """Drop events whose time or date could not be parsed. No other field affects validity."""
    return classified_df.filter(all_not_null(*_REQUIRED_FIELDS))


def get_valid_events(
    records: DataFrame,
    columns: Collection[str] = tuple(schemas.LIVE_FLIGHT_SCHEMA.names),
) -> DataFrame:
    """Parse batch or streaming topic records into valid live flights with their time, date and ``columns``.

    Spark cannot apply column pruning to this JSON, so request fewer columns to avoid parsing the rest.
    """
    selected_cols = {*_REQUIRED_FIELDS, *columns}
    source_fields = {
        field
        for column in selected_cols
        for field in _DERIVED_FIELD_DEPENDENCIES.get(column, [column])
    }
    flights = drop_invalid(classify_events(parse_events(records, source_fields)))
    return flights.drop(
        *(
            column
            for column in schemas.LIVE_FLIGHT_SCHEMA.names
            if column not in selected_cols
        )
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``get_valid_events`` drops, unchanged, with the first failed check in ``reason``."""
    reason = (
        F.when(F.col("event").isNull(), "malformed")
        .when(to_utc_time("event.event_time").isNull(), "bad_event_time")
        .when(to_date("event.flight_date").isNull(), "bad_flight_date")
    )
    parsed_df = with_json_object(records, "event", build_event_schema(_REQUIRED_FIELDS))
    return (
        parsed_df.withColumn("reason", reason)
        .drop("event")
        .filter(all_not_null("reason"))
    )


def repair_rejected_events(rejected_df: DataFrame) -> DataFrame:
    """Normalize the time and date of rejected events to the topic's format and return those that become valid."""
    normalized_df = parse_events(rejected_df).withColumns(
        {
            "event_time": F.regexp_replace(
                "event_time", _ISO_TIMESTAMP_PATTERN, "$1 $2"
            ),
            "flight_date": F.regexp_replace(
                "flight_date", _US_DATE_PATTERN, "$3-$1-$2"
            ),
        }
    )
    return normalized_df.filter(_is_valid())


def _is_valid() -> Column:
    return to_utc_time("event_time").isNotNull() & to_date("flight_date").isNotNull()


def _batch_end_time(interval: timedelta) -> Column:
    return shift_timestamp(bucket_start("received_at", interval), interval).alias(
        "batch_time"
    )


def compute_airline_batch_stats(
    valid_df: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Aggregate additive counters per known airline and ingestion window; ``batch_time`` is the window end.

    Windows are based on ``received_at`` rather than processing time, so replaying the topic
    produces the same counters.
    """
    counters = {
        "flights": F.count("*"),
        "delayed_flights": F.count_if(arrived_late("arr_delay")),
        "flights_with_arr_delay": F.count("arr_delay"),
        "cancelled_flights": total("cancelled"),
        "total_dep_delay": total("dep_delay"),
    }
    known_airline_df = valid_df.filter(F.col("airline") != UNKNOWN_AIRLINE)
    return known_airline_df.groupBy(_batch_end_time(interval), "airline").agg(
        *(c.alias(name) for name, c in counters.items())
    )


def audit_batches(
    records: DataFrame, interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Count the input records, valid flights and resulting airline counter rows per ingestion window."""
    airline = F.col("airline")
    return (
        parse_events(records, (*_REQUIRED_FIELDS, "airline"))
        .groupBy(
            _batch_end_time(interval),
            F.when(_is_valid(), airline_code("airline")).alias("airline"),
        )
        .count()
        .groupBy("batch_time")
        .agg(
            F.sum("count").alias("records"),
            total(F.when(airline.isNotNull(), F.col("count"))).alias("valid_flights"),
            F.count_if(airline != UNKNOWN_AIRLINE).alias("airline_stat_rows"),
        )
    )


def delay_rate_from_counters() -> Column:
    """Compute the delay rate from summed airline counters, as a ratio of sums rather than an average of rates."""
    return F.bround(percent("delayed_flights", "flights"), 1)


def roll_up_counters_by_minute(
    stats: DataFrame, time_col: str = "batch_time"
) -> DataFrame:
    """Sum airline counters per minute. All counters are retained, so the result can be rolled up again."""
    return (
        stats.groupBy(bucket_start(time_col, MINUTE).alias("minute_start"), "airline")
        .agg(*sum_counters(schemas.AIRLINE_COUNTER_FIELDS))
        .withColumn("delay_rate", delay_rate_from_counters())
    )
