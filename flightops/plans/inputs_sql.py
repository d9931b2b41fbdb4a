"""SQL fragments shared by the reference queries: parsing rules, cleaned inputs and rounding."""

from __future__ import annotations


def number(text: str) -> str:
    cast_expr = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def integer(text: str) -> str:
    return f"TRY_CAST(trunc({number(text)}) AS INTEGER)"


def date_sql(text: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, '^ *([0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?)($|[ T])', 1) AS DATE)"


def utc_timestamp_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def round_half_up(value: str, digits: int) -> str:
    return f"round(({value})::DECIMAL(28, 10), {digits})::DOUBLE"


def round_half_even(value: str, digits: int) -> str:
    return f"round_even(({value})::DECIMAL(28, 10), {digits})::DOUBLE"


def percent_of(numerator_filter: str, denominator_filter: str = "true") -> str:
    """Build SQL for the rows matching ``numerator_filter`` as a percentage of those matching ``denominator_filter``."""
    return f"100.0 * count(*) FILTER ({numerator_filter}) / nullif(count(*) FILTER ({denominator_filter}), 0)"


def _build_select_list(parse_fn, column_names: str) -> str:
    return ", ".join(f"{parse_fn(name)} AS {name}" for name in column_names.split())


def _text(name: str) -> str:
    return f"nullif({name}, '')"


CLEANED_FIELDS = f"""
       {_build_select_list(integer, "year quarter month dayofmonth dayofweek")},
       {date_sql("flightdate")} AS flightdate,
       {_build_select_list(_text, "reporting_airline origin origincityname originstate")},
       {_build_select_list(_text, "dest destcityname deststate deptimeblk")},
       {_build_select_list(number, "depdelay depdel15 arrdelay arrdel15")},
       coalesce({integer("cancelled")}, 0) AS cancelled,
       coalesce(cancellationcode, '') AS cancellationcode,
       coalesce({integer("diverted")}, 0) AS diverted,
       {_build_select_list(number, "distance carrierdelay weatherdelay nasdelay securitydelay lateaircraftdelay")}"""

DATED_RAW_FLIGHTS = (
    f"raw_flights WHERE {date_sql('raw_flights.flightdate')} IS NOT NULL"
)
CLEANED_FLIGHTS = f"SELECT {CLEANED_FIELDS} FROM {DATED_RAW_FLIGHTS}"

FLIGHT_REPORTS = f"""
FROM (SELECT {date_sql("flightdate")} AS flightdate, reporting_airline, flight_number, origin,
             TRY_CAST(regexp_extract(source_file, '([0-9]{{4}})_([0-9][0-9]?)[.]csv$', 1) AS INTEGER) * 100
             + TRY_CAST(regexp_extract(source_file, '([0-9]{{4}})_([0-9][0-9]?)[.]csv$', 2) AS INTEGER) AS file_month,
             {number("depdelay")} AS depdelay, {number("arrdelay")} AS arrdelay
      FROM raw_flights
      WHERE reporting_airline <> '' AND flight_number <> '' AND origin <> '')
WHERE flightdate IS NOT NULL AND file_month IS NOT NULL
"""


def _json_text(name: str) -> str:
    return f"json_extract_string(event, '$.{name}')"


def _json_number(name: str) -> str:
    is_number = f"json_type(event, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({_json_text(name)} AS DOUBLE) END"


DECODED_RECORDS = f"""
SELECT record_id, received_at, value, event IS NOT NULL AS is_object,
       {_build_select_list(_json_text, "event_time flight_date airline origin dest dep_time_blk")},
       {_build_select_list(_json_number, "dep_delay arr_delay")},
       CASE WHEN json_type(event, '$.cancelled') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST({_json_text("cancelled")} AS INTEGER) END AS cancelled,
       {_json_text("cancellation_code")} AS cancellation_code,
       {_json_number("distance")} AS distance
FROM (SELECT record_id, {utc_timestamp_sql("received_at")} AS received_at, value,
             CASE WHEN json_valid(value) AND regexp_matches(value, '^\\s*[{{]') THEN value END AS event
      FROM flight_events)
"""

EVENT_TIME = """CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
                     THEN TRY_CAST(event_time AS TIMESTAMP) END"""

VALID_EVENTS = f"""
SELECT * FROM (
    SELECT record_id, received_at, value,
           {EVENT_TIME} AS event_time,
           {date_sql("flight_date")} AS flight_date,
           coalesce(nullif(trim(airline, ' '), ''), 'UNKNOWN') AS airline,
           origin, dest, concat_ws('-', origin, dest) AS route, dep_time_blk, dep_delay, arr_delay,
           coalesce(cancelled, 0) AS cancelled,
           coalesce(cancellation_code, '') AS cancellation_code,
           distance,
           CASE WHEN cancelled = 1 THEN 'Cancelled' WHEN dep_delay >= 60 THEN 'Severe delay'
                WHEN dep_delay >= 15 THEN 'Delayed' ELSE 'On time' END AS delay_category
    FROM ({DECODED_RECORDS}))
WHERE event_time IS NOT NULL AND flight_date IS NOT NULL
"""
