"""DuckDB reference queries for ``plans.events``, excluding approximate results."""

from flightops.plans.inputs_sql import (
    DECODED_RECORDS,
    VALID_EVENTS,
    round_half_even,
    utc_timestamp_sql,
)

AIRLINE_COUNTERS = """count(*) AS flights,
       count(*) FILTER (arr_delay > 15) AS delayed_flights,
       count(arr_delay) AS flights_with_arr_delay,
       sum(cancelled)::BIGINT AS cancelled_flights,
       coalesce(sum(dep_delay), 0) AS total_dep_delay"""

PARSED_EVENTS = (
    f"SELECT * EXCLUDE (received_at, value, is_object) FROM ({DECODED_RECORDS})"
)

AIRLINE_BATCH_STATS = f"""
SELECT time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS batch_time, airline, {AIRLINE_COUNTERS}
FROM ({VALID_EVENTS})
WHERE airline <> 'UNKNOWN'
GROUP BY ALL
"""

BATCH_AUDIT = f"""
SELECT time_bucket(INTERVAL 5 SECOND, {utc_timestamp_sql("records.received_at")}) + INTERVAL 5 SECOND AS batch_time,
       count(*) AS records, count(event_time) AS valid_flights,
       count(DISTINCT airline) FILTER (airline <> 'UNKNOWN') AS airline_stat_rows
FROM flight_events records LEFT JOIN ({VALID_EVENTS}) USING (record_id)
GROUP BY ALL
"""

MINUTE_COUNTERS = f"""
SELECT *, {round_half_even("100.0 * delayed_flights / nullif(flights, 0)", 1)} AS delay_rate
FROM (SELECT date_trunc('minute', {utc_timestamp_sql("batch_time")}) AS minute_start, airline,
             sum(flights)::BIGINT AS flights, sum(delayed_flights)::BIGINT AS delayed_flights,
             sum(flights_with_arr_delay)::BIGINT AS flights_with_arr_delay,
             sum(cancelled_flights)::BIGINT AS cancelled_flights, sum(total_dep_delay) AS total_dep_delay
      FROM live_airline_stats
      GROUP BY ALL)
"""
