"""DuckDB SQL equivalents of the plans in ``plans.streams`` that do not require model training."""

from flightops.plans.inputs_sql import (
    DECODED_RECORDS,
    EVENT_TIME,
    VALID_EVENTS,
    date_sql,
    round_half_even,
    percent_of,
)
from flightops.plans.live_sql import EPISODES_FROM_RATES, NOW, ALERT_STATE_EXPR
from flightops.plans.outlook_sql import (
    SCORED_FLIGHTS,
    FALLBACK_LOOKUP_CTES,
    risk_band_sql,
)

LIVE_FLIGHTS = f"SELECT * EXCLUDE (record_id, received_at, value) FROM ({VALID_EVENTS})"

QUARANTINED_EVENTS = f"""
SELECT record_id, received_at, value,
       CASE WHEN NOT is_object THEN 'malformed' WHEN {EVENT_TIME} IS NULL THEN 'bad_event_time'
            WHEN {date_sql("flight_date")} IS NULL THEN 'bad_flight_date' END AS reason
FROM ({DECODED_RECORDS})
WHERE reason IS NOT NULL
"""

REPAIRED_FLIGHTS = f"""
WITH rejected AS MATERIALIZED (FROM ({QUARANTINED_EVENTS}) WHERE reason <> 'malformed'),
flight_events AS MATERIALIZED (
    SELECT record_id, received_at, json_merge_patch(value, json_object(
        'event_time', regexp_replace(value ->> 'event_time', '^(.{{10}})[ T](.{{8}})([.][0-9]+)?Z?$', '\\1 \\2'),
        'flight_date', regexp_replace(value ->> 'flight_date', '^([0-9]+)/([0-9]+)/([0-9]+)( .*)?$', '\\3-\\1-\\2')
    ))::VARCHAR AS value
    FROM rejected)
{LIVE_FLIGHTS}
"""

DISTINCT_EVENTS = f"""
SELECT DISTINCT ON (value)
       event_time, flight_date, airline, origin, dest, dep_time_blk, dep_delay, arr_delay, cancelled
FROM ({VALID_EVENTS})
"""

EVENT_VOLUME = f"""
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS time, count(*) AS flights FROM ({VALID_EVENTS}) GROUP BY ALL
"""

_WINDOWED_EVENTS = f"""
SELECT *, date_trunc('minute', event_time) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
FROM ({VALID_EVENTS})
WHERE cancelled = 0
"""

_WINDOW_DELAY_RATE = round_half_even(percent_of("dep_delay >= 15"), 1)

AIRLINE_DELAY_WINDOWS = f"""
SELECT window_end, airline, count(*) AS flights, count(*) FILTER (dep_delay >= 15) AS delayed,
       {_WINDOW_DELAY_RATE} AS delay_rate
FROM ({_WINDOWED_EVENTS})
GROUP BY ALL
"""

ALERT_EPISODES = f"""
WITH rates AS (SELECT window_end AS time, {_WINDOW_DELAY_RATE} AS delay_rate FROM ({_WINDOWED_EVENTS}) GROUP BY ALL)
{EPISODES_FROM_RATES}
"""

FEED_SESSIONS = f"""
SELECT origin, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS flights
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (PARTITION BY origin ORDER BY event_time) AS run
      FROM (SELECT origin, event_time,
                   event_time - lag(event_time) OVER (PARTITION BY origin ORDER BY event_time) AS pause
            FROM ({VALID_EVENTS}) WHERE origin IS NOT NULL))
GROUP BY origin, run
"""

ROUTE_STATUS = f"""
SELECT airline, origin, dest, record_id, event_time, dep_delay, delay_category
FROM ({VALID_EVENTS})
WHERE origin IS NOT NULL AND dest IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airline, origin, dest ORDER BY event_time DESC, record_id DESC) = 1
"""

EVENT_OUTLOOK = f"""
WITH scored AS ({SCORED_FLIGHTS}),
asked AS MATERIALIZED (
    SELECT record_id AS id, airline, origin, dest, dep_time_blk AS block, NULL::INTEGER AS dow FROM ({VALID_EVENTS})),
{FALLBACK_LOOKUP_CTES}
SELECT id AS record_id, level, n, p, {risk_band_sql("p")} AS risk FROM answers
"""

MONITORED_TICKS = f"""
WITH ticks AS (
    SELECT unnest(generate_series(date_trunc('minute', min(received_at)) + INTERVAL 1 MINUTE,
                                  {NOW} + INTERVAL 30 MINUTE, INTERVAL 1 MINUTE)) AS time
    FROM ({DECODED_RECORDS})),
rates AS (
    SELECT time, count(event_time) AS flights,
           {round_half_even(percent_of("dep_delay >= 15", "event_time IS NOT NULL"), 1)} AS delay_rate
    FROM ticks LEFT JOIN (FROM ({VALID_EVENTS}) WHERE cancelled = 0)
         ON received_at < time AND event_time >= time - INTERVAL 5 MINUTE
    GROUP BY time),
states AS (SELECT *, {ALERT_STATE_EXPR} AS state FROM rates)
SELECT * EXCLUDE (before), max(time) FILTER (state IS DISTINCT FROM before) OVER (ORDER BY time) AS state_since
FROM (SELECT *, lag(state) OVER (ORDER BY time) AS before FROM states)
"""
