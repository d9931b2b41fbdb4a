"""DuckDB reference queries for ``plans.live``."""

from flightops.plans.inputs_sql import round_half_even, percent_of, utc_timestamp_sql
from flightops.plans.live import SNAPSHOT_TIME

NOW = f"TIMESTAMP '{SNAPSHOT_TIME:%Y-%m-%d %H:%M:%S}'"
DEFAULT_RANGE_FILTER = f"event_time BETWEEN {NOW} - INTERVAL 30 MINUTE AND {NOW}"

_SCOPE_CTES = f"""
live AS (SELECT * REPLACE ({utc_timestamp_sql("event_time")} AS event_time),
                CASE WHEN cancelled = 1 THEN 'Cancelled' ELSE delay_category END AS status
         FROM flights_live),
last_5_minutes AS (FROM live WHERE event_time >= {NOW} - INTERVAL 5 MINUTE),
last_30_minutes AS (FROM live WHERE event_time >= {NOW} - INTERVAL 30 MINUTE),
in_range AS (FROM live WHERE {DEFAULT_RANGE_FILTER})"""

_DELAY_RATE = round_half_even(
    percent_of("cancelled = 0 AND delay_category <> 'On time'", "cancelled = 0"), 1
)
_CANCELLATION_RATE = round_half_even(percent_of("cancelled = 1"), 2)
_TIME_BUCKET = "time_bucket(INTERVAL 10 SECOND, event_time)"

LIVE_FLIGHT_COUNT = f"WITH {_SCOPE_CTES} SELECT count(*) AS flights FROM last_5_minutes"

LIVE_DELAY_RATE = f"SELECT {_DELAY_RATE} AS delay_rate FROM flights_live"

LIVE_DELAYED_COUNT = f"WITH {_SCOPE_CTES} SELECT count(*) AS delayed_flights FROM in_range WHERE arr_delay > 15"

LIVE_CANCEL_RATE = (
    f"WITH {_SCOPE_CTES} SELECT {_CANCELLATION_RATE} AS cancellation_rate FROM in_range"
)

LIVE_VOLUME = f"WITH {_SCOPE_CTES} SELECT {_TIME_BUCKET} AS time, count(*) AS flights FROM live GROUP BY ALL ORDER BY 1"

LIVE_AIRLINE_DELAY_RATE = f"""
SELECT airline, {round_half_even("100.0 * sum(delayed_flights) / nullif(sum(flights), 0)", 1)} AS delay_rate
FROM live_airline_stats
WHERE {utc_timestamp_sql("batch_time")} >= {NOW} - INTERVAL 30 MINUTE
GROUP BY ALL ORDER BY 2 DESC, 1
"""

LIVE_AIRLINE_AVG_DELAY = f"""
SELECT airline, {round_half_even("avg(arr_delay)", 2)} AS avg_arr_delay
FROM flights_live
WHERE airline <> ''
GROUP BY ALL HAVING count(arr_delay) > 0 ORDER BY 2 DESC, 1
"""

LIVE_AIRLINE_CANCEL_RATE = f"""
WITH {_SCOPE_CTES}
SELECT airline, {_CANCELLATION_RATE} AS cancellation_rate
FROM in_range
WHERE airline <> ''
GROUP BY ALL ORDER BY 2 DESC, 1
"""

LIVE_DASHBOARD_RECENT = f"""
WITH {_SCOPE_CTES}
SELECT 'flights' AS panel, NULL::VARCHAR AS label, NULL::TIMESTAMP AS time, count(*)::DOUBLE AS value
FROM last_5_minutes
UNION ALL SELECT 'delay_rate', NULL, NULL, {_DELAY_RATE} FROM last_5_minutes
UNION ALL SELECT 'status_mix', status, NULL, count(*) FROM last_30_minutes GROUP BY status
UNION ALL SELECT 'volume', NULL, {_TIME_BUCKET}, count(*) FROM in_range GROUP BY 3
UNION ALL SELECT 'airline_delay_rate', airline, NULL, delay_rate FROM ({LIVE_AIRLINE_DELAY_RATE})
"""

LIVE_DASHBOARD_TOTALS = f"""
WITH {_SCOPE_CTES}
SELECT 'flights' AS panel, NULL::VARCHAR AS label, NULL::TIMESTAMP AS time, count(*)::DOUBLE AS value FROM live
UNION ALL SELECT 'delay_rate', NULL, NULL, {_DELAY_RATE} FROM live
UNION ALL SELECT 'status_mix', status, NULL, count(*) FROM live GROUP BY status
UNION ALL SELECT 'volume', NULL, {_TIME_BUCKET}, count(*) FROM live GROUP BY 3
UNION ALL SELECT 'airline_avg_delay', airline, NULL, avg_arr_delay FROM ({LIVE_AIRLINE_AVG_DELAY})
UNION ALL SELECT 'delayed_flights', NULL, NULL, count(*) FROM in_range WHERE arr_delay > 15
UNION ALL SELECT 'cancellation_rate', NULL, NULL, {_CANCELLATION_RATE} FROM in_range
UNION ALL SELECT 'airline_cancel_rate', airline, NULL, cancellation_rate FROM ({LIVE_AIRLINE_CANCEL_RATE})
"""

LIVE_LATEST_EVENTS = f"""
WITH {_SCOPE_CTES}
SELECT event_time, airline, origin, dest, dep_delay, arr_delay, cancelled, delay_category
FROM in_range
ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8
LIMIT 50
"""

_HEADLINE_METRICS = f"""count(*) AS flights, count(*) FILTER (arr_delay > 15) AS delayed_flights,
       {_DELAY_RATE} AS delay_rate, {_CANCELLATION_RATE} AS cancellation_rate"""

LIVE_HEADLINE_METRICS = f"""
WITH {_SCOPE_CTES}
SELECT *,
       CASE WHEN delay_rate < 20 THEN 0 WHEN delay_rate < 30 THEN 20
            WHEN delay_rate < 40 THEN 30 WHEN delay_rate >= 40 THEN 40 END AS delay_band,
       CASE WHEN cancellation_rate < 10 THEN 0 WHEN cancellation_rate < 30 THEN 10
            WHEN cancellation_rate < 50 THEN 30 WHEN cancellation_rate >= 50 THEN 50 END AS cancellation_band
FROM (SELECT 'all' AS scope, {_HEADLINE_METRICS} FROM live
      UNION ALL SELECT 'last_5_minutes', {_HEADLINE_METRICS} FROM last_5_minutes
      UNION ALL SELECT 'last_30_minutes', {_HEADLINE_METRICS} FROM last_30_minutes
      UNION ALL SELECT 'range', {_HEADLINE_METRICS} FROM in_range)
"""

LIVE_STATUS_MIX = f"""
WITH {_SCOPE_CTES}
SELECT *, 100.0 * flights / sum(flights) OVER (PARTITION BY scope) AS share,
       row_number() OVER (PARTITION BY scope ORDER BY flights DESC, status)::INTEGER AS position
FROM (SELECT 'all' AS scope, status, count(*) AS flights FROM live GROUP BY status
      UNION ALL SELECT 'last_30_minutes', status, count(*) FROM last_30_minutes GROUP BY status)
"""

DELAY_ALERT = f"""
WITH {_SCOPE_CTES}
SELECT {NOW} AS time, delay_rate, coalesce(delay_rate > 35, false) AS breached
FROM (SELECT {_DELAY_RATE} AS delay_rate FROM last_5_minutes)
"""

_TICK_RATE_CTES = f"""{_SCOPE_CTES},
ticks AS (
    SELECT unnest(generate_series(date_trunc('minute', min(event_time)) + INTERVAL 1 MINUTE,
                                  date_trunc('minute', max(event_time)) + INTERVAL 5 MINUTE, INTERVAL 1 MINUTE)) AS time
    FROM live),
rates AS (
    SELECT time, count(*) FILTER (cancelled = 0) AS flights, {_DELAY_RATE} AS delay_rate
    FROM ticks LEFT JOIN live ON event_time >= time - INTERVAL 5 MINUTE AND event_time < time
    GROUP BY time)"""

ALERT_STATE_EXPR = """CASE WHEN delay_rate IS NULL THEN 'NoData' WHEN delay_rate <= 35 THEN 'Normal'
                         WHEN lag(delay_rate) OVER (ORDER BY time) > 35 THEN 'Alerting' ELSE 'Pending' END"""

ALERT_STATES = f"""
WITH {_TICK_RATE_CTES}
SELECT *, {ALERT_STATE_EXPR} AS state
FROM rates
WHERE time - INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM live)
"""

ALERT_CURRENT_STATE = f"""
WITH {_SCOPE_CTES},
rates AS (
    SELECT time, count(*) FILTER (cancelled = 0) AS flights, {_DELAY_RATE} AS delay_rate
    FROM (VALUES ({NOW}), ({NOW} - INTERVAL 1 MINUTE)) ticks(time)
    LEFT JOIN live ON event_time >= time - INTERVAL 5 MINUTE AND event_time < time
    GROUP BY time)
SELECT *, {ALERT_STATE_EXPR} AS state FROM rates QUALIFY time = {NOW}
"""

# Requires a ``rates`` relation with columns (time, delay_rate).
EPISODES_FROM_RATES = """
SELECT min(time) + INTERVAL 1 MINUTE AS fired_at, max(time) + INTERVAL 1 MINUTE AS resolved_at,
       max(delay_rate) AS peak_rate
FROM (SELECT *, time - to_minutes(row_number() OVER (ORDER BY time)) AS run FROM rates WHERE delay_rate > 35)
GROUP BY run
HAVING count(*) >= 2
"""

ALERT_EPISODES = f"WITH {_TICK_RATE_CTES} {EPISODES_FROM_RATES}"

ALERT_THRESHOLD_SWEEP = f"""
WITH {_TICK_RATE_CTES},
series AS (
    SELECT delay_rate, lag(delay_rate) OVER (ORDER BY time) AS previous,
           lag(delay_rate, 2) OVER (ORDER BY time) AS before_that
    FROM rates)
SELECT threshold, count(delay_rate) AS breaching_ticks, count(*) FILTER (previous > threshold) AS alerting_ticks,
       count(*) FILTER (previous > threshold AND (before_that > threshold) IS NOT TRUE) AS episodes
FROM (SELECT unnest(range(25, 55, 5))::DOUBLE AS threshold) LEFT JOIN series ON delay_rate > threshold
GROUP BY ALL
"""
