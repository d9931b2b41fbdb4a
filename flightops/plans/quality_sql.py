"""DuckDB SQL equivalents of the plans in ``plans.quality``."""

from flightops.plans.inputs_sql import (
    CLEANED_FLIGHTS,
    DECODED_RECORDS,
    EVENT_TIME,
    FLIGHT_REPORTS,
    date_sql,
    number,
)

ROW_COUNT_CHECK = f"""
SELECT source_file, count(*) AS expected, count({date_sql("flightdate")}) AS actual, expected = actual AS ok
FROM raw_flights
GROUP BY ROLLUP (source_file)
"""

RAW_COLUMN_QUALITY = f"""
SELECT source_file, field,
       count(*) FILTER (coalesce(content, '') = '') AS n_missing,
       count(*) FILTER (readable) AS n_readable,
       count(*) FILTER (content <> '' AND NOT readable) AS n_junk
FROM (SELECT source_file, field, content,
             CASE WHEN field = 'flightdate' THEN {date_sql("content")} IS NOT NULL
                  ELSE {number("content")} IS NOT NULL END AS readable
      FROM raw_flights UNPIVOT INCLUDE NULLS (content FOR field IN (
          flightdate, year, quarter, month, dayofmonth, dayofweek, depdelay, depdel15, arrdelay, arrdel15,
          cancelled, diverted, distance, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay)))
GROUP BY ALL
"""

FLIGHT_CONSISTENCY_AUDIT = """
SELECT 'calendar' AS rule, count(*) AS violations FROM flights
WHERE (year = year(flightdate) AND quarter = quarter(flightdate) AND month = month(flightdate)
       AND dayofmonth = day(flightdate) AND dayofweek = isodow(flightdate)) IS NOT TRUE
UNION ALL
SELECT 'missing_key', count(*) FROM flights WHERE reporting_airline || origin || dest || deptimeblk IS NULL
UNION ALL
SELECT 'dep_flag', count(*) FROM flights WHERE depdel15 IS DISTINCT FROM (depdelay >= 15)::INTEGER
UNION ALL
SELECT 'arr_flag', count(*) FROM flights WHERE arrdel15 IS DISTINCT FROM (arrdelay >= 15)::INTEGER
UNION ALL
SELECT 'cause_sum', count(*) FROM flights
WHERE arrdelay >= 15
  AND abs(arrdelay - list_sum([0, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay])) > 0.5
UNION ALL
SELECT 'cancel_code', count(*) FROM flights
WHERE (cancelled = 1 AND cancellationcode = '') OR (cancelled = 0 AND cancellationcode <> '')
UNION ALL
SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) FROM flights
"""

REPLAY_RECONCILIATION = f"""
SELECT coalesce(nullif(trim(reporting_airline, ' '), ''), 'UNKNOWN') AS airline,
       count(*) AS batch_flights, count(*) AS live_flights,
       sum(cancelled)::BIGINT AS batch_cancelled, sum(cancelled)::BIGINT AS live_cancelled,
       count(*) FILTER (depdel15 = 1) AS batch_delayed,
       count(*) FILTER (depdelay >= 15 AND cancelled <> 1) AS live_delayed
FROM ({CLEANED_FLIGHTS})
GROUP BY ALL
"""

REPORT_TIMELINESS = f"""
SELECT date_trunc('month', flightdate)::DATE AS month_start, count(*) AS flights,
       count(*) FILTER (NOT on_time) AS reported_late, count(*) FILTER (files > 1) AS reported_again,
       100.0 * count(*) FILTER (on_time) / count(*) AS complete_pct, max(last_file) AS last_file_month
FROM (SELECT flightdate, bool_or(file_month <= year(flightdate) * 100 + month(flightdate)) AS on_time,
             count(DISTINCT file_month) AS files, max(file_month) AS last_file
      FROM ({FLIGHT_REPORTS})
      GROUP BY flightdate, reporting_airline, flight_number, origin)
GROUP BY ALL
"""

EVENT_FIELD_QUALITY = f"""
SELECT hour_start, field, count(*) FILTER (NOT filled) AS n_missing, count(*) FILTER (readable) AS n_readable,
       count(*) FILTER (filled AND NOT readable) AS n_junk
FROM (SELECT *, json_extract_string(value, '$.' || field) IS NOT NULL AS filled
      FROM (SELECT date_trunc('hour', received_at) AS hour_start, value,
                   unnest(['event_time', 'flight_date', 'dep_delay', 'arr_delay', 'cancelled', 'distance']) AS field,
                   unnest([{EVENT_TIME} IS NOT NULL, {date_sql("flight_date")} IS NOT NULL, dep_delay IS NOT NULL,
                           arr_delay IS NOT NULL, cancelled IS NOT NULL, distance IS NOT NULL]) AS readable
            FROM ({DECODED_RECORDS}) WHERE is_object))
GROUP BY ALL
"""
