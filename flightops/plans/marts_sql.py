"""DuckDB SQL equivalents of the plans in ``plans.marts``."""

from flightops.plans.inputs_sql import round_half_even, round_half_up, percent_of

DELAY_RATE = percent_of("depdel15 = 1", "cancelled = 0 AND diverted = 0")

_KPIS = f"""count(*) AS total_flights,
       sum(cancelled)::BIGINT AS cancelled,
       count(*) FILTER (depdel15 = 1) AS delayed,
       {round_half_up("avg(depdelay)", 2)} AS avg_dep_delay,
       {round_half_up("avg(arrdelay)", 2)} AS avg_arr_delay,
       {round_half_up(DELAY_RATE, 2)} AS delay_rate,
       {round_half_up("100.0 * sum(cancelled) / count(*)", 2)} AS cancellation_rate"""

_DEP_HOUR = r"TRY_CAST(regexp_extract(left(deptimeblk, 2), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)"

_SEASON = """CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month BETWEEN 3 AND 5 THEN 'Spring'
                  WHEN month BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Fall' END"""

AGG_AIRLINE = f"SELECT reporting_airline AS airline, {_KPIS} FROM flights GROUP BY ALL"

AGG_AIRPORT = f"""
SELECT origin AS airport, origincityname AS city, originstate AS state, {_KPIS} FROM flights GROUP BY ALL
"""

AGG_HOUR = f"SELECT {_DEP_HOUR} AS dep_hour, {_KPIS} FROM flights GROUP BY ALL"

AGG_MONTH = (
    f"SELECT year, month, {_SEASON} AS season, {_KPIS} FROM flights GROUP BY ALL"
)

AGG_DAYOFWEEK = f"SELECT dayofweek AS day_of_week, {_KPIS} FROM flights GROUP BY ALL"

AGG_ROUTE = f"SELECT concat_ws('-', origin, dest) AS route, origin, dest, {_KPIS} FROM flights GROUP BY ALL"

STACKED_MARTS = f"""
SELECT mart, airline, airport, city, state, dep_hour, year, month, season, day_of_week, route, origin, dest,
       total_flights, cancelled, delayed, avg_dep_delay, avg_arr_delay, delay_rate, cancellation_rate
FROM (SELECT 'agg_airline' AS mart, * FROM ({AGG_AIRLINE})
      UNION ALL BY NAME SELECT 'agg_airport' AS mart, * FROM ({AGG_AIRPORT})
      UNION ALL BY NAME SELECT 'agg_hour' AS mart, * FROM ({AGG_HOUR})
      UNION ALL BY NAME SELECT 'agg_month' AS mart, * FROM ({AGG_MONTH})
      UNION ALL BY NAME SELECT 'agg_dayofweek' AS mart, * FROM ({AGG_DAYOFWEEK})
      UNION ALL BY NAME SELECT 'agg_route' AS mart, * FROM ({AGG_ROUTE}))
"""

DELAY_KPI_CUBE = f"""
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(reporting_airline) = 0 THEN 'airline' END,
                                      CASE WHEN grouping(origin) = 0 THEN 'origin' END,
                                      CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'all') AS level,
       reporting_airline AS airline, origin, month, {_KPIS}
FROM flights
GROUP BY CUBE (reporting_airline, origin, month)
HAVING count(*) > 0
"""

_CAUSE_NAMES = "['Carrier', 'Weather', 'NAS', 'Security', 'Late Aircraft']"

_CAUSE_MINUTES = f"""
SELECT reporting_airline AS airline, origin, unnest({_CAUSE_NAMES}) AS cause,
       unnest([carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]) AS minutes
FROM flights
"""

AGG_DELAY_CAUSE = f"""
SELECT *, {round_half_even("100 * total_delay_minutes / nullif(sum(total_delay_minutes) OVER (), 0)", 2)} AS pct
FROM (SELECT cause, coalesce(sum(minutes), 0) AS total_delay_minutes
      FROM (SELECT unnest({_CAUSE_NAMES}) AS cause) LEFT JOIN ({_CAUSE_MINUTES}) USING (cause)
      GROUP BY ALL)
"""

DELAY_CAUSES_BY_AIRPORT = f"""
SELECT *, {round_half_even("100 * total_delay_minutes / nullif(sum(total_delay_minutes) OVER pair, 0)", 2)} AS pct
FROM (SELECT airline, origin, cause, count(*) FILTER (minutes > 0) AS affected_flights,
             coalesce(sum(minutes), 0) AS total_delay_minutes
      FROM ({_CAUSE_MINUTES})
      GROUP BY ALL)
WINDOW pair AS (PARTITION BY airline, origin)
"""

ENRICHED_FLIGHTS = f"""
SELECT flightdate, reporting_airline, origin, dest, deptimeblk,
       CASE WHEN depdel15 = 1 THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN cancelled = 0 AND diverted = 0 THEN 1 ELSE 0 END AS is_operated,
       {_DEP_HOUR} AS dep_hour, concat_ws('-', origin, dest) AS route, {_SEASON} AS season,
       dayname(flightdate) AS weekday_name,
       coalesce(airline_name, reporting_airline) || ' (' || reporting_airline || ')' AS airline_label
FROM flights LEFT JOIN airlines ON airline = reporting_airline
"""

AIRPORT_DIRECTORY = """
WITH ends AS (
    SELECT upper(trim(origin, ' ')) AS airport, origincityname AS city, originstate AS state, flightdate FROM flights
    UNION ALL SELECT upper(trim(dest, ' ')), destcityname, deststate, flightdate FROM flights),
favourites AS (
    SELECT airport, city, state, count(*) OVER (PARTITION BY airport) AS spellings
    FROM ends WHERE city IS NOT NULL AND state IS NOT NULL
    GROUP BY airport, city, state
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, city, state) = 1)
SELECT airport, favourites.city, favourites.state, coalesce(spellings, 0) AS spellings, count(*) AS movements,
       min(flightdate) AS first_day, max(flightdate) AS last_day
FROM ends LEFT JOIN favourites USING (airport)
WHERE airport <> ''
GROUP BY ALL
"""
