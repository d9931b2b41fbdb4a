"""DuckDB SQL equivalents of the plans in ``plans.outlook``."""

from flightops.plans.inputs_sql import round_half_even

SCORED_FLIGHTS = """SELECT *, reporting_airline AS airline, deptimeblk AS block, isodow(flightdate)::INTEGER AS dow
            FROM predictions"""

_SCORE_AGGREGATES = (
    "count(*) AS n, avg(delay_probability) AS p, avg(actual_delayed) AS a"
)
_RISK_AGGREGATES = "count(*) AS n, avg(delay_probability) AS p"
_LEVEL_KEYS = (
    "airline origin dest block",
    "origin dest block",
    "origin dest",
    "origin block",
    "origin",
)


def risk_band_sql(probability: str) -> str:
    return f"""CASE WHEN {probability} < 0.20 THEN 'Low risk' WHEN {probability} < 0.35 THEN 'Moderate risk'
                    WHEN {probability} >= 0.35 THEN 'High risk' END"""


def _format_block_range(block: str) -> str:
    return f"{block}[1:2] || ':' || {block}[3:4] || ' to ' || {block}[6:7] || ':' || {block}[8:9]"


def _level_stats_sql(level: int, keys: list[str]) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"SELECT {level} AS level, {', '.join(keys)}, {_SCORE_AGGREGATES} FROM scored WHERE {keys_not_null} GROUP BY ALL"


_LEVEL_GROUPS = " UNION ALL BY NAME ".join(
    _level_stats_sql(level, keys.split() + weekday_keys)
    for level, keys in enumerate(_LEVEL_KEYS, 1)
    for weekday_keys in ([], ["dow"])
)

_MATCHING_GROUPS = " UNION ALL ".join(
    f"""SELECT id, level, n, p, a FROM asked JOIN groups USING ({keys.replace(" ", ", ")})
        WHERE level = {level} AND groups.dow IS NOT DISTINCT FROM asked.dow"""
    for level, keys in enumerate(_LEVEL_KEYS, 1)
)

# The enclosing query must define the CTEs ``scored`` and ``asked`` (id, airline, origin, dest, block, dow).
FALLBACK_LOOKUP_CTES = f"""
groups AS ({_LEVEL_GROUPS}),
answers AS (
    FROM asked LEFT JOIN (
        FROM ({_MATCHING_GROUPS}) WHERE n >= 30 OR level = 5 QUALIFY level = min(level) OVER (PARTITION BY id)
    ) USING (id))"""

ITINERARY_OUTLOOK = f"""
WITH scored AS ({SCORED_FLIGHTS}), asked AS (SELECT request_id AS id, * FROM outlook_requests), {FALLBACK_LOOKUP_CTES}
SELECT request_id, n, p, a,
       ['this airline on this route at this time', 'this route at this time', 'this route',
        'this airport at this time', 'this airport'][level] AS label,
       level = CASE WHEN airline IS NULL THEN 2 ELSE 1 END AS exact,
       {risk_band_sql("p")} AS risk,
       100 * (p - average) AS points_vs_average,
       CASE WHEN points_vs_average >= 0 THEN 'above' WHEN points_vs_average < 0 THEN 'below' END AS direction,
       round_even(100 * p, 0)::INTEGER AS late_per_100
FROM (SELECT *, (SELECT avg(delay_probability) FROM predictions) AS average FROM answers)
"""

OUTLOOK_CARDS = f"""
SELECT request_id,
       concat_ws(', ', origin || ' to ' || dest, {_format_block_range("block")},
                 CASE WHEN dow BETWEEN 1 AND 7 THEN dayname(DATE '2023-12-31' + dow) END) AS trip,
       format('{{}}: about {{}} in 100 arrive late, {{:.1f}} points {{}} average',
              risk, late_per_100, {round_half_even("abs(points_vs_average)", 1)}, direction) AS verdict,
       CASE WHEN n IS NULL THEN 'No flights from ' || origin
            ELSE concat(format('{{:,}} flight', n), CASE WHEN n > 1 THEN 's' END, ' for ', label,
                        CASE WHEN dow IS NOT NULL THEN ' on the same weekday' END,
                        CASE WHEN NOT exact THEN '; too few match every filter' END) END AS basis
FROM outlook_requests JOIN ({ITINERARY_OUTLOOK}) USING (request_id)
"""

SEGMENT_STATS = f"""
SELECT request_id, count(scored.origin) AS n, avg(delay_probability) AS p, avg(actual_delayed) AS a
FROM outlook_requests asked
LEFT JOIN ({SCORED_FLIGHTS}) scored
       ON scored.origin = asked.origin AND scored.dest = asked.dest AND scored.block = asked.block
      AND (asked.airline IS NULL OR scored.airline = asked.airline)
      AND (asked.dow IS NULL OR scored.dow = asked.dow)
GROUP BY ALL
"""

DAY_CURVE = f"""
WITH scored AS ({SCORED_FLIGHTS}),
points AS (FROM ({_LEVEL_GROUPS}) WHERE n >= 10),
on_route AS (
    SELECT request_id, 'route' AS scope, points.block, n, p, points.block = asked.block AS selected
    FROM outlook_requests asked JOIN points USING (origin, dest)
    WHERE level = 2 AND points.dow IS NOT DISTINCT FROM asked.dow
    QUALIFY count(*) OVER (PARTITION BY request_id) >= 3)
FROM on_route
UNION ALL
SELECT request_id, 'origin', points.block, n, p, points.block = asked.block
FROM outlook_requests asked JOIN points USING (origin)
WHERE level = 4 AND points.dow IS NOT DISTINCT FROM asked.dow AND request_id NOT IN (SELECT request_id FROM on_route)
"""

ITINERARY_ANSWERS = f"""
SELECT request_id, label, exact, answer.n, answer.p, a, risk, points_vs_average,
       (SELECT avg(delay_probability) FROM predictions) AS average_p,
       scope, block, curve.n AS block_n, curve.p AS block_p, selected
FROM ({ITINERARY_OUTLOOK}) answer LEFT JOIN ({DAY_CURVE}) curve USING (request_id)
"""

OUTLOOK_LEVEL_STATS = f"""
WITH scored AS ({SCORED_FLIGHTS}) SELECT level, airline, origin, dest, block, dow, n, p, a FROM ({_LEVEL_GROUPS})
"""

OUTLOOK_BACKTEST = f"""
WITH scored AS ({SCORED_FLIGHTS} WHERE flightdate < DATE '2025-10-01'),
asked AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM ({SCORED_FLIGHTS})
    WHERE flightdate >= DATE '2025-10-01' AND actual_delayed IS NOT NULL),
{FALLBACK_LOOKUP_CTES}
SELECT coalesce(level, 0) AS level, count(*) AS tests, avg(p) AS p, avg(actual_delayed) AS a,
       avg((answers.p - actual_delayed) ** 2) AS brier
FROM answers
GROUP BY ALL
"""

OUTLOOK_SUMMARY = f"""
SELECT {_SCORE_AGGREGATES}, count(DISTINCT origin) AS airports, count(DISTINCT reporting_airline) AS airlines,
       min(flightdate) AS d0, max(flightdate) AS d1,
       strftime(d0, '%d %b %Y') || ' to ' || strftime(d1, '%d %b %Y') AS period
FROM predictions
"""

RISK_BY_BLOCK = f"SELECT block, {_RISK_AGGREGATES} FROM ({SCORED_FLIGHTS}) GROUP BY ALL ORDER BY block NULLS FIRST"

RISK_BY_WEEKDAY = f"SELECT dow, {_RISK_AGGREGATES} FROM ({SCORED_FLIGHTS}) GROUP BY ALL ORDER BY dow NULLS FIRST"

RISK_HEATMAP = (
    f"SELECT dow, block, {_RISK_AGGREGATES} FROM ({SCORED_FLIGHTS}) GROUP BY ALL"
)

RISK_BY_AIRLINE = f"SELECT airline, {_RISK_AGGREGATES} FROM ({SCORED_FLIGHTS}) GROUP BY ALL HAVING n >= 5000 ORDER BY p"

BUSIEST_AIRPORTS = f"""
FROM (SELECT origin, {_RISK_AGGREGATES} FROM predictions GROUP BY ALL ORDER BY n DESC, origin NULLS LAST LIMIT 12)
ORDER BY p
"""

OUTLOOK_OVERVIEW = f"""
SELECT panel, dow, block, origin, airline, label, n, p
FROM (SELECT 'block' AS panel, *, block[1:2] || ':00' AS label FROM ({RISK_BY_BLOCK})
      UNION ALL BY NAME
      SELECT 'weekday' AS panel, *, dayname(DATE '2023-12-31' + dow) AS label FROM ({RISK_BY_WEEKDAY})
      UNION ALL BY NAME
      SELECT 'heatmap' AS panel, * FROM ({RISK_HEATMAP})
      UNION ALL BY NAME
      SELECT 'airport' AS panel, *, origin AS label FROM ({BUSIEST_AIRPORTS})
      UNION ALL BY NAME
      SELECT 'airline' AS panel, *, coalesce(airline_name, airline) AS label
      FROM ({RISK_BY_AIRLINE}) LEFT JOIN airlines USING (airline))
"""

DIMENSION_VALUES = f"""
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value)::INTEGER AS position, label
FROM (SELECT 'origin' AS dimension, origin AS value, origin AS label FROM predictions
      UNION SELECT 'dest', dest, dest FROM predictions
      UNION SELECT 'block', deptimeblk, {_format_block_range("deptimeblk")} FROM predictions
      UNION SELECT 'airline', reporting_airline,
                   coalesce(airline_name, reporting_airline) || ' (' || reporting_airline || ')'
            FROM predictions LEFT JOIN airlines ON airline = reporting_airline)
WHERE value IS NOT NULL
"""

_PIVOT_COLUMNS = ", ".join(
    f"avg(delay_probability) FILTER (block = '{start}-{end}') AS b{start}"
    for start, end in [("0001", "0559")]
    + [(f"{hour:02d}00", f"{hour:02d}59") for hour in range(6, 24)]
)

RISK_HEATMAP_GRID = f"SELECT dow, {_PIVOT_COLUMNS} FROM ({SCORED_FLIGHTS}) WHERE dow IS NOT NULL GROUP BY dow"

RISK_BAND_CALIBRATION = f"""
SELECT airline, risk, n, 100.0 * n / sum(n) OVER (PARTITION BY airline) AS share, p, a
FROM (SELECT airline, {risk_band_sql("delay_probability")} AS risk, {_SCORE_AGGREGATES} FROM ({SCORED_FLIGHTS}) GROUP BY ALL)
"""
