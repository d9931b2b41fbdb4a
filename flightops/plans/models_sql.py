"""DuckDB SQL equivalents of the plans in ``plans.models`` that do not require model training."""

PREDICTION_QUALITY = """
WITH usable AS (FROM predictions WHERE delay_probability IS NOT NULL AND actual_delayed IN (0, 1)),
periods AS (
    SELECT 'all' AS period, * FROM usable
    UNION ALL SELECT strftime(flightdate, '%Y-%m'), * FROM usable WHERE flightdate IS NOT NULL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY period ORDER BY delay_probability)
              + (count(*) OVER (PARTITION BY period, delay_probability) - 1) / 2 AS mid_rank
    FROM periods)
SELECT period, count(*) AS n, avg(delay_probability) AS p, avg(actual_delayed) AS a,
       avg((delay_probability - actual_delayed) ** 2) AS brier,
       (sum(mid_rank * actual_delayed) - sum(actual_delayed) * (sum(actual_delayed) + 1) / 2)
       / nullif(sum(actual_delayed) * sum(1 - actual_delayed), 0) AS auc
FROM ranked
GROUP BY period
"""

PREDICTION_DRIFT = """
WITH scores AS (
    SELECT date_trunc('month', flightdate)::DATE AS month_start, least(floor(delay_probability * 10), 9) AS bin
    FROM predictions WHERE flightdate IS NOT NULL AND delay_probability BETWEEN 0 AND 1),
shares AS (
    SELECT grid.month_start, grid.bin, n, (count(scores.bin) + 0.5) / (n + 5) AS share
    FROM (SELECT month_start, count(*) AS n, unnest(range(10)) AS bin FROM scores GROUP BY month_start) grid
    LEFT JOIN scores ON scores.month_start = grid.month_start AND scores.bin = grid.bin
    GROUP BY grid.month_start, grid.bin, n)
SELECT this.month_start, this.n, sum((this.share - prior.share) * ln(this.share / prior.share)) AS psi,
       CASE WHEN psi < 0.1 THEN 'none' WHEN psi < 0.25 THEN 'moderate' WHEN psi >= 0.25 THEN 'major' END AS shift
FROM shares this
LEFT JOIN shares prior ON prior.bin = this.bin AND prior.month_start + INTERVAL 1 MONTH = this.month_start
GROUP BY this.month_start, this.n
"""
