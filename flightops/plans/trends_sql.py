"""DuckDB SQL equivalents of the ``plans.trends`` outputs that can be reproduced exactly."""

from flightops.plans.inputs_sql import date_sql, round_half_up, number, percent_of
from flightops.plans.marts_sql import DELAY_RATE

WORST_ROUTES_BY_AIRLINE = f"""
SELECT airline, row_number() OVER (PARTITION BY airline ORDER BY delay_rate DESC, origin, dest)::INTEGER AS position,
       origin, dest, operated, delayed, delay_rate
FROM (SELECT reporting_airline AS airline, origin, dest,
             count(*) FILTER (cancelled = 0 AND diverted = 0) AS operated,
             count(*) FILTER (depdel15 = 1) AS delayed,
             {round_half_up(DELAY_RATE, 2)} AS delay_rate
      FROM flights
      WHERE reporting_airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      GROUP BY ALL)
WHERE operated >= 30
QUALIFY position <= 5
"""

YEAR_OVER_YEAR_KPIS = f"""
WITH months AS (
    SELECT origin, date_trunc('month', flightdate)::DATE AS month_start, count(*) AS total_flights,
           {DELAY_RATE} AS delay_rate
    FROM flights WHERE origin IS NOT NULL GROUP BY ALL)
SELECT this.*, earlier.total_flights AS prior_flights, earlier.delay_rate AS prior_delay_rate,
       this.delay_rate - earlier.delay_rate AS change_points
FROM months this
LEFT JOIN months earlier
       ON earlier.origin = this.origin AND earlier.month_start + INTERVAL 12 MONTH = this.month_start
"""

ROLLING_AIRPORT_KPIS = f"""
SELECT days.origin, days.last_day AS flightdate,
       count(*) FILTER (flights.flightdate = days.last_day) AS day_flights,
       count(*) AS week_flights,
       {DELAY_RATE} AS week_delay_rate,
       100.0 * sum(cancelled) / count(*) AS week_cancellation_rate
FROM (SELECT DISTINCT origin, flightdate AS last_day FROM flights) days
JOIN flights ON flights.origin = days.origin AND flights.flightdate BETWEEN last_day - 6 AND last_day
GROUP BY ALL
"""

CANCELLATION_REASONS = """
SELECT airline, month_start, cancellationcode AS code, count(*) AS cancellations,
       100.0 * count(*) / any_value(month_cancellations) AS pct_of_cancellations,
       100.0 * count(*) / any_value(month_flights) AS pct_of_flights
FROM (SELECT reporting_airline AS airline, date_trunc('month', flightdate)::DATE AS month_start,
             cancelled, cancellationcode, count(*) OVER same_month AS month_flights,
             count(*) FILTER (cancelled = 1) OVER same_month AS month_cancellations
      FROM flights
      WINDOW same_month AS (PARTITION BY reporting_airline, date_trunc('month', flightdate)))
WHERE cancelled = 1
GROUP BY ALL
"""

DELAY_DEFINITION_COMPARISON = f"""
SELECT reporting_airline AS airline, count(*) AS total_flights,
       {DELAY_RATE} AS mart_rate,
       {percent_of("cancelled = 0 AND depdelay >= 15", "cancelled = 0")} AS live_rate,
       {percent_of("arrdelay > 15")} AS counter_rate,
       {percent_of("arrdel15 = 1", "arrdel15 IS NOT NULL")} AS outlook_rate
FROM flights
GROUP BY ALL
"""

LIVE_VS_HISTORY = f"""
SELECT origin, dest, live_flights, live_rate, coalesce(history_flights, 0) AS history_flights, history_rate,
       live_rate - history_rate AS points_worse
FROM (SELECT origin, dest, count(*) AS live_flights, {percent_of("dep_delay >= 15")} AS live_rate
      FROM flights_live WHERE cancelled = 0 AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT origin, dest, count(*) AS history_flights, {percent_of("depdelay >= 15")} AS history_rate
           FROM flights WHERE cancelled = 0 GROUP BY ALL) USING (origin, dest)
"""

DELAY_PROPAGATION_CHAINS = f"""
WITH RECURSIVE legs AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number, flown_on ORDER BY crsdeptime) AS leg
    FROM (SELECT tail_number, {date_sql("flightdate")} AS flown_on, crsdeptime,
                 max({number("arrdelay")}) AS late_by, max({number("lateaircraftdelay")}) AS inherited
          FROM raw_flights
          WHERE tail_number <> '' AND regexp_full_match(crsdeptime, '[0-9]{{4}}')
          GROUP BY ALL)
    WHERE flown_on IS NOT NULL),
links AS (
    SELECT later.* FROM legs later JOIN legs earlier USING (tail_number, flown_on)
    WHERE earlier.leg = later.leg - 1 AND later.inherited > 0 AND earlier.late_by > 0),
chains AS (
    SELECT tail_number, flown_on, crsdeptime AS first_departure, late_by AS root_arr_delay, leg,
           0::DOUBLE AS inherited
    FROM legs ANTI JOIN links USING (tail_number, flown_on, leg)
    UNION ALL
    SELECT tail_number, flown_on, first_departure, root_arr_delay, links.leg, links.inherited
    FROM chains JOIN links USING (tail_number, flown_on)
    WHERE links.leg = chains.leg + 1)
SELECT tail_number, flown_on AS flightdate, first_departure, root_arr_delay, count(*)::INTEGER AS legs,
       sum(inherited) AS passed_on_minutes
FROM chains
GROUP BY ALL
HAVING count(*) > 1
"""

_ADJUSTMENT_ITERATION_CTES = "".join(
    f""",
days_{iteration} AS MATERIALIZED (
    SELECT origin, flightdate, avg(excess - effect) AS effect
    FROM arrivals JOIN airlines_{iteration - 1} USING (airline) GROUP BY ALL),
airlines_{iteration} AS MATERIALIZED (
    SELECT airline, avg(excess - effect) AS effect
    FROM arrivals JOIN days_{iteration} USING (origin, flightdate) GROUP BY ALL)"""
    for iteration in range(1, 11)
)

ADJUSTED_AIRLINE_DELAY = f"""
WITH arrivals AS MATERIALIZED (
    SELECT reporting_airline AS airline, origin, flightdate, arrdelay, avg(arrdelay) OVER () AS overall,
           arrdelay - overall AS excess
    FROM flights WHERE reporting_airline IS NOT NULL AND origin IS NOT NULL AND arrdelay IS NOT NULL),
airlines_0 AS (SELECT DISTINCT airline, 0 AS effect FROM arrivals){_ADJUSTMENT_ITERATION_CTES}
SELECT airline, count(*) AS n, avg(arrdelay) AS raw_delay, any_value(overall + effect) AS adjusted_delay
FROM arrivals JOIN airlines_10 USING (airline)
GROUP BY ALL
"""

DELAY_CHANGE_ATTRIBUTION = f"""
WITH airports AS (
    SELECT *, flights / sum(flights) OVER (PARTITION BY airline, flown_in) AS weight
    FROM (SELECT reporting_airline AS airline, year(flightdate) AS flown_in, origin, count(*) AS flights,
                 {percent_of("depdel15 = 1")} AS rate
          FROM flights GROUP BY ALL)),
years AS (SELECT airline, flown_in, sum(weight * rate) AS rate FROM airports GROUP BY ALL),
changes AS (
    SELECT this.airline, this.flown_in::INTEGER AS year, this.rate AS delayed_pct, prior.rate AS prior_delayed_pct,
           (SELECT coalesce(sum((later.rate - earlier.rate) * (later.weight + earlier.weight) / 2), 0)
            FROM airports later JOIN airports earlier
              ON earlier.airline IS NOT DISTINCT FROM later.airline AND earlier.origin IS NOT DISTINCT FROM later.origin
             AND earlier.flown_in = later.flown_in - 1
            WHERE later.airline IS NOT DISTINCT FROM this.airline AND later.flown_in = this.flown_in) AS performance
    FROM years this JOIN years prior
      ON prior.airline IS NOT DISTINCT FROM this.airline AND prior.flown_in = this.flown_in - 1)
SELECT airline, year, delayed_pct, prior_delayed_pct, delayed_pct - prior_delayed_pct - performance AS mix_points,
       performance AS performance_points
FROM changes
"""

AIRPORT_DISRUPTIONS = """
WITH days AS (
    SELECT origin, flightdate, count(*) AS flights, count(*) FILTER (depdel15 = 1 OR cancelled = 1) AS hit
    FROM flights GROUP BY ALL),
compared AS (
    SELECT today.*, (sum(earlier.hit) + 1) / (sum(earlier.flights) + 2) AS usual
    FROM days today JOIN days earlier
      ON earlier.origin = today.origin AND earlier.flightdate BETWEEN today.flightdate - 28 AND today.flightdate - 1
    GROUP BY ALL HAVING sum(earlier.flights) >= 30),
disrupted AS (
    SELECT *, hit - flights * usual AS excess, excess / sqrt(flights * usual * (1 - usual)) AS z
    FROM compared WHERE z >= 3 AND excess * 100 / flights >= 10)
SELECT origin, min(flightdate) AS first_day, max(flightdate) AS last_day, sum(flights)::BIGINT AS flights,
       sum(hit)::BIGINT AS hit, sum(excess) AS excess, max(z) AS peak_z
FROM (SELECT *, flightdate - row_number() OVER (PARTITION BY origin ORDER BY flightdate)::INTEGER AS run FROM disrupted)
GROUP BY origin, run
"""

MISSED_CONNECTION_RISK = """
SELECT airport, count(*) AS arrivals, slack_minutes, 100 * avg(missed) AS missed_pct
FROM (SELECT inbound.id, inbound.dest AS airport, slack_minutes,
             avg((onward.cancelled = 1
                  OR floor(inbound.arrdelay) - floor(onward.depdelay) > slack_minutes)::INTEGER) AS missed
      FROM (SELECT *, unnest([0, 15, 30, 60, 90]) AS slack_minutes
            FROM (SELECT row_number() OVER () AS id, *
                  FROM flights WHERE arrdelay IS NOT NULL AND cancelled = 0 AND diverted = 0)) inbound
      JOIN flights onward USING (reporting_airline, flightdate)
      WHERE onward.origin = inbound.dest AND (onward.depdelay IS NOT NULL OR onward.cancelled = 1)
      GROUP BY ALL)
GROUP BY ALL
"""

CANCELLATION_REBOOKING = """
SELECT lost.flight_id, other.flight_id AS replacement_id,
       (epoch_us(other.sched_arr) - epoch_us(lost.sched_arr)) / 6e7 + coalesce(other.arrdelay, 0) AS minutes_lost
FROM timed_flights lost
LEFT JOIN (FROM timed_flights WHERE cancelled = 0 AND diverted = 0 AND sched_arr > sched_dep) other
       ON other.origin = lost.origin AND other.dest = lost.dest AND other.sched_dep >= lost.sched_dep
      AND lost.sched_arr > lost.sched_dep
WHERE lost.cancelled = 1
QUALIFY row_number() OVER (PARTITION BY lost.flight_id ORDER BY minutes_lost, replacement_id) = 1
"""

TURNAROUND_RECOVERY = f"""
WITH legs AS (
    SELECT tail_number, {date_sql("flightdate")} AS flown_on, crsdeptime::INTEGER AS departure,
           max(nullif(origin, '')) AS left_from, max(nullif(dest, '')) AS landed_at,
           max({number("depdelay")}) AS left_late_by, max({number("arrdelay")}) AS landed_late_by
    FROM raw_flights
    WHERE tail_number <> '' AND regexp_full_match(crsdeptime, '[0-9]{{4}}')
    GROUP BY ALL)
SELECT outbound.left_from AS airport, count(*) AS late_turns, avg(inbound.landed_late_by) AS avg_inbound_delay,
       avg(outbound.left_late_by) AS avg_outbound_delay, {percent_of("outbound.left_late_by < 15")} AS recovered_pct
FROM legs outbound ASOF JOIN legs inbound
  ON outbound.tail_number = inbound.tail_number AND outbound.flown_on = inbound.flown_on
 AND outbound.departure > inbound.departure
WHERE inbound.landed_at = outbound.left_from AND inbound.landed_late_by >= 15 AND outbound.left_late_by IS NOT NULL
GROUP BY ALL
"""
