"""Compare airline delays while controlling for origin airport and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, percent
from flightops.operators.kpis import aggregate_kpi_counters
from flightops.session import cached, checkpoint

_PASSES_PER_CHECKPOINT = 5

BROADCAST_THRESHOLD_BYTES = 10 << 20
_ROW_BYTES = 32


def adjusted_airline_delay(
    flights: DataFrame,
    passes: int = 10,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each airline's mean arrival delay, both raw and adjusted for airport-day effects.

    Fits delay = airline effect + airport-day effect by alternating means, initializing every airline
    to the overall mean. Flights are scanned once and pre-aggregated by airline, airport and day, so an
    airport-day partition has at most one row per airline. The airline effects are broadcast if they
    fit in ``broadcast_bytes``; otherwise the join shuffles the aggregates.
    """
    if passes < 1:
        raise ValueError("passes must be at least 1")
    daily_totals = checkpoint(
        flights.filter(all_not_null("reporting_airline", "origin", "arrdelay"))
        .groupBy(F.col("reporting_airline").alias("airline"), "origin", "flightdate")
        .agg(F.count("*").alias("flights"), F.sum("arrdelay").alias("minutes"))
    )
    count = F.col("flights")
    minutes = F.col("minutes")
    mean_delay = F.sum(minutes) / F.sum(count)
    day_window = Window.partitionBy("origin", "flightdate")
    day_effect = F.sum(minutes - count * F.col("adjusted_delay")).over(
        day_window
    ) / F.col("day_flights")
    agg_exprs = (
        F.sum(count).alias("n"),
        mean_delay.alias("raw_delay"),
        (F.sum(minutes - count * F.col("day_effect")) / F.sum(count)).alias(
            "adjusted_delay"
        ),
    )
    estimated_bytes = F.count_distinct("airline") * (
        F.max(F.octet_length("airline")) + _ROW_BYTES
    )

    with cached(
        daily_totals.withColumn("day_flights", F.sum(count).over(day_window))
    ) as totals:
        overall_mean, can_broadcast = totals.agg(
            mean_delay, estimated_bytes <= broadcast_bytes
        ).first()
        with_effects = totals.withColumn("adjusted_delay", F.lit(overall_mean))
        for iteration in range(1, passes + 1):
            airline_stats = (
                with_effects.withColumn("day_effect", day_effect)
                .groupBy("airline")
                .agg(*agg_exprs)
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes:
                airline_stats = checkpoint(airline_stats)
            airline_effects = airline_stats.select("airline", "adjusted_delay")
            with_effects = totals.join(
                F.broadcast(airline_effects) if can_broadcast else airline_effects,
                "airline",
            )
    return airline_stats


def delay_change_attribution(flights: DataFrame) -> DataFrame:
    """Decompose each airline's year-over-year change in delay rate into mix and performance effects.

    ``mix_points`` comes from changes in the mix of origin airports and ``performance_points`` from
    changes in the delay rate at the same airports. Together they sum to the total change. An airport
    served in only one of the two calendar years is attributed to mix.
    """
    yearly_kpis = aggregate_kpi_counters(
        flights, "reporting_airline", "origin", F.year("flightdate").alias("flown_in")
    )

    def sum_at_lag(counter: str, lag: int) -> Column:
        return F.sum(F.when(F.col("age") == lag, F.col(counter)).otherwise(0))

    airport_stats = (
        yearly_kpis.withColumn("age", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "airline": F.col("reporting_airline"),
                "year": F.col("flown_in") + F.col("age"),
            }
        )
        .groupBy("airline", "year", "origin")
        .agg(
            *(
                sum_at_lag("total_flights", lag).alias(f"flights_{lag}")
                for lag in (0, 1)
            ),
            *(
                percent(
                    sum_at_lag("delayed", lag), sum_at_lag("total_flights", lag)
                ).alias(f"rate_{lag}")
                for lag in (0, 1)
            ),
        )
    )
    year_window = Window.partitionBy("airline", "year")
    weights = {
        f"weight_{lag}": F.try_divide(
            f"flights_{lag}", F.sum(f"flights_{lag}").over(year_window)
        )
        for lag in (0, 1)
    }
    weight, prior_weight = map(F.col, weights)
    rate = F.coalesce("rate_0", "rate_1")
    prior_rate = F.coalesce("rate_1", "rate_0")
    return (
        airport_stats.withColumns(weights)
        .filter(all_not_null(*weights))
        .groupBy("airline", "year")
        .agg(
            F.sum(weight * rate).alias("delayed_pct"),
            F.sum(prior_weight * prior_rate).alias("prior_delayed_pct"),
            F.sum((weight - prior_weight) * (rate + prior_rate) / 2).alias(
                "mix_points"
            ),
            F.sum((rate - prior_rate) * (weight + prior_weight) / 2).alias(
                "performance_points"
            ),
        )
    )
