"""Comparisons and time series over the fact table.

All window functions run on pre-aggregated data, so partition size is bounded by an airline's routes
or an airport's days, regardless of flight volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, percent
from flightops.functions.clock import month_start
from flightops.functions.flights import arrived_late, is_delayed, is_operated, left_late
from flightops.operators.kpis import aggregate_kpi_counters


def rank_worst_routes_by_airline(
    flights: DataFrame, top: int = 5, min_operated: int = 30
) -> DataFrame:
    """Return each airline's ``top`` routes by delay rate, among those with at least ``min_operated`` operated flights."""
    route_counters = aggregate_kpi_counters(
        flights.filter(all_not_null("reporting_airline", "origin", "dest")),
        F.col("reporting_airline").alias("airline"),
        "origin",
        "dest",
    )
    rank_window = Window.partitionBy("airline").orderBy(
        F.desc("delay_rate"), "origin", "dest"
    )
    return (
        route_counters.filter(F.col("operated") >= min_operated)
        .withColumn("delay_rate", F.round(percent("delayed", "operated"), 2))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select(
            "airline", "position", "origin", "dest", "operated", "delayed", "delay_rate"
        )
    )


def compute_year_over_year_kpis(flights: DataFrame) -> DataFrame:
    """Compare each airport's monthly flight count and delay rate with the same month of the prior year."""
    monthly_kpis = aggregate_kpi_counters(
        flights.filter(all_not_null("origin")),
        "origin",
        month_start("flightdate").alias("month_start"),
    ).select(
        "origin",
        "month_start",
        "total_flights",
        percent("delayed", "operated").alias("delay_rate"),
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("origin").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_kpis.withColumns(
        {
            "prior_flights": F.max("total_flights").over(prior_year_window),
            "prior_delay_rate": F.max("delay_rate").over(prior_year_window),
        }
    ).withColumn("change_points", F.col("delay_rate") - F.col("prior_delay_rate"))


def compute_rolling_airport_kpis(flights: DataFrame) -> DataFrame:
    """Compute KPIs over the trailing seven calendar days for each airport and date with flights."""
    daily_counters = aggregate_kpi_counters(
        flights.filter(all_not_null("origin")), "origin", "flightdate"
    )
    rolling_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flightdate"))
        .rangeBetween(-6, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(rolling_window)
        for name in ("total_flights", "delayed", "operated", "cancelled")
    }
    return daily_counters.select(
        "origin",
        "flightdate",
        F.col("total_flights").alias("day_flights"),
        rolling_sums["total_flights"].alias("week_flights"),
        percent(rolling_sums["delayed"], rolling_sums["operated"]).alias(
            "week_delay_rate"
        ),
        percent(rolling_sums["cancelled"], rolling_sums["total_flights"]).alias(
            "week_cancellation_rate"
        ),
    )


def summarize_cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Break down cancellations by reason code for each airline and month."""
    is_cancelled = F.col("cancelled") == 1
    reason_counts = flights.groupBy(
        F.col("reporting_airline").alias("airline"),
        month_start("flightdate").alias("month_start"),
        F.when(is_cancelled, F.col("cancellationcode")).alias("code"),
    ).agg(
        F.count("*").alias("flights"), F.count_if(is_cancelled).alias("cancellations")
    )
    airline_month_window = Window.partitionBy("airline", "month_start")
    return reason_counts.select(
        "airline",
        "month_start",
        "code",
        "cancellations",
        percent(
            "cancellations", F.sum("cancellations").over(airline_month_window)
        ).alias("pct_of_cancellations"),
        percent("cancellations", F.sum("flights").over(airline_month_window)).alias(
            "pct_of_flights"
        ),
    ).filter(F.col("cancellations") > 0)


def compare_delay_definitions(flights: DataFrame) -> DataFrame:
    """Compute each airline's delay rate under the four definitions in ``functions.flights``."""
    not_cancelled = F.col("cancelled") == 0
    return flights.groupBy(F.col("reporting_airline").alias("airline")).agg(
        F.count("*").alias("total_flights"),
        percent(F.count_if(is_delayed()), F.count_if(is_operated())).alias("mart_rate"),
        percent(
            F.count_if(not_cancelled & left_late("depdelay")), F.count_if(not_cancelled)
        ).alias("live_rate"),
        percent(F.count_if(arrived_late("arrdelay")), F.count("*")).alias(
            "counter_rate"
        ),
        percent(F.count_if(F.col("arrdel15") == 1), F.count("arrdel15")).alias(
            "outlook_rate"
        ),
    )


def compare_live_to_history(live_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Compare each live route's departure delay rate with its historical rate, using the same delay definition."""

    def compute_route_delay_rates(
        df: DataFrame, dep_delay_col: str, prefix: str
    ) -> DataFrame:
        return (
            df.filter((F.col("cancelled") == 0) & all_not_null("origin", "dest"))
            .groupBy("origin", "dest")
            .agg(
                F.count("*").alias(f"{prefix}_flights"),
                percent(F.count_if(left_late(dep_delay_col)), F.count("*")).alias(
                    f"{prefix}_rate"
                ),
            )
        )

    return (
        compute_route_delay_rates(live_flights, "dep_delay", "live")
        .join(
            compute_route_delay_rates(flights, "depdelay", "history"),
            ["origin", "dest"],
            "left",
        )
        .fillna({"history_flights": 0})
        .withColumn("points_worse", F.col("live_rate") - F.col("history_rate"))
    )
