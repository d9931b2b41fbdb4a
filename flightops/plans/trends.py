"""Query plans for historical flight analysis: rankings, time series, the route network and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.jobs.incremental import update_aircraft_sketches
from flightops.operators import (
    adjustment,
    disruptions,
    network,
    propagation,
    rebooking,
    sketches,
    trends,
)
from flightops.sources.tables import (
    AIRCRAFT_SKETCHES,
    FLIGHTS,
    FLIGHTS_LIVE,
    RAW_FLIGHTS,
    TIMED_FLIGHTS,
)
from flightops.sources.warehouse import (
    WarehouseSource,
    read_table,
    create_temp_warehouse,
)


def worst_routes_by_airline(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each airline's five most delayed routes among those with at least 30 operated flights."""
    return trends.rank_worst_routes_by_airline(read_table(spark, source, FLIGHTS))


def year_over_year_kpis(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare each airport's monthly traffic and delay rate with the same month of the previous year."""
    return trends.compute_year_over_year_kpis(read_table(spark, source, FLIGHTS))


def rolling_airport_kpis(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute rolling seven-day delay and cancellation rates per airport and day to track disruptions."""
    return trends.compute_rolling_airport_kpis(read_table(spark, source, FLIGHTS))


def cancellation_rebooking(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find each cancelled flight's earliest-arriving replacement on the same route and the minutes lost."""
    return rebooking.rebook_cancelled_flights(read_table(spark, source, TIMED_FLIGHTS))


def cancellation_reasons(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Summarize cancellation reasons by airline and month."""
    return trends.summarize_cancellation_reasons(read_table(spark, source, FLIGHTS))


def delay_definition_comparison(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Compare the four delay definitions on the same flights, per airline."""
    return trends.compare_delay_definitions(read_table(spark, source, FLIGHTS))


def live_vs_history(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare each route's live delay rate with its historical baseline."""
    return trends.compare_live_to_history(
        read_table(spark, source, FLIGHTS_LIVE), read_table(spark, source, FLIGHTS)
    )


def adjusted_airline_delay(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate each airline's arrival delay, controlling for departure airport and day."""
    return adjustment.adjusted_airline_delay(read_table(spark, source, FLIGHTS))


def delay_change_attribution(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Decompose each airline's year-over-year change in delays into network mix and performance effects."""
    return adjustment.delay_change_attribution(read_table(spark, source, FLIGHTS))


def airport_disruptions(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Detect consecutive days when an airport's delays and cancellations far exceed its prior four-week baseline."""
    return disruptions.detect_airport_disruptions(read_table(spark, source, FLIGHTS))


def missed_connection_risk(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate the probability of a missed connection by airport and buffer time in minutes."""
    return disruptions.compute_missed_connection_risk(
        read_table(spark, source, FLIGHTS)
    )


def airport_centrality(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute each airport's centrality in the flight network, a proxy for how far its disruptions spread."""
    return network.compute_airport_centrality(read_table(spark, source, FLIGHTS))


def delay_propagation_chains(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Trace late-aircraft delays back through each aircraft's daily rotation to the originating flight."""
    return propagation.find_delay_propagation_chains(
        read_table(spark, source, RAW_FLIGHTS)
    )


def turnaround_recovery(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute how much inbound delay each airport recovers during aircraft turnaround."""
    return propagation.compute_turnaround_recovery(
        read_table(spark, source, RAW_FLIGHTS)
    )


def approx_delay_percentiles(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate median and tail arrival delay percentiles per departure airport, since averages hide the skew."""
    return sketches.estimate_delay_percentiles(read_table(spark, source, FLIGHTS))


def approx_heavy_delay_routes(
    spark: SparkSession, source: WarehouseSource
) -> DataFrame:
    """Find the routes with the most delayed departures (heavy hitters) using bounded memory."""
    return sketches.find_frequent_delay_routes(read_table(spark, source, FLIGHTS))


def approx_distinct_aircraft(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Estimate the distinct aircraft count per airport from stored per-file sketches."""
    warehouse = create_temp_warehouse(spark, "aircraft")
    update_aircraft_sketches(read_table(spark, source, RAW_FLIGHTS), warehouse)
    return sketches.estimate_distinct_aircraft(warehouse.read(AIRCRAFT_SKETCHES))
