"""Query plans for the KPI marts and other aggregations of the flights fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops import schemas
from flightops.jobs import history
from flightops.operators import enrichment, kpis, marts
from flightops.sources.airlines import read_airlines
from flightops.sources.tables import FLIGHTS
from flightops.sources.warehouse import (
    WarehouseSource,
    read_table,
    create_temp_warehouse,
)


def agg_airline(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate delay and cancellation KPIs by airline."""
    return marts.build_kpi_mart(read_table(spark, source, FLIGHTS), "agg_airline")


def agg_airport(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate KPIs by departure airport; each spelling of an airport's city produces a separate row."""
    return marts.build_kpi_mart(read_table(spark, source, FLIGHTS), "agg_airport")


def agg_hour(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate KPIs by scheduled departure hour."""
    return marts.build_kpi_mart(read_table(spark, source, FLIGHTS), "agg_hour")


def agg_month(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate KPIs by reported year and month, including the season."""
    return marts.build_kpi_mart(read_table(spark, source, FLIGHTS), "agg_month")


def agg_dayofweek(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate KPIs by reported day of the week."""
    return marts.build_kpi_mart(read_table(spark, source, FLIGHTS), "agg_dayofweek")


def agg_route(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate KPIs by directed origin-destination pair."""
    return marts.build_kpi_mart(read_table(spark, source, FLIGHTS), "agg_route")


def agg_delay_cause(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute total delay minutes and percentage share for each of the five reported causes."""
    return marts.build_cause_mart(read_table(spark, source, FLIGHTS))


def refresh_marts(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Write all seven marts from a single scan and return the union of the six KPI marts."""
    warehouse = create_temp_warehouse(spark, "marts")
    history.refresh_marts(spark, source, warehouse)
    return history.read_kpi_marts(spark, warehouse)


def delay_kpi_cube(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Build a KPI cube over airline, departure airport and month for drill-down queries."""
    flights = read_table(spark, source, FLIGHTS).withColumnRenamed(
        "reporting_airline", "airline"
    )
    return kpis.build_kpi_cube(flights, "airline", "origin", "month")


def delay_causes_by_airport(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Aggregate delay minutes by airline, departure airport and cause."""
    flights = read_table(spark, source, FLIGHTS).withColumnRenamed(
        "reporting_airline", "airline"
    )
    return marts.aggregate_delay_causes(flights, "airline", "origin")


def enrich_flights(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Enrich flights with the derived columns and display names used by marts and reports."""
    enriched = enrichment.enrich_flights(
        read_table(spark, source, FLIGHTS), read_airlines(spark, source)
    )
    derived_cols = (
        "is_delayed",
        "is_operated",
        "dep_hour",
        "route",
        "season",
        "weekday_name",
        "airline_label",
    )
    return enriched.select(*schemas.SCORED_FLIGHT_FIELDS, *derived_cols)


def airport_directory(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return one row per airport with its most frequent city and state."""
    return enrichment.build_airport_directory(read_table(spark, source, FLIGHTS))
