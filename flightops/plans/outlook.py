"""Query plans for itinerary delay risk lookups and summaries of the scored flights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightops.jobs.outlook import (
    answer_requests,
    refresh_outlook_levels,
    load_outlook_stats,
)
from flightops.ml.models import split_by_date
from flightops.operators import network, outlook, overview
from flightops.sources.airlines import read_airlines
from flightops.sources.tables import OUTLOOK_LEVELS, OUTLOOK_REQUESTS, PREDICTIONS
from flightops.sources.warehouse import (
    WarehouseSource,
    open_warehouse,
    read_table,
    create_temp_warehouse,
)

BACKTEST_SPLIT_DATE = date(2025, 10, 1)


def _read_predictions_and_requests(
    spark: SparkSession, source: WarehouseSource
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, PREDICTIONS), read_table(
        spark, source, OUTLOOK_REQUESTS
    )


def itinerary_outlook(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Look up each request's delay risk at the most specific level that meets the minimum sample size."""
    return answer_requests(
        read_table(spark, source, OUTLOOK_REQUESTS), open_warehouse(spark, source)
    )


def outlook_cards(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Format each request's outlook as traveller-facing text: the trip, the verdict and its basis."""
    predictions, requests = _read_predictions_and_requests(spark, source)
    return outlook.format_outlook_cards(
        outlook.itinerary_outlook(
            outlook.compute_outlook_stats(predictions, requests), requests
        )
    )


def itinerary_answers(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return each request's risk, observed delay rate, baseline risk and daily risk curve from precomputed stats."""
    predictions, requests = _read_predictions_and_requests(spark, source)
    warehouse = create_temp_warehouse(spark, "answers")
    refresh_outlook_levels(predictions, warehouse)
    return outlook.build_outlook_with_curve(load_outlook_stats(warehouse), requests)


def day_curve(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute each requested route's risk by departure block, falling back to its origin if data is sparse."""
    predictions, requests = _read_predictions_and_requests(spark, source)
    return outlook.day_curve(
        outlook.compute_level_stats(predictions, outlook.CURVE_LEVELS), requests
    )


def segment_stats(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute predicted and observed delay rates for the flights matching all of each request's filters."""
    return outlook.segment_stats(*_read_predictions_and_requests(spark, source))


def lowest_risk_connections(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find the minimum leg count and highest probability that all legs are on time per requested airport pair."""
    return network.find_lowest_risk_connections(
        *_read_predictions_and_requests(spark, source)
    )


def outlook_level_stats(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Materialize and return the stats for every lookup level, so lookups avoid scanning the predictions."""
    warehouse = create_temp_warehouse(spark, "outlook")
    refresh_outlook_levels(read_table(spark, source, PREDICTIONS), warehouse)
    return warehouse.read(OUTLOOK_LEVELS)


def outlook_backtest(
    spark: SparkSession, source: WarehouseSource, split: date = BACKTEST_SPLIT_DATE
) -> DataFrame:
    """Evaluate each lookup level's error on flights on or after ``split``, using stats from earlier flights."""
    return outlook.evaluate_lookup_errors(
        *split_by_date(read_table(spark, source, PREDICTIONS), split)
    )


def outlook_summary(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute summary statistics for the scored flights."""
    return overview.summarize_predictions(read_table(spark, source, PREDICTIONS))


def outlook_overview(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Build the overview chart data: risk by block, weekday, weekday and block, top airports and large airlines."""
    return overview.outlook_overview(
        read_table(spark, source, PREDICTIONS), read_airlines(spark, source)
    )


def dimension_values(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List the sorted, labelled dimension values used as search form options."""
    return overview.list_dimension_values(
        read_table(spark, source, PREDICTIONS), read_airlines(spark, source)
    )


def risk_by_block(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute mean delay probability by departure block, in chronological order."""
    return overview.compute_risk_by_block(read_table(spark, source, PREDICTIONS))


def risk_by_weekday(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute mean delay probability by weekday, ordered Monday to Sunday."""
    return overview.compute_risk_by_weekday(read_table(spark, source, PREDICTIONS))


def risk_by_airline(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return airlines with at least 5,000 scored flights, ordered by ascending risk."""
    return overview.compute_risk_by_airline(read_table(spark, source, PREDICTIONS))


def busiest_airports(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Return the top 12 airports by scored flight count, ordered by ascending risk."""
    return overview.get_busiest_airports(read_table(spark, source, PREDICTIONS))


def risk_heatmap(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute mean delay probability for each observed combination of weekday and departure block."""
    return overview.compute_risk_heatmap(read_table(spark, source, PREDICTIONS))


def risk_heatmap_grid(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Pivot mean delay probability into one row per weekday and one column per departure block."""
    return overview.pivot_risk_heatmap(read_table(spark, source, PREDICTIONS))


def risk_band_calibration(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compare predicted and observed delay rates by airline and risk band."""
    return overview.compute_risk_band_calibration(
        read_table(spark, source, PREDICTIONS)
    )
