"""Answer itinerary requests from the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops import schemas
from flightops.operators.outlook import (
    MIN_SAMPLE_SIZE,
    OutlookStats,
    itinerary_outlook,
    compute_outlook_stats,
)
from flightops.sources import tables
from flightops.sources.predictions import read_predictions
from flightops.sources.warehouse import Warehouse


def refresh_outlook_levels(
    predictions: DataFrame, warehouse: Warehouse, weekdays: bool = True
) -> int:
    """Overwrite the statistics for all comparison groups and the overall mean. Return the number of groups."""
    stats = compute_outlook_stats(predictions, weekdays=weekdays)
    num_groups = warehouse.table(tables.OUTLOOK_LEVELS).replace(stats.groups)
    warehouse.table(tables.OUTLOOK_AVERAGE).replace(stats.average)
    return num_groups


def load_outlook_stats(warehouse: Warehouse) -> OutlookStats:
    """Load the statistics last written by ``refresh_outlook_levels``, which suffice for answers and day curves."""
    return OutlookStats(
        warehouse.read(tables.OUTLOOK_LEVELS), warehouse.read(tables.OUTLOOK_AVERAGE)
    )


def create_request_df(
    spark: SparkSession,
    origin: str,
    dest: str,
    block: str,
    airline: str | None = None,
    weekday: int | None = None,
) -> DataFrame:
    """Create a single-row request DataFrame for one itinerary."""
    return spark.createDataFrame(
        [(0, origin, dest, airline, block, weekday)], schemas.REQUEST_SCHEMA
    )


def answer_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    fallback_csv: str | None = None,
    table_name: str = tables.PREDICTIONS.name,
    min_sample_size: int = MIN_SAMPLE_SIZE,
    stored_levels: bool = False,
) -> DataFrame:
    """Return one answer per request from the predictions table, falling back to its CSV copy.

    If ``stored_levels`` is set, use the statistics from ``load_outlook_stats`` and skip reading the predictions.
    """
    if stored_levels:
        stats = load_outlook_stats(warehouse)
    else:
        stats = compute_outlook_stats(
            read_predictions(warehouse, fallback_csv, table_name).rows, requests
        )
    return itinerary_outlook(stats, requests, min_sample_size).select(
        *tables.OUTLOOK_ANSWERS.columns
    )
