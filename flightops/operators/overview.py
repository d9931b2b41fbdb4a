"""Summary aggregations over scored flights: totals, filter options and risk by time, airport and airline.

See ``operators.outlook`` for the definitions of the ``n``, ``p`` and ``a`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_of, all_not_null, percent
from flightops.functions.labels import (
    STANDARD_TIME_BLOCKS,
    airline_label,
    block_hour_label,
    block_range_label,
    period_label,
    risk_band,
    weekday_name,
)
from flightops.operators.enrichment import add_airline_names
from flightops.operators.outlook import (
    score_counter_exprs,
    score_mean_exprs,
    aggregate_score_counters,
    with_itinerary_keys,
)

TOP_AIRPORT_COUNT = 12
MIN_AIRLINE_FLIGHTS = 5_000

_CHART_KEYS = ("dow", "block", "origin", "airline")


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with flight, airport and airline counts, predicted and observed delay rates, and the date range."""
    # Pre-aggregate by origin and airline: two distinct counts directly on the flights would triple the row count.
    origin_airline_stats = predictions.groupBy("origin", "reporting_airline").agg(
        *score_counter_exprs(),
        F.min("flightdate").alias("d0"),
        F.max("flightdate").alias("d1"),
    )
    return (
        origin_airline_stats.agg(
            *score_mean_exprs(),
            F.count_distinct("origin").alias("airports"),
            F.count_distinct("reporting_airline").alias("airlines"),
            F.min("d0").alias("d0"),
            F.max("d1").alias("d1"),
        )
        .fillna({"n": 0})
        .withColumn("period", period_label("d0", "d1"))
    )


def compute_filtered_stats(
    predictions: DataFrame, **filters: str | int | None
) -> DataFrame:
    """Return one row of ``n``, ``p`` and ``a``, filtered by airline, origin, dest, block and dow. None skips a filter."""
    predicate = all_of(
        F.col(name) == value for name, value in filters.items() if value is not None
    )
    return aggregate_score_counters(
        with_itinerary_keys(predictions).filter(predicate)
    ).agg(*score_mean_exprs())


def list_dimension_values(predictions: DataFrame, airlines: DataFrame) -> DataFrame:
    """List distinct origins, destinations, airlines and time blocks with a position and label for the search form."""
    dimension = F.col("dimension")
    values = (
        with_itinerary_keys(predictions)
        .unpivot([], ["origin", "dest", "airline", "block"], "dimension", "value")
        .filter(all_not_null("value"))
        .distinct()
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(dimension).orderBy("value")),
        )
    )
    label = (
        F.when(dimension == "airline", airline_label("airline_name", "value"))
        .when(dimension == "block", block_range_label("value"))
        .otherwise(F.col("value"))
    )
    return add_airline_names(values, airlines, "value").select(
        dimension, "value", "position", label.alias("label")
    )


def _roll_up_risk(counters: DataFrame, *keys: str) -> DataFrame:
    return counters.groupBy(*keys).agg(*score_mean_exprs()).drop("a")


def _compute_risk_by(predictions: DataFrame, *keys: str) -> DataFrame:
    return _roll_up_risk(aggregate_score_counters(predictions, *keys), *keys)


def _select_top_origins(origins: DataFrame, top_n: int) -> DataFrame:
    return origins.orderBy(F.desc("n"), F.asc_nulls_last("origin")).limit(top_n)


def compute_risk_by_block(predictions: DataFrame) -> DataFrame:
    """Compute delay risk per departure time block, in chronological order."""
    return _compute_risk_by(predictions, "block").orderBy("block")


def compute_risk_by_weekday(predictions: DataFrame) -> DataFrame:
    """Compute delay risk per weekday, ordered from Monday to Sunday."""
    return _compute_risk_by(predictions, "dow").orderBy("dow")


def compute_risk_heatmap(predictions: DataFrame) -> DataFrame:
    """Compute delay risk per observed combination of weekday and time block, with no minimum sample size."""
    return _compute_risk_by(predictions, "dow", "block")


def get_busiest_airports(
    predictions: DataFrame, top_n: int = TOP_AIRPORT_COUNT
) -> DataFrame:
    """Return the ``top_n`` origin airports by flight count, sorted by ascending risk."""
    return _select_top_origins(_compute_risk_by(predictions, "origin"), top_n).orderBy(
        "p", "origin"
    )


def compute_risk_by_airline(
    predictions: DataFrame, min_flights: int = MIN_AIRLINE_FLIGHTS
) -> DataFrame:
    """Compute delay risk for airlines with at least ``min_flights`` flights, sorted by ascending risk."""
    return (
        _compute_risk_by(predictions, "airline")
        .filter(F.col("n") >= min_flights)
        .orderBy("p", "airline")
    )


def outlook_overview(
    predictions: DataFrame,
    airlines: DataFrame,
    airports: int = TOP_AIRPORT_COUNT,
    min_flights: int = MIN_AIRLINE_FLIGHTS,
) -> DataFrame:
    """Union the labelled data points of all five charts, identified by the ``panel`` column.

    Every chart is rolled up from the same pre-aggregated counters, so the input is scanned only once.
    """
    counters = aggregate_score_counters(predictions, *_CHART_KEYS)
    large_airlines = _roll_up_risk(counters, "airline").filter(
        F.col("n") >= min_flights
    )
    charts = {
        "block": _roll_up_risk(counters, "block").withColumn(
            "label", block_hour_label("block")
        ),
        "weekday": _roll_up_risk(counters, "dow").withColumn(
            "label", weekday_name("dow")
        ),
        "heatmap": _roll_up_risk(counters, "dow", "block"),
        "airport": _select_top_origins(
            _roll_up_risk(counters, "origin"), airports
        ).withColumn("label", F.col("origin")),
        "airline": add_airline_names(large_airlines, airlines).withColumnRenamed(
            "airline_name", "label"
        ),
    }
    panel_dfs = [
        points.withColumn("panel", F.lit(panel)) for panel, points in charts.items()
    ]
    points = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs)
    return points.select("panel", *_CHART_KEYS, "label", "n", "p")


def pivot_risk_heatmap(
    predictions: DataFrame, blocks: Sequence[str] = STANDARD_TIME_BLOCKS
) -> DataFrame:
    """Pivot delay risk to one row per weekday and one column per time block, e.g. ``b0600`` for ``0600-0659``."""
    pivoted = (
        with_itinerary_keys(predictions.filter(all_not_null("flightdate")))
        .groupBy("dow")
        .pivot("block", list(blocks))
        .avg("delay_probability")
    )
    return pivoted.toDF("dow", *(f"b{block.split('-')[0]}" for block in blocks))


def compute_risk_band_calibration(predictions: DataFrame) -> DataFrame:
    """Compute predicted and observed delay rates per airline and risk band, with each band's share of the airline's flights."""
    band_stats = predictions.groupBy(
        F.col("reporting_airline").alias("airline"),
        risk_band("delay_probability").alias("risk"),
    ).agg(
        F.count("*").alias("n"),
        F.avg("delay_probability").alias("p"),
        F.avg("actual_delayed").alias("a"),
    )
    share = percent("n", F.sum("n").over(Window.partitionBy("airline")))
    return band_stats.select("airline", "risk", "n", share.alias("share"), "p", "a")
