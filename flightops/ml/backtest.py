"""Walk-forward backtesting: score each quarter with a model trained on all earlier data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.ml.evaluation import outcome_counts, compute_score_metrics
from flightops.ml.features import outcome_cells
from flightops.ml.models import delay_predictions, fit
from flightops.ml.recipes import DEFAULT_RECIPE, Recipe
from flightops.session import checkpoint


class BacktestResult(NamedTuple):
    """Scored flights and training set statistics (``train_rows``, ``train_rate``) for each ``quarter_start``."""

    scores: DataFrame
    training: DataFrame


def quarterly_backtest(
    flights: DataFrame, year: int, recipe: Recipe = DEFAULT_RECIPE
) -> BacktestResult:
    """Train and score a model for each quarter of ``year``. All four training sets are aggregated in one scan."""
    starts = [date(year, month, 1) for month in (1, 4, 7, 10)]
    ends = [*starts[1:], date(year + 1, 1, 1)]
    flight_date = F.col("flightdate")
    known_from = F.least(
        *(F.when(flight_date < start, start) for start in starts)
    ).alias("known_from")
    cells = checkpoint(
        outcome_cells(
            flights.filter(flight_date < starts[-1]), "arrdel15", [known_from]
        )
    )

    def score_quarter(start: date, end: date) -> DataFrame:
        train_df = cells.filter(F.col("known_from") <= start)
        test_df = flights.filter(
            (flight_date >= start) & (flight_date < end) & F.lit(not train_df.isEmpty())
        )
        return delay_predictions(fit(recipe, train_df), test_df).withColumn(
            "quarter_start", F.lit(start)
        )

    with ThreadPoolExecutor(len(starts)) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(score_quarter, starts, ends))
    training_stats = (
        cells.withColumn("quarter_start", F.explode(F.lit(starts)))
        .filter(F.col("known_from") <= F.col("quarter_start"))
        .groupBy("quarter_start")
        .agg(
            F.sum("weight").alias("train_rows"),
            (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias(
                "train_rate"
            ),
        )
    )
    return BacktestResult(scores, training_stats)


def backtest_report(scores: DataFrame, training_stats: DataFrame) -> DataFrame:
    """Report each quarter's Brier score and AUC, with a baseline Brier score from predicting the training delay rate."""
    actual_rate = F.col("a")
    train_rate = F.col("train_rate")
    metrics = compute_score_metrics(
        outcome_counts(scores, "quarter_start"), "quarter_start"
    )
    return metrics.join(training_stats, "quarter_start").select(
        "quarter_start",
        "train_rows",
        F.col("n").alias("test_rows"),
        "a",
        (
            actual_rate * (1 - train_rate) ** 2 + (1 - actual_rate) * train_rate**2
        ).alias("baseline_brier"),
        "brier",
        "auc",
    )
