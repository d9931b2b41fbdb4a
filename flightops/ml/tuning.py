"""Select the delay model's features, algorithm and hyperparameters using time-based validation."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import row_sum
from flightops.ml.evaluation import outcome_counts, compute_score_metrics
from flightops.ml.features import FEATURES, INTERACTIONS, labelled, outcome_cells
from flightops.ml.models import fit, score_features
from flightops.ml.recipes import Bayes, BoostedTrees, Forest, Logistic, Recipe
from flightops.session import checkpoint

CANDIDATES: dict[str, Recipe] = {
    "logistic, time only": Logistic(features=("f_block", "f_weekday", "f_month")),
    "logistic": Logistic(),
    "logistic, strong shrinkage": Logistic(shrinkage=50),
    "logistic, interactions": Logistic(
        features=(*FEATURES, *INTERACTIONS), shrinkage=50
    ),
    "naive Bayes": Bayes(),
    "random forest": Forest(),
    "boosted trees": BoostedTrees(),
}

_MAX_PARALLEL_FITS = 8


class TuningResult(NamedTuple):
    model: PipelineModel
    leaderboard: DataFrame


def _cells_by_period(
    flights: DataFrame, num_periods: int, period_share: float
) -> DataFrame:
    """Aggregate flights into weighted training rows, split by date into a ``period`` column.

    Periods 1 and up each hold about ``period_share`` of the flights, taken from the latest dates.
    All earlier flights are in period 0.
    """
    epoch_day = F.unix_date("flightdate")
    quantiles = [1 - period_share * (num_periods - i) for i in range(num_periods)]
    cutoffs = labelled(flights, "arrdel15").agg(
        F.percentile(epoch_day, quantiles)
    ).first()[0] or [0]
    period = row_sum((epoch_day > cutoff).cast("int") for cutoff in set(cutoffs)).alias(
        "period"
    )
    return checkpoint(outcome_cells(flights, "arrdel15", [period]))


def _evaluate_candidates(
    candidates: Mapping[str, Recipe], dataset: DataFrame, period: int
) -> DataFrame:
    """Train each candidate on all periods before ``period`` and return its validation metrics on ``period``."""
    train_df = dataset.filter(F.col("period") < period)
    validation_df = dataset.filter(F.col("period") == period)

    def fit_and_score(name: str, recipe: Recipe) -> DataFrame:
        scored = score_features(
            fit(recipe, train_df), validation_df, "delay_probability"
        )
        # Checkpoint each candidate separately; otherwise every downstream task would have to load all the models.
        predictions = checkpoint(
            scored.select(
                "delay_probability", F.col("label").alias("actual_delayed"), "weight"
            )
        )
        return predictions.withColumn("candidate", F.lit(name))

    with ThreadPoolExecutor(_MAX_PARALLEL_FITS) as pool:
        scores = reduce(
            DataFrame.unionByName,
            pool.map(fit_and_score, candidates, candidates.values()),
        )
    metrics = compute_score_metrics(
        outcome_counts(scores, "candidate", weight="weight"), "candidate"
    )
    return checkpoint(metrics.select(F.lit(period).alias("period"), "*"))


def search_delay_model(
    flights: DataFrame,
    candidates: Mapping[str, Recipe] = CANDIDATES,
    num_periods: int = 2,
    period_share: float = 0.2,
) -> TuningResult:
    """Select the candidate with the lowest validation Brier score and refit it on the full dataset.

    The latest flights are split by date into ``num_periods`` validation periods, each scored by models
    trained only on earlier dates. The leaderboard has one row per period and candidate.
    """
    if num_periods < 1 or not 0 < num_periods * period_share < 1:
        raise ValueError("the validation periods must leave flights to train on")
    dataset = _cells_by_period(flights, num_periods, period_share)
    folds = sorted(
        row.period
        for row in dataset.filter(F.col("period") > 0)
        .select("period")
        .distinct()
        .collect()
    )
    if not folds:
        raise ValueError(
            "tuning needs labelled flights on enough different days to hold some out"
        )

    results = reduce(
        DataFrame.unionByName,
        (_evaluate_candidates(candidates, dataset, period) for period in folds),
    )
    errors = results.groupBy("candidate").agg(
        F.sum(F.col("n") * F.col("brier")).alias("error")
    )
    best_name = errors.orderBy("error", "candidate").first().candidate
    candidate = F.col("candidate")
    recipe_repr = F.coalesce(
        *(
            F.when(candidate == name, repr(recipe))
            for name, recipe in candidates.items()
        )
    )
    leaderboard = (
        results.withColumnRenamed("n", "validation_rows")
        .withColumns({"selected": candidate == best_name, "recipe": recipe_repr})
        .orderBy("period", "brier", "candidate")
    )
    return TuningResult(fit(candidates[best_name], dataset), leaderboard)
