"""Explain a delay model's predictions using feature group ablation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, percent
from flightops.ml.evaluation import outcome_counts, compute_score_metrics
from flightops.ml.features import FEATURE_GROUPS, outcome_cells
from flightops.ml.models import score_features
from flightops.session import checkpoint

_NO_ABLATION = "nothing"


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")


def _log_odds(probability_col: str) -> Column:
    return F.log(F.try_divide(probability_col, 1 - F.col(probability_col)))


def _score_ablations(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Score each cell with all features (``full``), then once per ablated feature group and once with no ablation."""
    cells = score_features(model, outcome_cells(flights, "arrdel15"), "full")
    group = F.col("feature_group")
    group_values = [
        F.when((group == name) & all_not_null(*features), F.concat_ws("/", *features))
        for name, features in FEATURE_GROUPS.items()
    ]
    masked_features = {
        feature: F.when(group != name, F.col(feature))
        for name, features in FEATURE_GROUPS.items()
        for feature in features
    }
    variants = cells.withColumn(
        "feature_group", F.explode(F.lit([*FEATURE_GROUPS, _NO_ABLATION]))
    )
    scored = score_features(
        model,
        variants.withColumns({"value": F.coalesce(*group_values), **masked_features}),
        "delay_probability",
    )
    return scored.select(
        group,
        "value",
        "full",
        "delay_probability",
        F.col("label").alias("actual_delayed"),
        "weight",
    )


def feature_group_contributions(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Return one row of ablation metrics per feature group. ``flights`` should be a holdout set.

    ``share``                  percentage of predicted log-odds variance attributed to the group
    ``mean_shift_points``      mean absolute change in predicted probability, in percentage points
    ``auc_drop``, ``brier_rise``  how much each metric degrades when the group is ablated
    ``riskiest``, ``safest``   group values that raise and lower the odds most (origin/dest, weekday/month)
    """
    scored = checkpoint(_score_ablations(model, flights))
    effect = _log_odds("full") - _log_odds("delay_probability")
    known_value_effect = F.when(all_not_null("value"), effect)
    effect_stats = scored.groupBy("feature_group").agg(
        F.greatest(
            _weighted_mean(effect**2) - _weighted_mean(effect) ** 2, F.lit(0.0)
        ).alias("variance"),
        (100 * _weighted_mean(F.abs(F.col("full") - F.col("delay_probability")))).alias(
            "mean_shift_points"
        ),
        F.max_by("value", known_value_effect).alias("riskiest"),
        F.min_by("value", known_value_effect).alias("safest"),
    )
    metrics = compute_score_metrics(
        outcome_counts(scored, "feature_group", weight="weight"), "feature_group"
    )
    group_stats = checkpoint(effect_stats.join(metrics, "feature_group"))
    baseline = group_stats.filter(F.col("feature_group") == _NO_ABLATION)
    return (
        group_stats.filter(F.col("feature_group") != _NO_ABLATION)
        .select(
            "feature_group",
            F.col("n").alias("flights"),
            percent("variance", group_stats.agg(F.sum("variance")).scalar()).alias(
                "share"
            ),
            "mean_shift_points",
            (baseline.select("auc").scalar() - F.col("auc")).alias("auc_drop"),
            (F.col("brier") - baseline.select("brier").scalar()).alias("brier_rise"),
            "riskiest",
            "safest",
        )
        .orderBy(F.desc("share"), "feature_group")
    )
