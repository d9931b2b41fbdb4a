"""Exact, scalable evaluation metrics for predicted probabilities, computed for many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, sum_counters, total

# Buckets per unit of probability at each aggregation level, from finest to coarsest. 0 gives a single bucket.
_RESOLUTIONS = (2**32, 2**16, 0)


def outcome_counts(
    predictions: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Count delayed and on-time flights by ``keys`` and probability, ignoring rows without a score or a valid label."""
    row_weight = F.lit(1) if weight is None else F.col(weight)
    label = F.col("actual_delayed")
    return (
        predictions.filter(all_not_null("delay_probability") & label.isin(0, 1))
        .groupBy(*keys, "delay_probability")
        .agg(
            total(F.when(label == 1, row_weight)).alias("late"),
            total(F.when(label == 0, row_weight)).alias("punctual"),
        )
    )


def compute_score_metrics(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute flight count ``n``, mean score ``p``, delay rate ``a``, ``brier`` and ``auc`` from ``outcome_counts``.

    ROC AUC is the fraction of (delayed, on-time) pairs that the score ranks correctly, with ties
    counted as 0.5. Ranking a whole group would run in a single task, so pairs are counted within
    narrow score buckets and adjacent buckets are then merged: each delayed flight in a bucket
    ranks above every on-time flight in the lower buckets.
    """
    score = F.col("delay_probability")
    positives = F.col("late")
    negatives = F.col("punctual")
    buckets = counts.withColumns(
        {
            "expected": score * (positives + negatives),
            "squared_error": positives * (1 - score) ** 2 + negatives * score**2,
            "ordered_pairs": positives / 2 * negatives,
        }
    )
    lower_scores_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(score)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for resolution in _RESOLUTIONS:
        buckets = (
            buckets.withColumn("range", F.floor(score * resolution))
            .withColumn(
                "outranked",
                F.coalesce(F.sum(negatives).over(lower_scores_window), F.lit(0)).cast(
                    "double"
                ),
            )
            .groupBy(*keys, "range")
            .agg(
                F.min(score).alias("delay_probability"),
                F.sum(F.col("ordered_pairs") + positives * F.col("outranked")).alias(
                    "ordered_pairs"
                ),
                *sum_counters(["late", "punctual", "expected", "squared_error"]),
            )
        )
    flight_count = positives + negatives
    return buckets.select(
        *keys,
        flight_count.alias("n"),
        (F.col("expected") / flight_count).alias("p"),
        (positives / flight_count).alias("a"),
        (F.col("squared_error") / flight_count).alias("brier"),
        F.try_divide("ordered_pairs", positives.cast("double") * negatives).alias(
            "auc"
        ),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Run ``compute_score_metrics`` per calendar month and for the ``all`` period, which includes null-dated rows."""
    monthly_counts = outcome_counts(
        predictions.withColumn("month", F.trunc("flightdate", "month")), "month"
    )
    counts = (
        monthly_counts.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .filter(all_not_null("period"))
        .groupBy("period", "delay_probability")
        .agg(*sum_counters(["late", "punctual"]))
    )
    return compute_score_metrics(counts, "period")
