"""Detect drift in a model's score distribution, which can be measured before labels are available."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, total
from flightops.functions.clock import month_start

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT_THRESHOLD = 0.1
MAJOR_DRIFT_THRESHOLD = 0.25


def prediction_drift(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the month-over-month population stability index using equal-width probability bins.

    A pseudocount of 0.5 is added to each bin so that empty bins do not make the index infinite.
    ``psi`` and ``shift`` are null if the previous month has no scores.
    """
    score = F.col("delay_probability")
    month_lag = F.col("age")
    counts = (
        predictions.filter(all_not_null("flightdate") & score.between(0, 1))
        .groupBy(
            month_start("flightdate").alias("month"),
            F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).alias("bin"),
        )
        .count()
    )

    def count_flights(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    def compute_bin_shares(months_ago: int) -> Column:
        histogram = F.array(
            *(
                count_flights((month_lag == months_ago) & (F.col("bin") == index))
                for index in range(num_bins)
            )
        )
        return F.transform(
            histogram,
            lambda count: (count + 0.5)
            / (count_flights(month_lag == months_ago) + 0.5 * num_bins),
        )

    terms = F.zip_with(
        compute_bin_shares(0),
        compute_bin_shares(1),
        lambda current, previous: (current - previous) * F.log(current / previous),
    )
    divergence = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    psi = F.col("psi")
    drift_level = (
        F.when(psi >= MAJOR_DRIFT_THRESHOLD, "major")
        .when(psi >= MODERATE_DRIFT_THRESHOLD, "moderate")
        .when(psi.isNotNull(), "none")
    )
    return (
        counts.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", month_lag).alias("month_start"))
        .agg(
            count_flights(month_lag == 0).alias("n"),
            F.when(count_flights(month_lag == 1) > 0, divergence).alias("psi"),
        )
        .filter(F.col("n") > 0)
        .withColumn("shift", drift_level)
    )
