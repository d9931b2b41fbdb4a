"""Order-preserving probability calibration using isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.ml.evaluation import outcome_counts
from flightops.session import checkpoint


def recalibrate_probabilities(predictions: DataFrame) -> DataFrame:
    """Return the flight count ``n``, delay rate ``a`` and ``calibrated`` value for each distinct probability.

    ``calibrated`` is the non-decreasing least-squares fit. MLlib fits each probability range in a
    separate task and merges only the step endpoints. Step values are distinct ratios of integer
    flight counts, so N flights produce at most O(N^(2/3)) steps.
    """
    flight_count = F.col("late") + F.col("punctual")
    points = checkpoint(
        outcome_counts(predictions).select(
            "delay_probability",
            flight_count.alias("n"),
            (F.col("late") / flight_count).alias("a"),
        )
    )
    if points.isEmpty():
        return points.withColumn("calibrated", F.col("a"))
    regression = IsotonicRegression(
        featuresCol="delay_probability",
        labelCol="a",
        weightCol="n",
        predictionCol="calibrated",
    )
    return regression.fit(points).transform(points)
