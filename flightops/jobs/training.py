"""Train, evaluate and save the delay model."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightops.ml.backtest import backtest_report, quarterly_backtest
from flightops.ml.models import delay_predictions, split_by_date, train_classifier
from flightops.ml.store import load_model, save_model
from flightops.ml.tuning import search_delay_model
from flightops.sources import tables
from flightops.sources.warehouse import WarehouseSource, open_warehouse, read_table

log = logging.getLogger(__name__)


def train_delay_model(spark: SparkSession, source: WarehouseSource, models: str) -> str:
    """Train on the full fact table and save the model to the ``models`` directory for live scoring."""
    return save_model(
        spark, train_classifier(read_table(spark, source, tables.FLIGHTS)), models
    )


def predict_delays(
    spark: SparkSession,
    source: WarehouseSource,
    target: WarehouseSource,
    models: str,
    split_date: date,
) -> int:
    """Train and save a model on flights before ``split_date``, then score the rest and overwrite the predictions."""
    train_df, test_df = split_by_date(
        read_table(spark, source, tables.FLIGHTS), split_date
    )
    model = train_classifier(train_df)
    log.info("stored the delay model as %s", save_model(spark, model, models))
    return (
        open_warehouse(spark, target)
        .table(tables.PREDICTIONS)
        .replace(delay_predictions(model, test_df))
    )


def rescore_flights(
    spark: SparkSession,
    source: WarehouseSource,
    target: WarehouseSource,
    models: str,
    since: date,
) -> int:
    """Score flights on or after ``since`` with the latest saved model and overwrite the predictions."""
    _, scoring_df = split_by_date(read_table(spark, source, tables.FLIGHTS), since)
    predictions = delay_predictions(load_model(spark, models), scoring_df)
    return open_warehouse(spark, target).table(tables.PREDICTIONS).replace(predictions)


def backtest_delay_model(
    spark: SparkSession, source: WarehouseSource, target: WarehouseSource, year: int
) -> DataFrame:
    """Run a quarterly backtest for ``year``, save the scores and return the report."""
    backtest = quarterly_backtest(read_table(spark, source, tables.FLIGHTS), year)
    scores_table = open_warehouse(spark, target).table(tables.BACKTEST_SCORES)
    scores_table.replace(backtest.scores)
    return backtest_report(scores_table.read(), backtest.training)


def tune_delay_model(
    spark: SparkSession, source: WarehouseSource, models: str
) -> DataFrame:
    """Save the best candidate model to the ``models`` directory and return the leaderboard."""
    search_result = search_delay_model(read_table(spark, source, tables.FLIGHTS))
    log.info(
        "stored the tuned model as %s", save_model(spark, search_result.model, models)
    )
    return search_result.leaderboard
