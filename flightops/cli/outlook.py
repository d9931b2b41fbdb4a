"""CLI commands for training the delay model and looking up itinerary risk from its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightops import schemas
from flightops.cli.options import Command, CommandContext
from flightops.jobs import outlook, training
from flightops.operators.outlook import (
    day_curve,
    itinerary_outlook,
    format_outlook_cards,
    compute_outlook_stats,
)
from flightops.session import checkpoint
from flightops.sources import tables
from flightops.sources.predictions import read_predictions


def train(run: CommandContext) -> str:
    """Train the delay model on the full fact table and save it for live scoring."""
    return training.train_delay_model(run.spark, run.warehouse, run.options.models)


def tune(run: CommandContext) -> DataFrame:
    """Compare features, model families and hyperparameters on a time-based holdout, and save the best model."""
    return training.tune_delay_model(run.spark, run.warehouse, run.options.models)


def backtest(run: CommandContext) -> DataFrame:
    """Retrain before each quarter of a year and evaluate on that quarter."""
    report = training.backtest_delay_model(
        run.spark, run.warehouse, run.target, run.options.year
    )
    return report.orderBy("quarter_start")


def predict(run: CommandContext) -> str:
    """Train on flights before the split date, save the model, and overwrite the predictions by scoring the rest."""
    row_count = training.predict_delays(
        run.spark, run.warehouse, run.target, run.options.models, run.options.split
    )
    return f"scored {row_count} flights"


def rescore(run: CommandContext) -> str:
    """Overwrite the predictions using the latest saved model."""
    row_count = training.rescore_flights(
        run.spark, run.warehouse, run.target, run.options.models, run.options.split
    )
    return f"scored {row_count} flights"


def _load_predictions(run: CommandContext) -> DataFrame:
    return read_predictions(
        run.warehouse, run.options.csv_copy, run.options.predictions_table
    ).rows


def outlook_levels(run: CommandContext) -> str:
    """Store the statistics for every comparison group and the overall mean."""
    return f"stored {outlook.refresh_outlook_levels(_load_predictions(run), run.target)} groups"


def answer(run: CommandContext) -> str:
    """Overwrite the answers table with the delay risk of every requested itinerary."""
    options = run.options
    requests_df = run.spark.read.schema(schemas.REQUEST_SCHEMA).parquet(
        options.requests
    )
    answers_df = outlook.answer_requests(
        requests_df,
        run.warehouse,
        options.csv_copy,
        options.predictions_table,
        stored_levels=options.stored_levels,
    )
    return f"answered {run.target.table(tables.OUTLOOK_ANSWERS).replace(answers_df)} requests"


def ask(run: CommandContext) -> DataFrame:
    """Show one itinerary's delay risk, its observed delay rate, the overall mean risk and the daily risk curve."""
    options = run.options
    request_df = outlook.create_request_df(
        run.spark,
        options.origin,
        options.dest,
        options.block,
        options.airline,
        options.weekday,
    )
    if options.stored_levels:
        stats = outlook.load_outlook_stats(run.warehouse)
    else:
        stats = compute_outlook_stats(_load_predictions(run), request_df)
    outlook_df = checkpoint(itinerary_outlook(stats, request_df))
    rates_df = outlook_df.select("request_id", "a", "average_p").withColumnRenamed(
        "a", "observed_late_share"
    )
    format_outlook_cards(outlook_df).join(rates_df, "request_id").drop(
        "request_id"
    ).show(truncate=False, vertical=True)
    return day_curve(stats.groups, request_df).drop("request_id").orderBy("block")


_PREDICTION_SOURCE_OPTIONS = ("--predictions-table", "--csv-copy")

COMMANDS = (
    Command("train", train, ("--warehouse", "--models")),
    Command("tune", tune, ("--warehouse", "--models")),
    Command("backtest", backtest, ("--warehouse", "--year"), ("--target",)),
    Command("predict", predict, ("--warehouse", "--models", "--split"), ("--target",)),
    Command("rescore", rescore, ("--warehouse", "--models", "--split"), ("--target",)),
    Command(
        "outlook-levels",
        outlook_levels,
        ("--warehouse",),
        ("--target", *_PREDICTION_SOURCE_OPTIONS),
    ),
    Command(
        "answer",
        answer,
        ("--requests", "--warehouse"),
        ("--target", "--stored-levels", *_PREDICTION_SOURCE_OPTIONS),
    ),
    Command(
        "ask",
        ask,
        ("--origin", "--dest", "--block", "--warehouse"),
        ("--airline", "--weekday", "--stored-levels", *_PREDICTION_SOURCE_OPTIONS),
    ),
)
