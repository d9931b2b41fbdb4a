import random
from datetime import date

import pytest

from flightops.jobs import training
from flightops.ml.clustering import cluster_routes_by_cause
from flightops.sources import tables
from tests import build
from tests.compare import assert_same_rows, collect_rows
from tests.ml.scores import auc, mean_squared_error

SPLIT_DATE = date(2024, 4, 1)
NULL_FEATURES = dict.fromkeys(
    ["reporting_airline", "origin", "dest", "deptimeblk", "distance"]
)
UNSEEN_FEATURES = dict(
    reporting_airline="??", origin="NEW", dest="", deptimeblk="xx", distance=1e12
)


@pytest.fixture(scope="module")
def history():
    """Return six months of flights whose delay rate depends only on the origin airport."""
    rng = random.Random(5)
    return [
        dict(
            flightdate=build.make_date(rng.randrange(182)),
            reporting_airline=rng.choice(["AA", "BB", None]),
            origin=origin,
            deptimeblk=rng.choice(["0800-0859", "1800-1859"]),
            arrdel15=int(rng.random() < delay_rate),
        )
        for origin, delay_rate in [("AAA", 0.1), ("BAD", 0.7)] * 600
    ]


def test_saved_model_reproduces_predictions_table(spark, history, warehouse, tmp_path):
    warehouse.table(tables.FLIGHTS).replace(
        build.flights(*history, dict(flightdate=SPLIT_DATE, arrdel15=None))
    )
    job_args = (spark, warehouse, warehouse, str(tmp_path / "models"))
    assert training.predict_delays(*job_args, SPLIT_DATE) == sum(
        flight["flightdate"] >= SPLIT_DATE for flight in history
    )
    original_predictions = collect_rows(warehouse.read(tables.PREDICTIONS))
    training.rescore_flights(*job_args, SPLIT_DATE)
    assert_same_rows(warehouse.read(tables.PREDICTIONS), original_predictions)


def test_backtest_report_matches_stored_scores_for_quarters_with_training_data(
    spark, history, warehouse
):
    warehouse.table(tables.FLIGHTS).replace(build.flights(*history))
    report = training.backtest_delay_model(spark, warehouse, warehouse, 2024)
    train_labels = [
        flight["arrdel15"] for flight in history if flight["flightdate"] < SPLIT_DATE
    ]
    scores, labels = zip(
        *collect_rows(
            warehouse.read(tables.BACKTEST_SCORES).select(
                "delay_probability", "actual_delayed"
            )
        )
    )
    metrics = (
        sum(labels) / len(labels),
        mean_squared_error(sum(train_labels) / len(train_labels), labels),
        mean_squared_error(scores, labels),
        auc(scores, labels),
    )
    assert_same_rows(
        report,
        [(SPLIT_DATE, len(train_labels), len(history) - len(train_labels), *metrics)],
    )


def test_routes_with_same_delay_cause_distribution_share_cluster():
    flights_df = build.flights(
        dict(dest="ONE", weatherdelay=30, nasdelay=10),
        dict(dest="ONE", weatherdelay=-30),
        dict(dest="TWO", weatherdelay=3, nasdelay=1),
        dict(dest="ZED", carrierdelay=5),
        dict(dest="OFF", carrierdelay=0),
        dict(dest=None, carrierdelay=5),
    )
    route_one, route_two, route_zed = collect_rows(
        cluster_routes_by_cause(flights_df).orderBy("dest").drop("origin", "dest")
    )
    assert (
        route_one == route_two
        and route_one[:5] == (0.0, 0.75, 0.25, 0.0, 0.0)
        and route_one[5] != route_zed[5]
    )
