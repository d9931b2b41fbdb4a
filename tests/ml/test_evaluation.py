import math
import random
from datetime import date
from statistics import fmean

import pytest

from flightops.ml.calibration import recalibrate_probabilities
from flightops.ml.drift import prediction_drift
from flightops.ml.evaluation import evaluate_predictions
from tests import build
from tests.compare import assert_same_rows
from tests.ml.scores import auc, mean_squared_error

INVALID_PREDICTIONS = (
    dict(delay_probability=None),
    dict(actual_delayed=None),
    dict(actual_delayed=2),
)


@pytest.fixture(scope="module")
def scored():
    """Return predictions whose scores include ties, the boundary values 0 and 1, and nearly equal floats."""
    rng = random.Random(6)
    scores = [
        rng.choice([0, 1, 0.35, 0.5 + rng.randrange(9) * 1e-15, rng.random()])
        for _ in range(400)
    ]
    flight_dates = [date(2025, 3, 1), date(2025, 3, 31), date(2025, 4, 1), None]
    return [
        dict(
            flightdate=rng.choice(flight_dates),
            delay_probability=p,
            actual_delayed=int(rng.random() < 0.2 + p / 2),
        )
        for p in scores
    ]


def test_metrics_match_brute_force(scored):
    rows = [
        *scored,
        dict(flightdate=date(2025, 5, 1), delay_probability=0.3, actual_delayed=1),
    ]
    rows_by_period = {"all": rows}
    for row in rows:
        if row["flightdate"]:
            rows_by_period.setdefault(f"{row['flightdate']:%Y-%m}", []).append(row)
    expected = []
    for period, period_rows in rows_by_period.items():
        scores, labels = (
            [row[name] for row in period_rows]
            for name in ("delay_probability", "actual_delayed")
        )
        expected.append(
            (
                period,
                len(scores),
                fmean(scores),
                fmean(labels),
                mean_squared_error(scores, labels),
                auc(scores, labels),
            )
        )
    assert_same_rows(
        evaluate_predictions(build.make_predictions_df(*rows, *INVALID_PREDICTIONS)),
        expected,
    )


def test_recalibration_matches_isotonic_max_min_formula_across_partitions(
    scored, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    distinct_scores = sorted({row["delay_probability"] for row in scored})
    label_groups = [
        [row["actual_delayed"] for row in scored if row["delay_probability"] == score]
        for score in distinct_scores
    ]
    indices = range(len(distinct_scores))
    means = {
        (i, j): fmean(sum(label_groups[i : j + 1], []))
        for i in indices
        for j in indices[i:]
    }
    expected = [
        (
            float(score),
            len(labels),
            fmean(labels),
            max(min(means[i, j] for j in indices[k:]) for i in indices[: k + 1]),
        )
        for k, (score, labels) in enumerate(zip(distinct_scores, label_groups))
    ]
    assert_same_rows(
        recalibrate_probabilities(
            build.make_predictions_df(*scored, *INVALID_PREDICTIONS)
        ),
        expected,
    )


def test_drift_compares_consecutive_calendar_months():
    score_by_month = {1: 0.25, 2: 0.29, 3: 1.0, 5: 0.25}
    rows = [
        dict(flightdate=date(2025, month, 9), delay_probability=p)
        for month, p in score_by_month.items()
    ] * 95
    drift_df = prediction_drift(
        build.make_predictions_df(
            *rows, dict(flightdate=None), dict(delay_probability=7)
        )
    )
    full_shift_psi = 2 * 0.95 * math.log(95.5 / 0.5)
    expected_by_month = {
        1: (None, None),
        2: (0.0, "none"),
        3: (full_shift_psi, "major"),
        5: (None, None),
    }
    assert_same_rows(
        drift_df,
        [
            (date(2025, month, 1), 95, *drift)
            for month, drift in expected_by_month.items()
        ],
    )
