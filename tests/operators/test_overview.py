"""Test overview and dashboard aggregations on small datasets against hand-computed values."""

import pytest

from flightops.operators import alerts, dashboards, overview
from tests import build
from tests.build import MONDAY, NOON, at, make_date
from tests.compare import assert_same_rows, collect_rows

EARLY, LATE = "0800-0859", "1800-1859"


@pytest.fixture
def scored():
    return build.make_predictions_df(
        dict(delay_probability=0.125),
        dict(delay_probability=0.375, actual_delayed=1),
        dict(delay_probability=0.25, deptimeblk=LATE, origin="CCC"),
        dict(
            delay_probability=0.75,
            deptimeblk=LATE,
            flightdate=make_date(1),
            reporting_airline="BB",
            actual_delayed=None,
        ),
    )


@pytest.fixture
def live():
    return build.live(
        dict(event_time=at(-60)),
        dict(event_time=at(-10), cancelled=1),
        dict(event_time=at(-5), delay_category="Delayed", arr_delay=16),
        dict(event_time=at(-1), arr_delay=15),
        dict(event_time=at(1)),
    )


def test_summarizes_predictions(scored):
    period = "01 Jan 2024 to 02 Jan 2024"
    assert_same_rows(
        overview.summarize_predictions(scored),
        [(4, 0.375, 1 / 3, 2, 2, MONDAY, make_date(1), period)],
    )


def test_lists_dimension_values_for_search_form(scored):
    assert_same_rows(
        overview.list_dimension_values(scored, build.make_airlines_df(AA="Alpha Air")),
        [
            ("origin", "AAA", 1, "AAA"),
            ("origin", "CCC", 2, "CCC"),
            ("dest", "BBB", 1, "BBB"),
            ("airline", "AA", 1, "Alpha Air (AA)"),
            ("airline", "BB", 2, "BB (BB)"),
            ("block", EARLY, 1, "08:00 to 08:59"),
            ("block", LATE, 2, "18:00 to 18:59"),
        ],
    )


def test_aggregates_risk_by_block_and_weekday(scored):
    assert collect_rows(overview.compute_risk_by_block(scored)) == [
        (EARLY, 2, 0.25),
        (LATE, 2, 0.5),
    ]
    assert collect_rows(overview.compute_risk_by_weekday(scored)) == [
        (1, 3, 0.25),
        (2, 1, 0.75),
    ]
    assert_same_rows(
        overview.compute_risk_heatmap(scored),
        [(1, EARLY, 2, 0.25), (1, LATE, 1, 0.25), (2, LATE, 1, 0.75)],
    )


def test_outlook_overview_combines_all_panels(scored):
    points_df = overview.outlook_overview(
        scored, build.make_airlines_df(AA="Alpha Air"), airports=1, min_flights=3
    )
    assert_same_rows(
        points_df.select("panel", "label", "n", "p"),
        [
            ("block", "08:00", 2, 0.25),
            ("block", "18:00", 2, 0.5),
            ("weekday", "Monday", 3, 0.25),
            ("weekday", "Tuesday", 1, 0.75),
            *(
                ("heatmap", None, *metrics)
                for metrics in [(2, 0.25), (1, 0.25), (1, 0.75)]
            ),
            ("airport", "AAA", 3, 1.25 / 3),
            ("airline", "Alpha Air", 3, 0.25),
        ],
    )


def test_calibration_by_risk_band(scored):
    assert_same_rows(
        overview.compute_risk_band_calibration(scored),
        [
            ("AA", "Low risk", 1, 100 / 3, 0.125, 0.0),
            ("AA", "Moderate risk", 1, 100 / 3, 0.25, 0.0),
            ("AA", "High risk", 1, 100 / 3, 0.375, 1.0),
            ("BB", "High risk", 1, 100.0, 0.75, None),
        ],
    )


def test_headline_metrics_by_scope(live):
    assert_same_rows(
        dashboards.compute_headline_metrics(live, NOON).drop(
            "delay_band", "cancellation_band"
        ),
        [
            ("all", 5, 1, 25.0, 20.0),
            ("last_30_minutes", 4, 1, 33.3, 25.0),
            ("last_5_minutes", 3, 1, 33.3, 0.0),
            ("range", 3, 1, 50.0, 33.33),
        ],
    )
    assert (
        dashboards.compute_headline_metrics(live, NOON, at(-120))
        .filter("scope = 'range'")
        .first()
        .flights
        == 4
    )


def test_status_shares_by_scope(live):
    assert_same_rows(
        dashboards.compute_status_shares(live, NOON),
        [
            ("all", "On time", 3, 60.0, 1),
            ("all", "Cancelled", 1, 20.0, 2),
            ("all", "Delayed", 1, 20.0, 3),
            ("last_30_minutes", "On time", 2, 50.0, 1),
            ("last_30_minutes", "Cancelled", 1, 25.0, 2),
            ("last_30_minutes", "Delayed", 1, 25.0, 3),
        ],
    )


def test_alert_state_escalates_then_returns_to_no_data_when_feed_stops():
    delayed_df = build.live(dict(delay_category="Delayed"))
    states = [
        alerts.alert_state_at(delayed_df, at(minutes, 30)).first().state
        for minutes in (0, 1, 2, 6)
    ]
    assert states == ["NoData", "Pending", "Alerting", "NoData"]
