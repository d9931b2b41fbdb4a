from datetime import datetime, timedelta, timezone

import pytest

from flightops.operators import dashboards, live
from tests import build
from tests.build import NOON, at
from tests.compare import assert_same_rows, collect_rows

SAMPLE_LIVE_FLIGHTS = (
    dict(event_time=at(-31), airline="", arr_delay=16, delay_category="Delayed"),
    dict(event_time=at(-30), airline="UNKNOWN", arr_delay=15),
    dict(
        event_time=at(-5),
        airline="BB",
        arr_delay=None,
        cancelled=1,
        delay_category="Delayed",
    ),
    dict(event_time=NOON, arr_delay=70, delay_category="Severe delay"),
    dict(event_time=at(0, 1), arr_delay=-10),
)


@pytest.mark.parametrize(
    (
        "scope",
        "flights",
        "delayed",
        "delay_rate",
        "cancel_rate",
        "buckets",
        "commonest",
    ),
    [
        (dashboards.SCOPE_ALL, 5, 2, 50.0, 20.0, 4, ("On time", 2)),
        (dashboards.SCOPE_LAST_5_MINUTES, 3, 1, 50.0, 33.33, 2, ("Cancelled", 1)),
        (dashboards.SCOPE_LAST_30_MINUTES, 4, 1, 33.3, 25.0, 3, ("On time", 2)),
        (dashboards.SCOPE_RANGE, 3, 1, 50.0, 33.33, 3, ("Cancelled", 1)),
    ],
)
def test_panel_metrics_for_each_time_scope(
    scope, flights, delayed, delay_rate, cancel_rate, buckets, commonest
):
    live_df = build.live(*SAMPLE_LIVE_FLIGHTS)
    scope_filter = dashboards.build_time_scopes(NOON)[scope]
    assert collect_rows(live.count_live_flights(live_df, scope_filter)) == [(flights,)]
    assert collect_rows(live.count_delayed_flights(live_df, scope_filter)) == [
        (delayed,)
    ]
    assert collect_rows(live.compute_delay_rate(live_df, scope_filter)) == [
        (delay_rate,)
    ]
    assert collect_rows(live.compute_cancel_rate(live_df, scope_filter)) == [
        (cancel_rate,)
    ]
    assert (
        collect_rows(live.count_flights_by_status(live_df, scope_filter))[0]
        == commonest
    )
    volume = collect_rows(live.compute_volume_series(live_df, scope_filter))
    assert volume == sorted(volume) and len(volume) == buckets


def test_airline_panels_skip_empty_codes_and_keep_unknown():
    live_df = build.live(*SAMPLE_LIVE_FLIGHTS)
    assert collect_rows(live.rank_airlines_by_avg_delay(live_df)) == [
        ("AA", 30.0),
        ("UNKNOWN", 15.0),
    ]
    assert collect_rows(live.rank_airlines_by_cancel_rate(live_df)) == [
        ("BB", 100.0),
        ("AA", 0.0),
        ("UNKNOWN", 0.0),
    ]


def test_airline_delay_rate_is_ratio_of_sums_over_recent_batches():
    stats_df = build.make_counters_df(
        dict(flights=1, delayed_flights=1, batch_time=at(-30)),
        dict(flights=15, batch_time=at(5)),
        dict(flights=9, delayed_flights=9, batch_time=at(-30, -1)),
        dict(airline="BB"),
    )
    assert collect_rows(live.rank_airlines_by_delay_rate(stats_df, NOON)) == [
        ("AA", 6.2),
        ("BB", None),
    ]


def test_latest_events_are_independent_of_input_order():
    tied_rows = [
        dict(origin=None),
        dict(origin="b"),
        dict(origin="Z"),
        dict(origin="A", event_time=at(-1)),
    ]
    for rows in (tied_rows, tied_rows[::-1]):
        latest_df = live.live_latest_events(build.live(*rows), count=3)
        assert collect_rows(latest_df.select("origin")) == [("Z",), ("b",), (None,)]


def test_dashboard_returns_scalar_panels_without_recent_events():
    points_df = dashboards.build_recent_dashboard(
        build.live(*SAMPLE_LIVE_FLIGHTS), build.make_counters_df({}), at(600)
    )
    assert_same_rows(
        points_df, [("flights", None, None, 0.0), ("delay_rate", None, None, None)]
    )


def test_dashboards_default_to_current_time():
    just_now = datetime.now(timezone.utc) - timedelta(seconds=1)
    points_df = dashboards.build_recent_dashboard(
        build.live({}, dict(event_time=just_now)), build.make_counters_df()
    )
    assert collect_rows(points_df.filter("panel = 'flights'").select("value")) == [
        (1.0,)
    ]


def test_totals_dashboard_applies_time_range_only_to_range_scoped_panels():
    points_df, latest_df = dashboards.build_totals_dashboard(
        build.live(*SAMPLE_LIVE_FLIGHTS), at(-31), at(-30)
    )
    scalar_panels_df = points_df.filter("label IS NULL AND time IS NULL").select(
        "panel", "value"
    )
    assert dict(collect_rows(scalar_panels_df)) == dict(
        flights=5, delay_rate=50, delayed_flights=1, cancellation_rate=0
    )
    assert collect_rows(latest_df.select("event_time")) == [(at(-30),), (at(-31),)]
