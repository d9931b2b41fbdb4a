import random
from datetime import timedelta
from itertools import groupby

import pytest

from flightops.functions.clock import HOUR, MINUTE
from flightops.operators.alerts import (
    AlertRule,
    alert_episodes,
    alert_states,
    alert_threshold_sweep,
    delay_alert,
    slot_counts,
)
from flightops.operators.runs import build_feed_sessions, feed_spans
from tests import build
from tests.build import NOON, at
from tests.compare import assert_same_rows, collect_rows

ONE_MINUTE_RULE = AlertRule(span=MINUTE)


def make_traffic(rates, interval=MINUTE, flights=100):
    """Build one time slot of live flights per delay rate, starting at noon. A rate of None leaves the slot empty."""
    return build.live(
        *(
            dict(
                event_time=NOON + slot * interval,
                delay_category="Delayed" if is_delayed else "On time",
            )
            for slot, rate in enumerate(rates)
            if rate is not None
            for is_delayed in (
                flight < round(rate * flights / 100) for flight in range(flights)
            )
        )
    )


@pytest.mark.parametrize(
    ("rate", "verdict"),
    [(35.04, (35.0, False)), (35.08, (35.1, True)), (None, (None, False))],
)
def test_alert_fires_only_when_rounded_rate_exceeds_threshold(rate, verdict):
    assert collect_rows(delay_alert(make_traffic([rate], flights=2_500), NOON)) == [
        (NOON, *verdict)
    ]


def test_breach_is_pending_before_alerting_and_resets_on_no_data():
    states_df = alert_states(
        make_traffic([30, 36, 40, 35, 50, None, 50]), ONE_MINUTE_RULE
    ).orderBy("time")
    expected_states = [
        "Normal",
        "Pending",
        "Alerting",
        "Normal",
        "Pending",
        "NoData",
        "Pending",
    ]
    assert collect_rows(states_df.select("time", "state")) == [
        (at(tick), state) for tick, state in enumerate(expected_states, 1)
    ]


def test_evaluation_window_is_five_minutes_with_exclusive_end():
    live_df = build.live({}, dict(event_time=at(6), cancelled=1))
    metrics_df = alert_states(live_df).orderBy("time").select("flights", "delay_rate")
    assert collect_rows(metrics_df) == [(1, 0.0)] * 5 + [(0, None)] * 2


def test_long_data_gap_emits_each_tick_once():
    ticks_df = alert_states(build.live({}, dict(event_time=at(25_000)))).select("time")
    assert ticks_df.count() == ticks_df.distinct().count() == 25_001


@pytest.mark.parametrize("held", [0, 2])
def test_episodes_and_threshold_sweep_match_reference(held):
    rng = random.Random(held)
    rates = rng.choices([None, 20, 40, 60], [1, 1, 3, 3], k=70) + [80] * 60
    rule = AlertRule(span=HOUR, every=HOUR, hold=held * HOUR)
    breach_runs = [
        list(run)
        for is_breach, run in groupby(
            enumerate(rates, 1), lambda tick: (tick[1] or 0) > 35
        )
        if is_breach
    ]
    fired_runs = [run for run in breach_runs if len(run) > held]
    live_df = make_traffic(rates, HOUR, flights=5)

    expected_episodes = [
        (
            NOON + run[held][0] * HOUR,
            NOON + (run[-1][0] + 1) * HOUR,
            float(max(rate for _, rate in run)),
        )
        for run in fired_runs
    ]
    assert_same_rows(
        alert_episodes(slot_counts(live_df, rule), rule), expected_episodes
    )
    expected_sweep = (
        35.0,
        sum(map(len, breach_runs)),
        sum(len(run) - held for run in fired_runs),
        len(fired_runs),
    )
    assert collect_rows(alert_threshold_sweep(live_df, [35, 80], rule)) == [
        expected_sweep,
        (80.0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "fault",
    [dict(every=timedelta(0)), dict(hold=-MINUTE), dict(span=timedelta(seconds=90))],
)
def test_alert_rule_rejects_invalid_durations(fault):
    with pytest.raises(ValueError):
        AlertRule(**fault)


def test_session_splits_only_when_gap_exceeds_five_minutes():
    event_times = [at(0, 30), at(0, 30), at(5, 30), at(10, 31)]
    live_df = build.live(
        *(dict(event_time=time) for time in event_times),
        dict(origin=None),
        dict(origin="aaa"),
    )
    expected = [
        ("AAA", at(0, 30), at(5, 30), 3),
        ("AAA", at(10, 31), at(10, 31), 1),
        ("aaa", NOON, NOON, 1),
    ]
    assert_same_rows(build_feed_sessions(feed_spans(live_df)), expected)
