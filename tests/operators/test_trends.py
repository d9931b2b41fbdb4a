import random
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from flightops.operators import trends
from flightops.operators.adjustment import (
    adjusted_airline_delay,
    delay_change_attribution,
)
from flightops.operators.disruptions import (
    detect_airport_disruptions,
    compute_missed_connection_risk,
)
from flightops.operators.propagation import (
    find_delay_propagation_chains,
    compute_turnaround_recovery,
)
from tests import build
from tests.build import MONDAY, make_date
from tests.compare import assert_same_rows, collect_rows

DELAYED_FIELDS = dict(depdel15=1)


def make_flights_with_delays(delayed, flights, **fields):
    return [fields | DELAYED_FIELDS] * delayed + [fields] * (flights - delayed)


def test_worst_routes_require_min_operated_and_break_ties_by_name():
    flights_df = build.flights(
        *make_flights_with_delays(1, 1, dest="THN"),
        *make_flights_with_delays(1, 2, dest="b"),
        *make_flights_with_delays(1, 2, dest="Z"),
    )
    worst_routes_df = trends.rank_worst_routes_by_airline(
        flights_df, top=1, min_operated=2
    )
    assert collect_rows(worst_routes_df) == [("AA", 1, "AAA", "Z", 2, 1, 50.0)]


def test_year_over_year_compares_same_month_of_prior_year():
    flights_df = build.flights(
        dict(flightdate=date(2023, 1, 31)),
        DELAYED_FIELDS,
        dict(flightdate=date(2024, 2, 1)),
    )
    changes_df = (
        trends.compute_year_over_year_kpis(flights_df)
        .orderBy("month_start")
        .select("prior_flights", "change_points")
    )
    assert collect_rows(changes_df) == [(None, None), (1, 100.0), (None, None)]


def test_rolling_window_spans_seven_calendar_days_despite_gaps():
    flights_df = build.flights(
        DELAYED_FIELDS,
        dict(flightdate=make_date(6)),
        dict(flightdate=make_date(7), cancelled=1),
    )
    rolling_df = (
        trends.compute_rolling_airport_kpis(flights_df)
        .orderBy("flightdate")
        .drop("origin", "flightdate")
    )
    assert collect_rows(rolling_df) == [
        (1, 1, 100.0, 0.0),
        (1, 2, 50.0, 0.0),
        (1, 2, 0.0, 50.0),
    ]


def test_cancellation_reasons_include_only_cancelled_flights():
    flights_df = build.flights(
        dict(cancelled=1),
        dict(cancelled=1, cancellationcode="B"),
        dict(cancellationcode="C"),
        {},
    )
    expected = [("AA", MONDAY, code, 1, 50.0, 25.0) for code in ("", "B")]
    assert_same_rows(trends.summarize_cancellation_reasons(flights_df), expected)


def test_delay_definitions_produce_different_rates():
    borderline = dict(depdelay=15, depdel15=1, arrdelay=15, arrdel15=1)
    no_arrival = dict(arrdelay=None, arrdel15=None)
    flights_df = build.flights(
        borderline,
        {},
        no_arrival | dict(diverted=1),
        no_arrival | DELAYED_FIELDS | dict(cancelled=1),
    )
    assert_same_rows(
        trends.compare_delay_definitions(flights_df),
        [("AA", 4, 100.0, 100 / 3, 0.0, 50.0)],
    )


def test_keeps_live_routes_without_history():
    comparison_df = trends.compare_live_to_history(
        build.live(dict(dep_delay=15), dict(dest="NEW")), build.flights({})
    )
    assert_same_rows(
        comparison_df,
        [
            ("AAA", "BBB", 1, 100.0, 1, 0.0, 100.0),
            ("AAA", "NEW", 1, 0.0, 0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("passes", "broadcast_bytes"), [(1, 1_000), (11, 1_000), (3, 0)]
)
def test_adjusted_delays_match_row_level_backfitting(passes, broadcast_bytes):
    rng = random.Random(2)
    rows = [
        (rng.choice("AABC"), (rng.choice("XYZ"), rng.randrange(9)), rng.gauss(5, 30))
        for _ in range(80)
    ]
    grand_mean = fmean(delay for _, _, delay in rows)
    airline_effects = defaultdict(float)
    for _ in range(passes):
        airport_day_effects = {
            airport_day: fmean(
                d - grand_mean - airline_effects[a]
                for a, key, d in rows
                if key == airport_day
            )
            for _, airport_day, _ in rows
        }
        airline_effects = {
            airline: fmean(
                d - grand_mean - airport_day_effects[key]
                for a, key, d in rows
                if a == airline
            )
            for airline, _, _ in rows
        }

    valid_flights = [
        dict(
            reporting_airline=a, origin=key[0], flightdate=make_date(key[1]), arrdelay=d
        )
        for a, key, d in rows
    ]
    flights_df = build.flights(*valid_flights, dict(arrdelay=None), dict(origin=None))
    adjusted_df = adjusted_airline_delay(flights_df, passes, broadcast_bytes)
    assert_same_rows(
        adjusted_df.select("airline", "adjusted_delay"),
        [(a, grand_mean + e) for a, e in airline_effects.items()],
    )


def test_attribution_separates_airport_mix_from_performance():
    last_year = dict(flightdate=date(2023, 6, 1))
    flights_df = build.flights(
        *make_flights_with_delays(0, 2, **last_year),
        *make_flights_with_delays(0, 2),
        *make_flights_with_delays(1, 2, origin="BAD"),
        *make_flights_with_delays(0, 2, reporting_airline="BB", **last_year),
        *make_flights_with_delays(1, 2, reporting_airline="BB"),
        dict(reporting_airline="NEW"),
    )
    expected = [("AA", 2024, 25.0, 0.0, 25.0, 0.0), ("BB", 2024, 50.0, 0.0, 0.0, 50.0)]
    assert_same_rows(delay_change_attribution(flights_df), expected)


def test_disruptions_merge_consecutive_days_and_ignore_single_delayed_flight():
    delayed_per_day = [2] * 20 + [18, 19, 2, 20]
    hub_flights = [
        row
        for day, delayed in enumerate(delayed_per_day)
        for row in make_flights_with_delays(delayed, 20, flightdate=make_date(day))
    ]
    small_airport_flights = [
        *make_flights_with_delays(10, 40, origin="SML"),
        *make_flights_with_delays(1, 1, origin="SML", flightdate=make_date(1)),
    ]
    disruptions_df = detect_airport_disruptions(
        build.flights(*hub_flights, *small_airport_flights)
    ).select("origin", "first_day", "last_day", "hit")
    assert_same_rows(
        disruptions_df,
        [
            ("AAA", make_date(20), make_date(21), 37),
            ("AAA", make_date(23), make_date(23), 20),
        ],
    )


def test_missed_connection_risk_matches_brute_force():
    rng = random.Random(3)
    arr_delays, dep_delays = (
        [rng.randint(-20, 80) for _ in range(count)] for count in (30, 20)
    )
    flights_df = build.flights(
        *(dict(dest="HUB", arrdelay=delay) for delay in [*arr_delays, None]),
        *(dict(origin="HUB", depdelay=delay) for delay in [*dep_delays, None]),
        dict(origin="HUB", flightdate=make_date(1)),
        dict(dest="HUB", reporting_airline="BB"),
        *(
            dict(origin="HUB", cancelled=1, depdelay=delay)
            for delay in (None, None, 500)
        ),
        dict(dest="HUB", cancelled=1),
        dict(dest="HUB", diverted=1),
    )
    dep_delays += [None] * 3
    expected = [
        (
            "HUB",
            30,
            slack,
            100
            * fmean(
                dep_delay is None or arr_delay - dep_delay > slack
                for arr_delay in arr_delays
                for dep_delay in dep_delays
            ),
        )
        for slack in (0, 30)
    ]
    assert_same_rows(compute_missed_connection_risk(flights_df, (0, 30)), expected)


def test_all_connections_are_missed_when_all_outbound_flights_are_cancelled():
    flights_df = build.flights(
        dict(dest="HUB"),
        *(dict(origin="HUB", cancelled=1, depdelay=delay) for delay in (None, 200)),
    )
    assert_same_rows(
        compute_missed_connection_risk(flights_df, (0, 90)),
        [("HUB", 1, 0, 100.0), ("HUB", 1, 90, 100.0)],
    )


def make_leg(dep_time, arrdelay, late_aircraft_delay=None, **fields):
    return dict(
        crsdeptime=dep_time,
        arrdelay=arrdelay,
        lateaircraftdelay=late_aircraft_delay,
        **fields,
    )


def test_propagation_chain_ends_at_on_time_arrival():
    raw_df = build.raw(
        make_leg("0600", "40", "99"),
        make_leg("0900", "30", "25"),
        make_leg("0900", "NaN", "30"),
        make_leg("1200", "0", "10"),
        make_leg("1500", "20", "20"),
        make_leg("1800", None, "5"),
        make_leg("2100", "9", "9"),
        make_leg("730", "-9"),
        make_leg("0700", "-9", tail_number=""),
    )
    expected = [
        ("N1", MONDAY, "0600", 40.0, 3, 40.0),
        ("N1", MONDAY, "1500", 20.0, 2, 5.0),
    ]
    assert_same_rows(find_delay_propagation_chains(raw_df), expected)


def test_turnaround_requires_origin_to_match_delayed_inbound_destination():
    raw_df = build.raw(
        make_leg("0600", "40"),
        make_leg("0900", "15", origin="BBB", dest="AAA", depdelay="10"),
        make_leg("1200", "30", depdelay="20"),
        make_leg("1500", "0", origin="FAR"),
    )
    assert_same_rows(
        compute_turnaround_recovery(raw_df),
        [("BBB", 1, 40.0, 10.0, 100.0), ("AAA", 1, 15.0, 20.0, 0.0)],
    )
