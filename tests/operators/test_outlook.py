import random
from statistics import fmean

import pytest

from flightops.operators import outlook, overview
from tests import build
from tests.compare import assert_same_rows, collect_rows

MORNING, NOONDAY, EVENING, NIGHT = BLOCKS = (
    "0800-0859",
    "1200-1259",
    "1800-1859",
    "0001-0559",
)


@pytest.fixture(scope="module")
def world():
    """Generate scored flights with nulls and heavily skewed keys, plus itinerary requests to look up."""
    rng = random.Random(1)

    def weighted_choice(values, weights=None):
        return rng.choices(values, weights)[0]

    flights = [
        dict(
            flightdate=weighted_choice(
                [build.make_date(0), build.make_date(6), None], [6, 3, 1]
            ),
            reporting_airline=weighted_choice(["AA", "BB", None], [8, 2, 1]),
            origin=weighted_choice(["AAA", "CCC", "DDD", None], [40, 14, 1, 1]),
            dest=weighted_choice(["BBB", "EEE", "FFF", None], [20, 5, 1, 1]),
            deptimeblk=weighted_choice([*BLOCKS, None], [20, 8, 4, 1, 1]),
            delay_probability=weighted_choice([rng.random(), None], [9, 1]),
            actual_delayed=weighted_choice([0, 1, None]),
        )
        for _ in range(900)
    ]
    requests = [
        dict(
            airline=weighted_choice(["AA", "BB", None]),
            origin=weighted_choice(["AAA", "CCC", "DDD", "aaa"], [4, 4, 1, 1]),
            dest=weighted_choice(["BBB", "EEE", "FFF"]),
            block=weighted_choice(BLOCKS),
            dow=weighted_choice([None, 1, 7, 3], [5, 3, 2, 1]),
        )
        for _ in range(250)
    ]
    return flights, requests


def filter_matching_flights(flights, request, *keys):
    column_by_key = dict(airline="reporting_airline", block="deptimeblk")
    return [
        flight
        for flight in flights
        if all(flight[column_by_key.get(key, key)] == request[key] for key in keys)
        and request["dow"]
        in (None, flight["flightdate"] and flight["flightdate"].isoweekday())
    ]


def compute_group_stats(group):
    non_null_values = (
        [row[name] for row in group if row[name] is not None]
        for name in ("delay_probability", "actual_delayed")
    )
    return len(group), *(
        fmean(values) if values else None for values in non_null_values
    )


def reference_answer(flights, request):
    levels = outlook.LOOKUP_LEVELS if request["airline"] else outlook.LOOKUP_LEVELS[1:]
    for level in levels:
        group = filter_matching_flights(flights, request, *level.keys)
        if len(group) >= 30:
            break
    return (
        (*compute_group_stats(group), level.label, level == levels[0])
        if group
        else (None,) * 5
    )


def reference_curve(flights, request):
    for scope, keys in (
        ("route", ("origin", "dest", "block")),
        ("origin", ("origin", "block")),
    ):
        groups = {
            block: filter_matching_flights(flights, request | dict(block=block), *keys)
            for block in BLOCKS
        }
        points = [
            (scope, block, *compute_group_stats(group)[:2], block == request["block"])
            for block, group in groups.items()
            if len(group) >= 10
        ]
        if len(points) >= 3:
            break
    return points


def test_itinerary_outlook_matches_reference(world):
    flights, requests = world
    expected = [
        (request_id, *reference_answer(flights, request))
        for request_id, request in enumerate(requests)
    ]
    assert {row[4] for row in expected} == {
        None,
        *(level.label for level in outlook.LOOKUP_LEVELS),
    }
    outlook_df = outlook.itinerary_outlook(
        outlook.compute_outlook_stats(build.make_predictions_df(*flights)),
        build.requests(*requests),
    )
    assert_same_rows(
        outlook_df.select("request_id", "n", "p", "a", "label", "exact"), expected
    )


def test_daily_risk_curve_matches_reference(world):
    flights, requests = world
    expected = [
        (request_id, *point)
        for request_id, request in enumerate(requests)
        for point in reference_curve(flights, request)
    ]
    assert {row[1] for row in expected} == {"route", "origin"}
    stats_df = outlook.compute_level_stats(build.make_predictions_df(*flights))
    assert_same_rows(outlook.day_curve(stats_df, build.requests(*requests)), expected)


def test_segment_stats_match_reference(world):
    flights, requests = world
    expected = [
        (
            request_id,
            *compute_group_stats(
                filter_matching_flights(
                    flights,
                    request,
                    *(key for key in request if request[key] and key != "dow"),
                )
            ),
        )
        for request_id, request in enumerate(requests)
    ]
    assert_same_rows(
        outlook.segment_stats(
            build.make_predictions_df(*flights), build.requests(*requests)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "filters",
    [dict(dow=None), dict(airline="BB", dow=7), dict(dest="nowhere", dow=None)],
)
def test_filtered_stats_match_reference(world, filters):
    flights, _ = world
    expected = compute_group_stats(
        filter_matching_flights(flights, filters, *filters.keys() - {"dow"})
    )
    assert_same_rows(
        overview.compute_filtered_stats(build.make_predictions_df(*flights), **filters),
        [expected],
    )


@pytest.mark.parametrize(
    ("on_route", "label"), [(30, "this route"), (29, "this airport at this time")]
)
def test_lookup_uses_first_qualifying_level_rather_than_largest(on_route, label):
    predictions_df = build.make_predictions_df(
        *[dict(deptimeblk=EVENING)] * on_route, *[dict(dest="CCC")] * 100
    )
    assert (
        outlook.itinerary_outlook(
            outlook.compute_outlook_stats(predictions_df), build.requests({})
        )
        .first()
        .label
        == label
    )


def test_formats_outlook_cards():
    predictions_df = build.make_predictions_df(
        *[dict(delay_probability=0.125)] * 1_000,
        dict(origin="CCC", delay_probability=0.375),
    )
    requests_df = build.requests({}, dict(origin="CCC", dow=1), dict(origin="ZZZ"))
    outlook_df = outlook.itinerary_outlook(
        outlook.compute_outlook_stats(predictions_df, requests_df), requests_df
    )
    cards_df = (
        outlook.format_outlook_cards(outlook_df)
        .orderBy("request_id")
        .drop("request_id")
    )
    assert collect_rows(cards_df) == [
        (
            "AAA to BBB, 08:00 to 08:59",
            "Low risk: about 12 in 100 arrive late, 0.0 points below average",
            "1,000 flights for this route at this time",
        ),
        (
            "CCC to BBB, 08:00 to 08:59, Monday",
            "High risk: about 38 in 100 arrive late, 25.0 points above average",
            "1 flight for this airport on the same weekday; too few match every filter",
        ),
        ("ZZZ to BBB, 08:00 to 08:59", None, "No flights from ZZZ"),
    ]


def test_backtest_keeps_unmatched_flights():
    holdout_df = build.make_predictions_df(
        dict(actual_delayed=1), {}, dict(origin=None), dict(actual_delayed=None)
    )
    errors_df = outlook.evaluate_lookup_errors(
        build.make_predictions_df(*[{}] * 30), holdout_df
    )
    assert_same_rows(
        errors_df, [(1, 2, 0.25, 0.5, (0.75**2 + 0.25**2) / 2), (0, 1, None, 0.0, None)]
    )


def test_busiest_airports_are_selected_by_count_and_sorted_by_risk():
    predictions_df = build.make_predictions_df(
        *[dict(origin="BIG", delay_probability=0.5)] * 2,
        dict(origin=None),
        dict(origin="b"),
        dict(origin="Z"),
    )
    assert collect_rows(overview.get_busiest_airports(predictions_df, 2)) == [
        ("Z", 1, 0.25),
        ("BIG", 2, 0.5),
    ]


def test_risk_by_airline_excludes_airlines_below_min_flights():
    predictions_df = build.make_predictions_df({}, {}, dict(reporting_airline="BB"))
    assert collect_rows(
        overview.compute_risk_by_airline(predictions_df, min_flights=2)
    ) == [("AA", 2, 0.25)]


def test_heatmap_pivot_keeps_weekday_without_matching_blocks():
    predictions_df = build.make_predictions_df(
        {}, dict(flightdate=build.make_date(1), deptimeblk="xx"), dict(flightdate=None)
    )
    heatmap_df = overview.pivot_risk_heatmap(predictions_df, [NIGHT, MORNING])
    assert heatmap_df.columns == ["dow", "b0001", "b0800"]
    assert_same_rows(heatmap_df, [(1, None, 0.25), (2, None, None)])
