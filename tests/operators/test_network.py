import random
from itertools import pairwise, product

import numpy as np
import pytest

from flightops.operators.network import (
    compute_airport_centrality,
    find_lowest_risk_connections,
)
from tests import build
from tests.compare import assert_same_rows, collect_rows


def make_random_routes(seed, airports, count):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(airports) + 1)]
    return [tuple(rng.choices(airports, weights, k=2)) for _ in range(count)]


def reference_centrality(routes):
    airports = sorted({airport for route in routes for airport in route})
    transition_matrix = np.array(
        [[routes.count((origin, dest)) for dest in airports] for origin in airports],
        float,
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(airports)) - 0.85 * transition_matrix.T, np.ones(len(airports))
    )
    return dict(zip(airports, scores / scores.sum()))


@pytest.mark.parametrize(
    "routes",
    [
        pytest.param(
            make_random_routes(1, "ABCDEFGH", 60)
            + [("A", "END"), ("X", "Y"), ("Y", "X")],
            id="hub and island",
        ),
        pytest.param([*pairwise("PQRABCA")], id="one-way ring"),
    ],
)
def test_centrality_matches_exact_pagerank(routes):
    excluded_flights = (
        dict(origin=None),
        dict(dest=None),
        dict(origin="OFF", cancelled=1),
    )
    result = collect_rows(
        compute_airport_centrality(
            build.flights(
                *(dict(origin=a, dest=b) for a, b in routes), *excluded_flights
            )
        )
    )
    assert {airport: score for airport, _, score in result} == pytest.approx(
        reference_centrality(routes), rel=1e-3
    )
    assert sum(score for _, _, score in result) == pytest.approx(1, abs=1e-9)
    assert all(
        departures == [a for a, _ in routes].count(airport)
        for airport, departures, _ in result
    )


def test_connections_match_floyd_warshall():
    rng = random.Random(4)
    risks = [0.0, 1.0, *(rng.random() for _ in range(6))]
    risk_by_route = {
        route: rng.choice(risks) for route in make_random_routes(2, "ABCDE", 20)
    }
    risk_by_route |= dict.fromkeys(pairwise("AFGHIJKLM"), 0.01) | {
        ("A", "M"): 0.9,
        ("X", "Y"): 1.0,
    }
    airports = [*sorted({airport for route in risk_by_route for airport in route}), "?"]
    best = {route: (1, 1 - p) for route, p in risk_by_route.items()} | {
        (airport, airport): (0, 1.0) for airport in airports
    }
    for via, origin, dest in product(airports, repeat=3):
        if (origin, via) in best and (via, dest) in best:
            first = best[origin, via]
            second = best[via, dest]
            current = best.get((origin, dest), (99, 0.0))
            best[origin, dest] = min(current[0], first[0] + second[0]), max(
                current[1], first[1] * second[1]
            )

    legs = [
        dict(origin=a, dest=b, delay_probability=p)
        for (a, b), p in risk_by_route.items()
    ] * 2
    undersampled_legs = [
        dict(origin="M", dest="X", delay_probability=p) for p in (0.1, 1.5, None)
    ]
    pairs = list(product(airports, repeat=2))
    requests_df = build.requests(*(dict(origin=a, dest=b) for a, b in pairs * 2))
    connections_df = find_lowest_risk_connections(
        build.make_predictions_df(*legs, *undersampled_legs), requests_df, min_flights=2
    )
    assert best["A", "M"] == (1, pytest.approx(0.99**8))
    assert_same_rows(
        connections_df, [(*pair, *best.get(pair, (None, None))) for pair in pairs]
    )
