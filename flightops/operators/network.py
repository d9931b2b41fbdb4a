"""Graph algorithms on the route network: airport centrality and lowest-risk connections.

Both algorithms aggregate flights into routes once and then iterate, with one join and one
aggregation per iteration. Results are checkpointed to the cluster's shared directory every few iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null
from flightops.session import checkpoint, materialize

MIN_LEG_FLIGHTS = 30

_PAGERANK_CHECKPOINT_INTERVAL = 8
_BELLMAN_FORD_CHECKPOINT_INTERVAL = 3


def _build_self_loops(routes: DataFrame) -> DataFrame:
    """Return a self-loop edge for every airport that appears in ``routes``."""
    airports = routes.select(
        F.explode(F.array("origin", "dest")).alias("origin")
    ).distinct()
    return airports.withColumn("dest", F.col("origin"))


def _run_pagerank_step(
    ranks: DataFrame, edges: DataFrame, momentum: float
) -> DataFrame:
    """Run one PageRank iteration. Self-loops carry each airport's previous ranks through the join."""
    is_self_loop = F.col("share").isNull()
    current_rank, previous_rank = (
        F.max(F.when(is_self_loop, F.col(name))) for name in ("visits", "earlier")
    )
    propagated_rank = 1 + F.coalesce(
        F.sum(F.col("visits") * F.col("share")), F.lit(0.0)
    )
    return (
        ranks.join(edges, "origin")
        .groupBy(F.col("dest").alias("origin"))
        .agg(
            (propagated_rank + momentum * (propagated_rank - previous_rank)).alias(
                "visits"
            ),
            current_rank.alias("earlier"),
            propagated_rank.alias("implied"),
        )
    )


def compute_airport_centrality(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank over non-cancelled flights, with every score within ``tolerance`` of its exact value.

    The random walk follows a random departure with probability ``damping`` and otherwise teleports
    to any airport. Scores are proportional to the unnormalized ranks v = 1 + damping * P'v. If one
    iteration changes no rank by more than r, every rank has a relative error of at most r, which
    is the convergence criterion.

    Most flights have a return flight, so the graph is nearly symmetric and momentum cuts the
    iteration count to a third. Momentum is disabled as soon as convergence is slower than the rate
    guaranteed by plain power iteration.
    """
    if not (0 < damping < 1 and tolerance > 1e-9):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 1e-9")
    non_cancelled_df = flights.filter(
        (F.col("cancelled") == 0) & all_not_null("origin", "dest")
    )
    routes = checkpoint(non_cancelled_df.groupBy("origin", "dest").count())
    departures = routes.groupBy("origin").agg(F.sum("count").alias("departures"))
    edge_weight = (damping * F.col("count") / F.col("departures")).alias("share")
    weighted_edges = routes.join(departures, "origin").select(
        "origin", "dest", edge_weight
    )
    edges = materialize(
        weighted_edges.unionByName(_build_self_loops(routes), allowMissingColumns=True),
        "route-links",
    )

    initial_rank = F.lit(1 / (1 - damping))
    ranks = edges.filter(F.col("share").isNull()).select(
        "origin", initial_rank.alias("visits"), initial_rank.alias("earlier")
    )
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    residual, total_rank = math.inf, None
    while residual > tolerance / 2.5:
        for _ in range(_PAGERANK_CHECKPOINT_INTERVAL):
            ranks = _run_pagerank_step(ranks, edges, momentum)
        ranks = checkpoint(ranks)
        new_residual, total_rank = ranks.agg(
            F.max(F.abs(F.col("implied") - F.col("earlier"))), F.sum("implied")
        ).first()
        if (new_residual or 0) > residual * damping**_PAGERANK_CHECKPOINT_INTERVAL:
            momentum = 0.0
        residual = new_residual or 0
    return ranks.join(departures, "origin", "left").select(
        F.col("origin").alias("airport"),
        F.coalesce("departures", F.lit(0)).alias("departures"),
        (F.col("implied") / F.lit(total_rank)).alias("score"),
    )


def compute_leg_reliability(
    predictions: DataFrame, min_flights: int = MIN_LEG_FLIGHTS
) -> DataFrame:
    """Compute the on-time probability of each route with at least ``min_flights`` scored flights."""
    return (
        predictions.filter(
            all_not_null("origin", "dest") & F.col("delay_probability").between(0, 1)
        )
        .groupBy("origin", "dest")
        .agg(
            F.count("*").alias("flights"),
            (1 - F.avg("delay_probability")).alias("chance"),
        )
        .filter(F.col("flights") >= min_flights)
        .drop("flights")
    )


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path by up to one leg, keeping the fewest legs and highest probability per airport pair."""
    path_prefixes = paths.toDF("start", "origin", "legs_so_far", "chance_so_far")
    return (
        path_prefixes.join(edges, "origin")
        .groupBy(F.col("start").alias("origin"), "dest")
        .agg(
            F.min(F.col("legs_so_far") + F.col("legs")).alias("legs"),
            F.max(F.col("chance_so_far") * F.col("chance")).alias("chance"),
        )
    )


def find_shortest_paths(legs: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the minimum ``legs`` and maximum ``chance`` from each of ``origins`` to every reachable airport.

    Runs Bellman-Ford from all origins at once, with no limit on path length. Only paths that just
    improved are extended, and adding a leg never increases the probability, so the loop terminates.
    """
    self_loops = _build_self_loops(legs).withColumns(
        {"legs": F.lit(0), "chance": F.lit(1.0)}
    )
    edges = materialize(
        self_loops.unionByName(legs.withColumn("legs", F.lit(1))), "route-moves"
    )
    best_paths = frontier = edges.filter(F.col("legs") == 0).join(
        origins, "origin", "left_semi"
    )
    while True:
        for _ in range(_BELLMAN_FORD_CHECKPOINT_INTERVAL):
            frontier = _relax_edges(frontier, edges)
        previous_paths = best_paths.withColumns(
            {"legs_before": F.col("legs"), "chance_before": F.col("chance")}
        )
        is_unchanged = F.min("legs").eqNullSafe(F.min("legs_before")) & F.max(
            "chance"
        ).eqNullSafe(F.max("chance_before"))
        merged_paths = checkpoint(
            previous_paths.unionByName(frontier, allowMissingColumns=True)
            .groupBy("origin", "dest")
            .agg(
                F.min("legs").alias("legs"),
                F.max("chance").alias("chance"),
                (~is_unchanged).alias("improved"),
            )
        )
        best_paths = merged_paths.drop("improved")
        frontier = merged_paths.filter("improved").drop("improved")
        if frontier.isEmpty():
            return best_paths


def find_lowest_risk_connections(
    predictions: DataFrame, requests: DataFrame, min_flights: int = MIN_LEG_FLIGHTS
) -> DataFrame:
    """For each requested airport pair, find the fewest legs and the highest probability that every leg is on time.

    The two values may come from different paths, and both are null if no path exists. A pair with
    the same origin and destination has zero legs and probability 1.
    """
    airport_pairs = checkpoint(requests.select("origin", "dest").distinct())
    legs = checkpoint(compute_leg_reliability(predictions, min_flights))
    is_same_airport = F.col("origin") == F.col("dest")
    return airport_pairs.join(
        find_shortest_paths(legs, airport_pairs.select("origin")),
        ["origin", "dest"],
        "left",
    ).select(
        "origin",
        "dest",
        F.when(is_same_airport, 0).otherwise(F.col("legs")).alias("fewest_legs"),
        F.when(is_same_airport, 1.0)
        .otherwise(F.col("chance"))
        .alias("best_on_time_chance"),
    )
