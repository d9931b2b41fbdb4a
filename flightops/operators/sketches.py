"""Approximate percentiles, distinct counts and heavy hitters using bounded-size sketches.

Each task builds partial sketches and only those are shuffled, so memory usage does not grow with
group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null
from flightops.functions.clock import HOUR, bucket_start
from flightops.functions.flights import is_delayed

# The rank error of a percentile is at most group size / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Number of shards for merging route sketches; each shard emits a top-k list of bounded size.
_ROUTE_SHARDS = 16


def _approx_percentiles_by_key(
    df: DataFrame,
    key: Column,
    value: Column,
    percentiles: Sequence[int],
    max_alias: str,
) -> DataFrame:
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return df.groupBy(key).agg(
        F.count("*").alias("n"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(value).alias(max_alias),
    )


def estimate_delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles per origin airport."""
    return _approx_percentiles_by_key(
        flights.filter(all_not_null("arrdelay")),
        F.col("origin"),
        F.col("arrdelay"),
        percentiles,
        "max_delay",
    )


def estimate_event_lag_percentiles(
    valid_events: DataFrame, percentiles: Sequence[int] = (50, 99)
) -> DataFrame:
    """Estimate percentiles of ingestion lag, in seconds, per hour of event time."""
    lag_seconds = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    return _approx_percentiles_by_key(
        valid_events,
        bucket_start("event_time", HOUR).alias("hour_start"),
        lag_seconds,
        percentiles,
        "max_lag",
    )


def aircraft_sketches(raw_flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of tail numbers per source file and origin airport."""
    return (
        raw_flights.filter((F.col("origin") != "") & (F.col("tail_number") != ""))
        .groupBy("source_file", "origin")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("tail_number", HLL_PRECISION).alias("tails"),
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport by merging per-file sketches from ``aircraft_sketches``."""
    return sketches.groupBy("origin").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("source_file").alias("n_files"),
        F.hll_sketch_estimate(F.hll_union_agg("tails")).alias("aircraft"),
    )


def find_frequent_delay_routes(
    flights: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every route with at least ``min_share`` of delayed departures, and none with less than half that share.

    A frequent-items sketch overcounts by at most 3.5 * row count / number of counters. The sketches are sized
    to keep that error under a quarter of ``min_share``, and the threshold is three quarters of ``min_share``.
    """
    threshold = 0.75 * min_share
    route_key = F.to_json(F.array("origin", "dest"))
    top_routes = F.call_function(
        "approx_top_k",
        route_key,
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(14 / min_share)),
    )
    shards = (
        flights.filter(is_delayed() & all_not_null("origin", "dest"))
        .groupBy(F.pmod(F.xxhash64("origin", "dest"), F.lit(_ROUTE_SHARDS)))
        .agg(F.count("*").alias("delayed"), top_routes.alias("frequent"))
    )
    parsed_route = F.from_json("item", "array<string>")
    return (
        shards.agg(
            F.sum("delayed").alias("all_delayed"),
            F.flatten(F.collect_list("frequent")).alias("frequent"),
        )
        .select("all_delayed", F.inline("frequent"))
        .filter(F.col("count") >= threshold * F.col("all_delayed"))
        .select(
            parsed_route[0].alias("origin"),
            parsed_route[1].alias("dest"),
            F.col("count").alias("delayed_flights"),
        )
    )
