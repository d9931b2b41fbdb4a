from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightops.operators import sketches
from flightops.operators.events import get_valid_events
from tests import build
from tests.build import NOON, at, make_event_json
from tests.compare import assert_same_rows, collect_rows


def test_percentile_estimates_are_observed_values_within_rank_tolerance(spark):
    delays = {
        "HUB": sorted(np.random.default_rng(1).exponential(30, 120_000) - 20),
        None: [-3.0, 1.0, 1.0, 900.0],
    }
    origins = [origin for origin, values in delays.items() for _ in values]
    table = pa.table(
        {"origin": [*origins, "OFF"], "arrdelay": [*delays["HUB"], *delays[None], None]}
    )
    result = collect_rows(
        sketches.estimate_delay_percentiles(spark.createDataFrame(table).repartition(5))
    )
    assert len(result) == 2
    for origin, n, *estimates, max_delay in result:
        values, tolerance = delays[origin], 0.001 * n + 1
        assert (n, max_delay) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_event_lag_keeps_subsecond_precision_and_can_be_negative():
    records_df = build.make_records_df(
        dict(value=make_event_json(), received_at=at(seconds=0.000001)),
        dict(value=make_event_json(event_time=at(60)), received_at=at(59)),
        make_event_json(flight_date=None),
    )
    lags_df = sketches.estimate_event_lag_percentiles(get_valid_events(records_df))
    assert_same_rows(
        lags_df, [(NOON, 1, 1e-6, 1e-6, 1e-6), (at(60), 1, -60.0, -60.0, -60.0)]
    )


def test_distinct_aircraft_estimate_deduplicates_across_files(spark):
    hub_df = spark.range(90_000).select(
        (F.col("id") % 7).cast("string").alias("source_file"),
        F.lit("HUB").alias("origin"),
        (F.col("id") % 30_000).cast("string").alias("tail_number"),
    )
    small_airport_df = build.raw(
        {},
        {},
        dict(tail_number="n1"),
        dict(tail_number=""),
        dict(tail_number=None),
        dict(origin=""),
    )
    sketches_df = sketches.aircraft_sketches(
        hub_df.unionByName(small_airport_df.select(*hub_df.columns))
    )
    assert sketches_df.agg(F.max(F.length("tails"))).first()[0] < 17_000
    estimates = sorted(collect_rows(sketches.estimate_distinct_aircraft(sketches_df)))
    assert estimates == [
        ("AAA", 3, 1, 2),
        ("HUB", 90_000, 7, pytest.approx(30_000, rel=0.05)),
    ]


def test_finds_heavy_hitters_when_route_cardinality_exceeds_sketch_size(spark):
    ranks = np.random.default_rng(2).zipf(1.15, 150_000)
    dests = [f'D"{rank}' for rank in ranks]
    flights_df = spark.createDataFrame(pa.table({"dest": dests})).selectExpr(
        "'A-B' AS origin", "dest", "1D AS depdel15"
    )
    excluded_df = build.flights({}, dict(depdel15=1, dest=None)).select(
        *flights_df.columns
    )
    min_share, exact_counts = 0.02, Counter(dests)
    assert len(exact_counts) > 30_000

    result_df = sketches.find_frequent_delay_routes(
        flights_df.union(excluded_df), min_share
    )
    estimated_counts = {
        dest: count
        for _, dest, count in collect_rows(result_df.filter("origin = 'A-B'"))
    }
    assert {
        dest for dest, count in exact_counts.items() if count >= min_share * len(dests)
    } <= estimated_counts.keys()
    for dest, count in estimated_counts.items():
        assert (
            abs(count - exact_counts[dest])
            <= min_share / 2 * len(dests)
            <= exact_counts[dest]
        )
