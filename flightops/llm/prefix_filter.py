"""Exact similarity join, using prefix filtering, to find the edges still missing in oversized MinHash buckets.

If two sets are similar, their rarest shared shingle is in both prefixes (the few rarest shingles of each set).
Sets that share only boilerplate have prefixes of unique shingles and are pruned. The rest are packed into blocks
of related sets. Blocks with overlapping prefixes are compared in full inside a task, which emits only the edges
needed to connect them, so candidate pairs of sets are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm import arrays
from flightops.llm.components import EDGE_SCHEMA, to_star_edges
from flightops.llm.minhash import SimilarityConfig
from flightops.session import materialize

BLOCK_SHINGLES = 100_000

# Per-set overhead added to its shingle count when sizing blocks. Limits a block to about a thousand short texts.
_SET_WEIGHT = 100
_SHINGLE_BATCH_SIZE = 4096


def _compute_shared_prefixes(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each set's prefix shingles (``key``) that also occur in another set, with the set size ``n``.

    ``rest`` counts the shingle and all more frequent ones, so it is an upper bound on the overlap of sets whose
    rarest shared shingle is ``key``.
    """
    size = F.size("shingles").cast("long").alias("n")
    entries = sets.select(
        "node", "root", "family", size, F.explode("shingles").alias("key")
    )
    shared = materialize(
        entries.groupBy("key").count().filter(F.col("count") > 1), "shared"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "key")
    ranked = entries.join(shared, "key").withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    return ranked.filter(100 * F.col("rest") >= likeness.percent * F.col("n")).drop(
        "count"
    )


def _filter_cross_component_keys(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep rows whose key could be the first match between sets in different components.

    ``main`` flags rows in the key's largest component. For two similar sets, the first match falls within an even
    shorter prefix of the smaller set, flagged by ``early``.
    """
    prefixes = prefixes.withColumn(
        "early", likeness.holds(F.col("rest"), F.col("n"), F.col("n"))
    )
    components = prefixes.groupBy("key", "root").agg(
        F.count("*").alias("sets"), F.max("early").alias("early")
    )
    keys = components.groupBy("key").agg(
        F.max(F.struct("sets", "root"))["root"].alias("main"),
        (F.max("early") & (F.count("*") > 1)).alias("contested"),
    )
    candidate_keys = materialize(
        keys.filter("contested").drop("contested"), "contested"
    )
    return prefixes.join(candidate_keys, "key").withColumn(
        "main", F.col("main") == F.col("root")
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each node a ``block`` by hash-partitioning its family. Blocks sort by total family weight."""
    nodes = materialize(
        candidates.select("node", "family", "n").distinct(), "contenders"
    )
    weights = materialize(
        nodes.groupBy("family").agg(F.sum(F.col("n") + _SET_WEIGHT).alias("weight")),
        "families",
    )
    partition = F.pmod(
        F.xxhash64("node"), F.ceil(F.col("weight") / BLOCK_SHINGLES)
    ).alias("part")
    return nodes.join(weights, "family").select(
        "node", F.struct("weight", "family", partition).alias("block")
    )


def _find_candidate_block_pairs(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``light, heavy`` block pairs that share a key, skipping matches within the key's largest component."""

    def aggregate_bounds(df: DataFrame, side: str) -> DataFrame:
        bounds = F.struct(
            "block", F.min("n").alias("n"), F.max("rest").alias("rest")
        ).alias(side)
        return df.groupBy("key", "main", "block").agg(bounds).drop("block")

    join_flags = F.when(F.col("main"), F.lit([False])).otherwise(F.lit([False, True]))
    short_prefixes = prefixes.filter("early").withColumn("main", F.explode(join_flags))
    joined = aggregate_bounds(prefixes, "larger").join(
        aggregate_bounds(short_prefixes, "smaller"), ["key", "main"]
    )
    can_match = likeness.holds(
        F.least("larger.rest", "smaller.rest"), F.col("larger.n"), F.col("smaller.n")
    )
    blocks = "larger.block", "smaller.block"
    return (
        joined.filter(can_match)
        .select(F.least(*blocks).alias("light"), F.greatest(*blocks).alias("heavy"))
        .distinct()
    )


def _iter_incidence_matrices(
    sets: pa.ListArray, shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` against the sorted ``shingles`` in bounded batches of columns."""
    rows = sets.value_parent_indices().to_numpy()
    columns = arrays.lookup_indices(sets.flatten(), pa.array(shingles))
    for low in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        matrix = np.zeros(
            (len(sets), min(_SHINGLE_BATCH_SIZE, len(shingles) - low)), np.float32
        )
        in_batch = (columns >= low) & (columns < low + matrix.shape[1])
        matrix[rows[in_batch], columns[in_batch] - low] = 1
        yield matrix


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_block, right_block in zip(*batch.columns):
            (left_roots, left), (right_roots, right) = (
                left_block.values.flatten(),
                right_block.values.flatten(),
            )
            common = np.intersect1d(
                left.flatten().to_numpy(), right.flatten().to_numpy()
            )
            overlaps = np.zeros((len(left), len(right)))
            for left_part, right_part in zip(
                _iter_incidence_matrices(left, common),
                _iter_incidence_matrices(right, common),
            ):
                overlaps += left_part @ right_part.T
            is_similar = likeness.holds(
                overlaps,
                left.value_lengths().to_numpy()[:, None],
                right.value_lengths().to_numpy(),
            )
            rows, columns = np.nonzero(is_similar)
            if edges := to_star_edges(
                left_roots.to_numpy()[rows], right_roots.to_numpy()[columns]
            ):
                yield edges


def missing_links(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return edges between roots that connect all components containing similar sets.

    ``sets`` has ``node``, its ``shingles``, the ``root`` of its component and a ``family`` of similar sets.
    """
    candidates = _filter_cross_component_keys(
        materialize(_compute_shared_prefixes(sets, likeness), "prefixes"), likeness
    )
    node_blocks = _assign_blocks(candidates)
    pairs = _find_candidate_block_pairs(candidates.join(node_blocks, "node"), likeness)
    members = F.collect_list(F.struct("root", "shingles")).alias("sets")
    blocks = sets.join(node_blocks, "node").groupBy("block").agg(members)
    joined = pairs.join(blocks.toDF("light", "light_sets"), "light").join(
        blocks.toDF("heavy", "heavy_sets"), "heavy"
    )
    return joined.select("light_sets", "heavy_sets").mapInArrow(
        partial(_compare_blocks, likeness=likeness), EDGE_SCHEMA
    )
