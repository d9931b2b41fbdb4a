"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum and a join, which tolerates skew: even a node with a third of all edges is never
collected or processed by a single task. Each iteration is materialised, so losing an executor recomputes at most
that iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.session import materialize

EDGE_SCHEMA = "node long, root long"

_LINKS_AT_ONCE = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Convert edges to stars that preserve connectivity, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.array([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    non_root = nodes[roots] != nodes
    return pa.record_batch(dict(node=nodes[non_root], root=nodes[roots[non_root]]))


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _LINKS_AT_ONCE:
            yield to_star_edges(*map(np.asarray, pa.concat_batches(pending).columns))
            pending = []
    if pending:
        yield to_star_edges(*map(np.asarray, pa.concat_batches(pending).columns))


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into stars within each partition, which eliminates most iterations.

    The stars depend on which edges are buffered together, and shuffle order is nondeterministic. Without the sort,
    a retried task could emit different stars from those some downstream tasks have already read, losing edges.
    """
    return edges.sortWithinPartitions("root", "node").mapInArrow(
        _contract_partition, EDGE_SCHEMA
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("least")
    )
    return edges.join(materialize(min_neighbours, "least"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours.select("root", "least").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges)
        .select(src_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("root").alias("least"))
    )
    return (
        degrees.filter((F.col("least") < F.col("node")) & (F.col("links") > 1)).count()
        == 0
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given two columns of node IDs, return ``node, root`` for every node except each component's minimum (root)."""
    edges = pairs.toDF("node", "root").distinct()
    while True:
        edges = materialize(contract_edges(edges).hint("rebalance"), "components")
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))
