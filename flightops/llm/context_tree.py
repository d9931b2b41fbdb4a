"""Byte-level context-tree weighting (CTW).

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits, has a tree of
contexts: the last byte, the last two, and so on. A node predicts the next bit with the Krichevsky-Trofimov (KT)
estimator and mixes that with its children's prediction, weighted by the likelihood each gives the training text.
This yields a mixture over all prunings of the tree. With the counts fixed, the probability of a byte depends only
on its n-gram: the byte and its full context.

An n-gram is packed into an integer. From the most significant byte, it holds the context from newest to oldest and
then the byte itself. A node ID is its context followed by one byte that identifies the decision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm import arrays

DEFAULT_DEPTH = 4
SUPPORTED_DEPTHS = range(2, 6)

# Sentinel bytes that never occur in UTF-8. START pads the context before a text, and END is encoded after it.
START, END = 0xFF, 0xFE

# Subtrees from this depth down are weighted in tasks. The levels above (``crown``) have at most 257 * 255 nodes.
_SUBTREE_DEPTH = 2


class _NodeStats(NamedTuple):
    """Per-node bit counts, and the log-probability of the training text under the children (None for leaves)."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    children: np.ndarray | None


def byte_grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and return the n-gram of every byte and end-of-text marker, with per-text offsets."""
    data, offsets = arrays.to_bytes(pc.ascii_lower(texts))
    symbols = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    ngrams[:, 0] = symbols
    for position in range(depth, 0, -1):
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = START
        ngrams[:, position] = symbols
    return pa.array(ngrams.view("<i8").ravel()), offsets


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]


def _weight_levels(
    nodes: _NodeStats, levels: int
) -> tuple[np.ndarray, np.ndarray, _NodeStats]:
    """Apply CTW bottom-up for ``levels`` levels, starting from ``nodes``, which may contain duplicates.

    For each input node, the probability of a 1 bit at the top level is ``intercept + slope * p``, where ``p`` is the
    prediction of its child on the context path. Return the intercept, the slope and the statistics that the
    top-level nodes contribute to their parents.
    """
    ancestor_indices = np.arange(len(nodes.node))
    intercept = 0.0
    slope = 1.0
    for _ in range(levels):
        node_ids, inverse = np.unique(nodes.node, return_inverse=True)
        zeros = np.bincount(inverse, nodes.zeros)
        ones = np.bincount(inverse, nodes.ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - 2 * math.lgamma(0.5)
        )
        if nodes.children is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(node_ids))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(inverse, nodes.children))
            log_weighted = log_total - math.log(2)
            kt_weight = np.exp(log_kt - log_total)
        ancestor_indices = inverse[ancestor_indices]
        intercept = (kt_weight * (ones + 0.5) / (zeros + ones + 1))[
            ancestor_indices
        ] + (1 - kt_weight[ancestor_indices]) * intercept
        slope = (1 - kt_weight[ancestor_indices]) * slope
        nodes = _NodeStats(
            node_ids >> 16 << 8 | node_ids & 0xFF, zeros, ones, log_weighted
        )
    return intercept, slope, nodes


def _iter_bit_decisions(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, _NodeStats]]:
    """Yield the bit value and leaf statistics of every n-gram for each of the eight binary decisions."""
    ngrams = batch["item"].to_numpy()
    counts = batch["count"].to_numpy()
    for shift in range(8):
        bits = ngrams >> shift & 1
        decision = (ngrams & 0xFF | 0x100) >> shift + 1
        yield bits, _NodeStats(
            ngrams >> 8 << 8 | decision, counts * (1 - bits), counts * bits, None
        )


def _aggregate_subtrees(
    batches: Iterable[pa.RecordBatch], levels: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "subtree"):
        for _, leaves in _iter_bit_decisions(batch):
            yield pa.record_batch(_weight_levels(leaves, levels)[2]._asdict())


def _predict_partition(
    batches: Iterable[pa.RecordBatch], levels: int, crown: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "subtree"):
        log10_p = np.zeros(len(batch))
        for bits, leaves in _iter_bit_decisions(batch):
            intercept, slope = crown[
                :, batch["subtree"].to_numpy() & 0xFF00 | leaves.node & 0xFF
            ]
            p_one = intercept + slope * _weight_levels(leaves, levels)[0]
            log10_p += np.log10(np.where(bits, p_one, 1 - p_one))
        yield batch.select(["item", "uses", "count"]).append_column(
            "log10_p", pa.array(log10_p)
        )


def compute_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10_p`` to a materialised table of ``item, uses, count``. N-grams unseen in training have count 0.

    Each task holds one subtree in memory at a time. A subtree contains the distinct n-grams that share their two
    most recent context bytes, so its size is bounded by the alphabet.
    """
    levels = depth - _SUBTREE_DEPTH + 1
    subtrees = ngrams.withColumn("subtree", F.shiftright("item", 8 * levels))
    subtrees = subtrees.repartition("subtree").sortWithinPartitions("subtree")

    schema = "node long, zeros double, ones double, children double"
    grouped = subtrees.mapInArrow(
        partial(_aggregate_subtrees, levels=levels), schema
    ).groupBy("node")
    top_nodes = _NodeStats(
        *(
            column.to_numpy()
            for column in grouped.sum("zeros", "ones", "children").toArrow().columns
        )
    )
    top_coefficients = np.zeros((2, 1 << 16))
    top_coefficients[:, top_nodes.node] = _weight_levels(top_nodes, _SUBTREE_DEPTH)[:2]

    schema = "item long, uses long, count long, log10_p double"
    return subtrees.mapInArrow(
        partial(_predict_partition, levels=levels, crown=top_coefficients), schema
    )
