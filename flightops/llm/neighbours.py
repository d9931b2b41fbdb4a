"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by the ranking of its nearest pivots and added to their posting lists. Vectors with
similar directions rank the pivots similarly, so a query reads the posting lists of its own pivots, ranks the
candidates by Spearman's footrule, and reranks only the top fraction by exact inner product.

The index is hash-partitioned by id into even blocks, so duplicate vectors do not cause skew. Every query block is
searched against every index block, so the cost is a fixed fraction of queries times vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm import arrays
from flightops.llm.frames import sample_by_hash
from flightops.session import materialize

NUM_PIVOTS = 2048
PREFIX_LENGTH = 96
BLOCK_BYTES = 32 << 20
RERANK_FRACTION = 0.15

_MIN_RERANKED_PER_NEIGHBOUR = 10
_ROW_BATCH_SIZE = 1024

# For parallelism, each side is split into up to this many blocks of this many rows before the block size grows.
_SMALL_BLOCKS, _SMALL_BLOCK_ROWS = 16, 4096


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` in double precision for rows with a non-null id and a finite, nonzero vector."""
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _choose_pivots(vectors: DataFrame, dimensions: int, count: int) -> np.ndarray:
    """Sample distinct vectors as unit-length pivots, padding with random directions if there are too few."""
    sample = (
        sample_by_hash(vectors, count, "vec_id")
        .select("embedding")
        .distinct()
        .orderBy(F.xxhash64("embedding"))
    )
    sampled = np.array([row.embedding for row in sample.take(count)]).reshape(
        -1, dimensions
    )
    pivots = np.vstack(
        [
            sampled,
            np.random.RandomState(0).standard_normal(
                (count - len(sampled), dimensions)
            ),
        ]
    )
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _pivot_permutation(pivots: np.ndarray, prefix: int) -> Column:
    """Return the indices of the ``prefix`` pivots nearest to ``embedding``, nearest first."""

    def find_nearest_pivots(vectors: np.ndarray) -> np.ndarray:
        distances = -vectors @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        return np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
        )

    def encode(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_matrix(embeddings), math.ceil(len(embeddings) / _ROW_BATCH_SIZE)
        )
        permutations = np.vstack(
            [find_nearest_pivots(batch) for batch in batches]
        ).astype(np.int16)
        return arrays.to_list_array(
            permutations.ravel(), np.arange(len(permutations) + 1) * prefix
        )

    return F.arrow_udf(encode, "array<short>")("embedding").alias("permutation")


class InvertedIndex:
    """Posting lists that map each pivot to the block's rows whose permutation contains it, and its position there."""

    def __init__(self, permutations: np.ndarray, pivots: int) -> None:
        self._size, self._prefix = permutations.shape
        self._rows, self._places = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), self._prefix
        )
        self._lengths = np.bincount(permutations.ravel(), minlength=pivots)
        self._starts = arrays.lengths_to_offsets(self._lengths)

    def closeness(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's similarity: the footrule distance of a row with no shared pivots, minus its own distance.

        A pivot missing from a permutation is treated as ranked just past its end.
        """
        lengths = self._lengths[permutation]
        postings = arrays.concat_ranges(self._starts[permutation], lengths)
        max_positions = np.maximum(
            self._places[postings], np.repeat(np.arange(self._prefix), lengths)
        )
        return np.bincount(
            self._rows[postings], 2 * (self._prefix - max_positions), self._size
        )


def _search_block(
    queries: pa.Table, block: pa.Table, pivots: int, k: int, rerank_share: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(block):
        ids = block["vec_id"].to_numpy()
        vectors = _to_matrix(block["embedding"])
        index = InvertedIndex(_to_matrix(block["permutation"]), pivots)
        norms = np.linalg.norm(vectors, axis=1)
        num_rerank = min(
            max(math.ceil(rerank_share * len(ids)), _MIN_RERANKED_PER_NEIGHBOUR * k),
            len(ids),
        )
        query_rows = zip(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["embedding"]),
            _to_matrix(queries["permutation"]),
        )
        for query_id, query, permutation in query_rows:
            # Permutations capture only direction, so scale by the norm, which the inner product also grows with.
            estimates = index.closeness(permutation) * norms
            rows = np.flatnonzero(
                (estimates >= np.partition(estimates, -num_rerank)[-num_rerank])
                & (ids != query_id)
            )
            # Sum row by row so that identical vectors get bitwise-identical scores.
            scores = (vectors[rows] * query).sum(axis=1)
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        vectors.filter(F.size("embedding") == dimensions)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def block_count(num_rows: int, row_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Choose a block count that fits each block in a task. It is kept low, as the other side is replicated per block."""
    return max(
        min(num_rows // _SMALL_BLOCK_ROWS + 1, _SMALL_BLOCKS),
        math.ceil(num_rows * row_bytes / block_bytes),
    )


def _partition_and_replicate(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, replicas: int
) -> DataFrame:
    """Hash-partition rows into ``num_blocks`` blocks, and replicate each row once per block of the other side."""
    partitioned = df.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    )
    return partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
    )


@dataclass(frozen=True)
class PermutationIndex:
    """A pivot permutation index. ``entries`` is a materialized table of ``vec_id, embedding, permutation``."""

    entries: DataFrame
    pivots: np.ndarray
    prefix: int

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = NUM_PIVOTS, prefix: int = PREFIX_LENGTH
    ) -> PermutationIndex:
        """Index every ``vec_id, embedding`` row. Only pivot selection uses a sample, of about ``pivots`` rows.

        A row is skipped if its id is null, or its vector is null, zero, has a null or non-finite component,
        or does not have the most common dimension. Duplicate ids are reduced to their maximum vector.
        """
        if not 0 < prefix <= pivots <= np.iinfo(np.int16).max:
            raise ValueError(
                "prefix must be positive and at most pivots, and pivots at most 32767"
            )
        valid_df = filter_valid_vectors(vectors)
        mode_row = (
            valid_df.groupBy(F.size("embedding").alias("size"))
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        dimensions = mode_row["size"] if mode_row else 1
        df = materialize(_deduplicate_vectors(valid_df, dimensions), "vectors")
        pivot_vecs = _choose_pivots(df, dimensions, pivots)
        return cls(
            materialize(
                df.select("*", _pivot_permutation(pivot_vecs, prefix)), "permutations"
            ),
            pivot_vecs,
            prefix,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory that ``load`` can read."""
        directions = arrays.to_list_array(
            self.pivots.ravel(), np.arange(len(self.pivots) + 1) * self.pivots.shape[1]
        )
        pivots = pa.table(dict(number=np.arange(len(directions)), direction=directions))
        self.entries.write.parquet(f"{path}/entries")
        pivots_df = self.entries.sparkSession.createDataFrame(pivots).withColumn(
            "prefix", F.lit(self.prefix)
        )
        pivots_df.write.parquet(f"{path}/pivots")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        pivots = spark.read.parquet(f"{path}/pivots").toArrow().sort_by("number")
        return cls(
            spark.read.parquet(f"{path}/entries"),
            _to_matrix(pivots["direction"]),
            pivots["prefix"][0].as_py(),
        )

    def updated(self, vectors: DataFrame) -> PermutationIndex:
        """Return a new index with ``vectors`` upserted by id, after filtering and deduplicating them as in ``build``.

        The pivots are reused, so only the new vectors are encoded. An empty index is rebuilt from scratch.
        """
        if self.entries.isEmpty():
            return self.build(vectors, len(self.pivots), self.prefix)
        new_entries = self._encoded(vectors, "additions")
        entries = self.entries.join(new_entries, "vec_id", "anti").union(new_entries)
        return PermutationIndex(
            materialize(entries, "permutations"), self.pivots, self.prefix
        )

    def _encoded(self, vectors: DataFrame, label: str) -> DataFrame:
        df = _deduplicate_vectors(filter_valid_vectors(vectors), self.pivots.shape[1])
        return materialize(
            df.select("*", _pivot_permutation(self.pivots, self.prefix)), label
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = RERANK_FRACTION,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` of the largest inner products found per query.

        Queries are filtered and deduplicated as in ``build``, and never match their own id. Ties go to the smaller
        id, and scores are exact. A larger ``rerank_share`` improves recall; at 1 the search is exhaustive. Each task
        holds about ``block_bytes`` of the index and the same amount of queries.
        """
        encoded_queries = self._encoded(queries, "queries")
        row_bytes = 8 * self.pivots.shape[1] + 2 * self.prefix
        query_blocks = block_count(encoded_queries.count(), row_bytes, block_bytes)
        index_blocks = block_count(self.entries.count(), row_bytes, block_bytes)
        left = _partition_and_replicate(
            encoded_queries, "query_block", query_blocks, "index_block", index_blocks
        )
        right = _partition_and_replicate(
            self.entries, "index_block", index_blocks, "query_block", query_blocks
        )
        pivots = len(self.pivots)
        block_pairs = left.groupBy("query_block", "index_block").cogroup(
            right.groupBy("query_block", "index_block")
        )
        candidates = block_pairs.applyInArrow(
            lambda queries, block: _search_block(
                queries, block, pivots, k, rerank_share
            ),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def recall(
        self, queries: DataFrame, k: int, rerank_share: float = RERANK_FRACTION
    ) -> float:
        """Return recall@k of ``search`` against an exhaustive search, or 1 if the exhaustive search has no results."""
        exact = self.search(queries, k, rerank_share=1.0).select("query_id", "vec_id")
        joined = exact.join(
            self.search(queries, k, rerank_share), ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
        ).first()[0]
