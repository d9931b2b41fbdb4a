"""Near-duplicate detection using circulant MinHash with exact verification.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH bucket are candidates,
but buckets are never expanded into all pairs: each member is compared with the bucket's leader (its smallest node),
which connects a near-duplicate group of any size. If a bucket still spans several components, for example when its
members only share boilerplate, ``prefix_filter`` finds exactly the edges that are missing between them. Every edge
is verified against the full sets of 64-bit shingle hashes.

Aggregates per bucket, shingle or group are materialized before being joined back, because Spark only splits a
skewed join key if no aggregate shares the join's partitioning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm import minhash
from flightops.llm.components import connected_components
from flightops.llm.frames import (
    broadcast_if_small,
    join_as_struct,
    map_texts,
    unique_column_name,
    text_or_empty,
)
from flightops.llm.minhash import SimilarityConfig
from flightops.llm.prefix_filter import missing_links
from flightops.session import materialize


def _row_key() -> dict[str, Column]:
    """Return a composite key that distinguishes rows even when ids are null or duplicated."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    hasher = minhash.CirculantMinHash.reaching(likeness)
    sketched = docs.withColumns(
        {**_row_key(), "sketch": map_texts(hasher.sketch, minhash.SKETCH_TYPE)}
    )
    return sketched.select(
        *_row_key(), "sketch.*", F.monotonically_increasing_id().alias("row")
    )


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of every bucket with more than one node, along with the bucket's ``leader`` and ``size``."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return entries.join(
        materialize(bucket_stats.filter(F.col("size") > 1), "leaders"), "bucket"
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the few candidate ``nodes``, which is cheaper than storing them for all documents."""
    candidates = broadcast_if_small(
        materialize(nodes.select("node", *_row_key()), "candidates")
    )
    joined, struct_col = join_as_struct(
        docs.select("doc_id", "text"), candidates, _row_key(), "inner"
    )
    texts = joined.select(f"{struct_col}.node", "text").dropDuplicates(["node"])
    shingles = map_texts(
        partial(minhash.shingle_lists, width=likeness.words), "array<long>"
    )
    return texts.select("node", shingles.alias("shingles"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep ``left, right`` pairs that meet the threshold. Right sets are shuffled once per pair, left sets only once."""
    pairs = materialize(pairs.distinct(), "pairs")
    joined = pairs.join(sets.toDF("right", "right_set"), "right").join(
        sets.toDF("left", "left_set"), "left"
    )
    set_cols = "left_set", "right_set"
    sizes = [
        F.size(col).cast("long") for col in (F.array_intersect(*set_cols), *set_cols)
    ]
    return materialize(
        joined.filter(likeness.holds(*sizes)).select("left", "right"), "links"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes in buckets that span components not yet compared. ``family`` is the node's smallest such leader."""
    with_roots = _with_root(members.filter(F.col("size") > 2), roots)
    mixed_buckets = (
        with_roots.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = with_roots.join(materialize(mixed_buckets, "mixed"), "bucket", "semi")
    return unresolved.groupBy("node", "root").agg(F.min("leader").alias("family"))


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    members = materialize(_find_bucket_members(nodes), "buckets")
    sets = materialize(
        _compute_shingle_sets(docs, nodes.join(members, "node", "semi"), likeness),
        "shingles",
    )
    leader_pairs = (
        members.filter(F.col("leader") != F.col("node"))
        .select("leader", "node")
        .toDF("left", "right")
    )
    roots = connected_components(_verify_candidate_pairs(leader_pairs, sets, likeness))

    unresolved = broadcast_if_small(
        materialize(_find_unresolved_nodes(members, roots), "unsettled")
    )
    missing_edges = materialize(
        missing_links(sets.join(unresolved, "node"), likeness), "missing-links"
    )
    return (
        roots
        if missing_edges.isEmpty()
        else connected_components(roots.union(missing_edges))
    )


def _assign_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``first``, its group's canonical key (null if the row has no words)."""
    sketches = materialize(_compute_sketches(docs, likeness), "sketches")
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    digest_nodes = materialize(
        non_empty.groupBy("digest").agg(F.min("row").alias("node")), "equal-sets"
    )
    nodes = non_empty.withColumnRenamed("row", "node").join(
        digest_nodes, "node", "semi"
    )
    rows = _with_root(
        non_empty.join(digest_nodes, "digest"),
        _find_component_roots(docs, nodes, likeness),
    )
    canonical_keys = rows.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), *_row_key())).alias("first")
    )
    grouped = rows.join(materialize(canonical_keys, "firsts"), "root").select(
        *_row_key(), "n_shingles", "first"
    )
    return grouped.union(
        sketches.filter(F.col("n_shingles") == 0).select(
            *_row_key(), "n_shingles", F.lit(None)
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width has one shingle;
    a text that is null or has no words has none and matches nothing. Matching uses only the text, so duplicate rows
    get the same result. ``component_id`` is null only if every id in the group is null.
    """
    component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    return _assign_duplicate_groups(docs, likeness).select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the one with the smallest id.

    Ties between different texts with the same id are broken by text hash. All rows with no words are kept.
    """
    non_empty = _assign_duplicate_groups(docs, likeness).filter(F.col("n_shingles") > 0)
    is_canonical = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("first.text_hash") == F.col("text_hash")
    )
    key_counts = non_empty.groupBy(*_row_key(), is_canonical.alias("stays")).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        "surplus",
    )

    unique_df, _ = join_as_struct(
        docs, broadcast_if_small(duplicate_keys), _row_key(), "anti"
    )
    repeated_df, _ = join_as_struct(
        docs, broadcast_if_small(duplicate_keys.filter("stays")), _row_key(), "semi"
    )
    key = unique_column_name(docs)
    return unique_df.union(
        repeated_df.withColumn(key, F.struct(*_row_key().values()))
        .dropDuplicates([key])
        .drop(key)
    )
