"""Size-bounded sharding using extendible hashing.

A document's shard is identified by the leading bits of its hash. A bucket over the byte limit splits on one
more bit without affecting other buckets, so adding documents only reassigns rows in shards that overflow.

The directory maps each fixed-length prefix (a slot) to the depth of its bucket. Instead of doubling the
directory for a few oversized slots, those slots get an additional level with longer prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.frames import (
    broadcast_if_small,
    join_as_struct,
    unique_column_name,
    text_or_empty,
)
from flightops.session import materialize

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 62
_SPARE_BITS = 2
_LEVEL_BITS = 8


@dataclass(frozen=True)
class ShardDirectory:
    """``levels`` maps a prefix length to ``slot, depth, overflows``; a null depth points to the next level."""

    levels: dict[int, DataFrame]
    max_bytes: int
    buckets: int
    overflows: bool


def document_hash() -> Column:
    """Hash both id and text, so that neither duplicate texts nor null ids skew a single bucket."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", text_or_empty()), 64 - HASH_BITS)


def _prefix(hash_value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", hash_value, F.lit(HASH_BITS) - bits)


def _build_directory_level(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """For each slot of ``bits`` bits, find the shallowest enclosing bucket that fits or cannot be split."""
    totals = [F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")]
    totals += [F.min("low").alias("low"), F.max("high").alias("high")]
    slots = sizes.groupBy(_prefix(F.col("low"), bits).alias("slot")).agg(*totals)
    candidates = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(bits)))
    )
    candidates = candidates.withColumn("prefix", _prefix(F.col("low"), F.col("depth")))
    fits = F.col("bytes") <= max_bytes
    valid_buckets = (
        candidates.groupBy("depth", "prefix")
        .agg(*totals)
        .filter(fits | (F.col("low") == F.col("high")))
    )
    valid_buckets = valid_buckets.select(
        "depth", "prefix", (~fits & (F.col("rows") > 1)).alias("overflows")
    )
    slot_depths = candidates.join(valid_buckets, ["depth", "prefix"]).groupBy("slot")
    slot_depths = slot_depths.agg(
        F.min("depth").alias("depth"), F.min_by("overflows", "depth").alias("overflows")
    )
    return slots.select("slot").join(slot_depths, "slot", "left")


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Split buckets until each fits in ``max_bytes``. Texts are read once; only per-slot aggregates are shuffled."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = materialize(
        docs.select(
            document_hash().alias("low"), F.octet_length(text_or_empty()).alias("bytes")
        ),
        "sizes",
    )
    sizes = sizes.withColumns({"high": F.col("low"), "rows": F.lit(1)})
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    bits = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, HASH_BITS)
    levels, num_buckets, has_overflow = {}, 0, False
    while True:
        level = levels[bits] = materialize(
            _build_directory_level(sizes, min_depth, bits, max_bytes), "directory"
        )
        summary = level.agg(
            F.count_distinct(
                "depth", _prefix(F.shiftleft("slot", HASH_BITS - bits), F.col("depth"))
            ).alias("buckets"),
            F.count_if("overflows").alias("overflowing"),
            F.count_if(F.col("depth").isNull()).alias("oversized"),
        ).first()
        num_buckets = num_buckets + summary.buckets
        has_overflow = has_overflow or summary.overflowing > 0
        if not summary.oversized:
            return ShardDirectory(levels, max_bytes, num_buckets, has_overflow)
        sizes = sizes.join(
            level.filter(F.col("depth").isNull()),
            _prefix(F.col("low"), bits) == F.col("slot"),
            "semi",
        )
        min_depth = bits + 1
        bits = min(bits + _LEVEL_BITS, HASH_BITS)


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute rows with the same id and text across overflow shards.

    Each input partition fills its own shards, so no single task processes all the duplicates. Rows are ordered by a
    hash of all their columns to keep the assignment deterministic across task retries.
    """
    partition_col = unique_column_name(duplicates)
    row_hash = F.xxhash64(F.struct(duplicates["*"]).cast("string"))
    row_index = (
        F.row_number().over(
            Window.partitionBy("shard", partition_col).orderBy(row_hash)
        )
        - 1
    )
    overflow_index = F.floor(
        row_index / F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    )
    with_partition = duplicates.withColumn(partition_col, F.spark_partition_id())
    return with_partition.withColumn(
        "shard", F.concat_ws("-", "shard", partition_col, overflow_index)
    ).drop(partition_col)


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add ``shard``, ``depth`` and ``n_bytes`` to the documents that ``directory`` was built from.

    A shard's name is ``s`` followed by its ``depth`` prefix bits, and its size is the total UTF-8 size of its texts.
    No rows are dropped: null text counts as zero bytes and a null id is hashed like any other. A text over the limit
    gets its own shard, the only case in which a shard may be oversized. Rows with the same id and text share a shard
    if they fit, and otherwise go to overflow shards such as ``s0110-3-0``.
    """
    hash_col = unique_column_name(docs, "_hash")
    bucket_col = unique_column_name(docs, "_bucket")
    sharded = docs.withColumns({hash_col: document_hash(), bucket_col: F.lit(None)})
    for bits, level in directory.levels.items():
        slots = broadcast_if_small(level.filter(F.col("depth").isNotNull()))
        sharded, entry_col = join_as_struct(
            sharded, slots, {"slot": _prefix(F.col(hash_col), bits)}, "left"
        )
        sharded = sharded.withColumn(
            bucket_col, F.coalesce(bucket_col, entry_col)
        ).drop(entry_col)
    depth = F.col(bucket_col)["depth"]
    overflows = F.col(bucket_col)["overflows"]
    shard_name = F.concat(
        F.lit("s"), F.left(F.lpad(F.bin(hash_col), HASH_BITS, "0"), depth)
    )
    sharded = sharded.withColumns(
        {
            "shard": shard_name,
            "depth": depth,
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        }
    )
    if directory.overflows:
        sharded = sharded.filter(~overflows).union(
            _assign_overflow_shards(sharded.filter(overflows), directory.max_bytes)
        )
    return sharded.drop(hash_col, bucket_col)


def _shard_partition_id(bits: int) -> Column:
    """Partition by each shard's first ``bits`` bits, which balances well as shards evenly divide the hash space."""
    depth = F.least(F.col("depth"), F.lit(bits))
    partition_id = F.call_function(
        "shiftleft", _prefix(document_hash(), depth), bits - depth
    ).cast("int")
    return F.when(F.col("shard").contains("-"), F.hash("shard")).otherwise(partition_id)


def write_shards(
    docs: DataFrame, output_path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new folder, sorted by hash, and return the written rows.

    See ``assign_shards`` for the assignment rules. Empty input produces no shards.
    """
    directory = build_directory(docs, max_bytes)
    sharded = assign_shards(docs, directory)
    bits = max(directory.buckets - 1, 0).bit_length()
    ordered = sharded.repartitionById(
        1 << bits, _shard_partition_id(bits)
    ).sortWithinPartitions("shard", document_hash())
    ordered.write.partitionBy("shard").parquet(output_path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_path)
