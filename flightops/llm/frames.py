"""DataFrame helpers that preserve the caller's other columns and avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.arrays import CHUNK_BYTES, iter_text_chunks

BROADCAST_ROWS = 1_000_000

# Spark keeps several off-heap copies of each Arrow batch, and by default a batch of texts is tens of megabytes.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks. Its input is always valid UTF-8 and non-null.

    As a side effect, sets the session's Arrow batch byte limit if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.make_valid_utf8(text_or_empty())
    )


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column."""
    name = unique_column_name(df)
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def join_as_struct(
    df: DataFrame, table: DataFrame, keys: Mapping[str, Column], how: str
) -> tuple[DataFrame, str]:
    """Join ``table`` as a single struct column, and return the result along with that column's name.

    ``keys`` maps join key columns of ``table`` to expressions over ``df``. The join is null-safe.
    """
    name = unique_column_name(df)
    conditions = [value.eqNullSafe(F.col(name)[key]) for key, value in keys.items()]
    return df.join(table.select(F.struct("*").alias(name)), conditions, how), name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows.

    This avoids shuffling the texts on the other side of the join. Larger DataFrames are returned unchanged.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def sample_by_hash(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Sample about ``rows`` rows by hashing ``keys``, so the result is independent of partitioning and row order."""
    return df.filter(
        F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(max(df.count(), 1))) < rows
    )
