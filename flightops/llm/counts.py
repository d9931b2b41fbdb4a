"""Count corpus items (words or byte strings) and aggregate lookup table values per document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm import arrays
from flightops.llm.frames import map_texts, text_or_empty
from flightops.session import materialize

MAX_FREQUENT_ITEMS = 250_000
_MAX_PENDING_COUNTS = 1_000_000

# Maps texts to a flat array of their items and per-text offsets.
ItemExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class ItemTable:
    """A materialised lookup table of ``item, uses, log10_p, known`` and the function that extracts items from text."""

    itemize: ItemExtractor
    rows: DataFrame


def _count_partition(
    batches: Iterable[pa.RecordBatch], itemize: ItemExtractor
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("item", use_threads=False)
        sums = groups.aggregate([("uses", "sum"), ("count", "sum")])
        return sums.select(["item", "uses_sum", "count_sum"]).rename_columns(
            ["item", "uses", "count"]
        )

    pending: list[pa.Table] = []
    for batch in batches:
        for is_training in (True, False):
            for texts in arrays.iter_text_chunks(
                batch["text"].filter(pc.equal(batch["training"], is_training))
            ):
                items, counts = pc.value_counts(itemize(texts)[0]).flatten()
                pending.append(
                    pa.table(
                        dict(
                            item=items,
                            uses=counts,
                            count=counts.to_numpy() * is_training,
                        )
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    pending = [merge_counts(pending)]
                    if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                        yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def count_items(
    docs: DataFrame, is_training: Column, itemize: ItemExtractor, item_type: str
) -> DataFrame:
    """Count occurrences of each ``item`` in all documents (``uses``) and in the training documents (``count``)."""
    texts = docs.select(
        F.make_valid_utf8(text_or_empty()).alias("text"), is_training.alias("training")
    )
    schema = f"item {item_type}, uses long, count long"
    partial_counts = texts.mapInArrow(
        partial(_count_partition, itemize=itemize), schema
    )
    return partial_counts.groupBy("item").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _collect_frequent_items(items_df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent items, using a histogram to find the cutoff without a sort."""
    bucket_col = F.floor(F.log2("uses") * 4)
    cumulative_count = 0
    for bucket, num_items in sorted(
        items_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_count += num_items
        if cumulative_count > limit:
            items_df = items_df.filter(bucket_col > bucket)
            break
    return (
        items_df.filter(F.octet_length(F.col("item").cast("string")) <= 64)
        .select("item", "log10_p", "known")
        .toArrow()
    )


def _sum_frequent_items(
    texts: pa.Array, itemize: ItemExtractor, frequent: pa.Table
) -> pa.Array:
    items, offsets = itemize(texts)
    indices = arrays.lookup_indices(items, frequent["item"].combine_chunks())
    rare_positions = np.flatnonzero(indices == len(frequent))
    return arrays.to_struct_array(
        items=np.diff(offsets),
        known=arrays.segment_sums(
            np.append(frequent["known"].to_numpy(), False)[indices], offsets
        ),
        log10_p=arrays.segment_sums(
            np.append(frequent["log10_p"].to_numpy(), 0.0)[indices], offsets
        ),
        rare=arrays.to_list_array(
            items.take(rare_positions), np.searchsorted(rare_positions, offsets)
        ),
    )


def sum_per_document(
    docs: DataFrame,
    passthrough: Column,
    tables: Mapping[str, ItemTable],
    max_frequent_items: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Return one row per row of ``docs``, with a struct of ``items, known, log10_p`` totals under each table's name.

    The ``passthrough`` column is returned as ``carried``. Up to ``max_frequent_items`` of each table's most frequent
    short items are shipped to every task and summed map-side. The rest are joined, so the result is exact and
    hot keys do not skew the join.
    """
    sum_cols = []
    for name, table in tables.items():
        item_type = table.rows.schema["item"].dataType.simpleString()
        sum_fn = partial(
            _sum_frequent_items,
            itemize=table.itemize,
            frequent=_collect_frequent_items(table.rows, max_frequent_items),
        )
        sum_type = f"struct<items: long, known: long, log10_p: double, rare: array<{item_type}>>"
        sum_cols.append(map_texts(sum_fn, sum_type).alias(name))
    indexed_df = docs.select(passthrough.alias("carried"), *sum_cols).withColumn(
        "row", F.monotonically_increasing_id()
    )
    result = partial_sums = materialize(indexed_df, "sums")

    for name, table in tables.items():
        rare_items = partial_sums.select(
            "row", F.explode(f"{name}.rare").alias("item")
        ).join(table.rows, "item")
        rare_sums = rare_items.groupBy("row").agg(
            F.count_if("known").alias("known"), F.sum("log10_p").alias("log10_p")
        )
        totals = [
            (F.col(name)[field] + F.coalesce(field, F.lit(0))).alias(field)
            for field in ("known", "log10_p")
        ]
        result = result.join(rare_sums, "row", "left").withColumn(
            name, F.struct(f"{name}.items", *totals)
        )
        result = result.drop("known", "log10_p")
    return result.drop("row")
