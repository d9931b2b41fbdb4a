"""Detect benchmark contamination: exact or approximate matches of benchmark items in documents.

Texts are tokenized into words (lowercased runs of letters and digits). Each document window with the length of an
item is hashed with the random walks in ``cgk``, and each collision is verified by exact edit distance. A bigram
prefilter skips windows that share too few bigrams with the items to be within the edit threshold.

The benchmark is the query set and is sent to tasks in size-bounded blocks. The first block is matched inline during
the document scan. For the remaining blocks only the matches are materialized, then merged back in a single join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm import arrays
from flightops.llm.cgk import WalkFamily, substring_edit_distance
from flightops.llm.frames import (
    join_as_struct,
    map_texts,
    unique_column_name,
    text_or_empty,
)
from flightops.session import materialize

BLOCK_BYTES = 4 << 20

# CGK walks diverge as edits accumulate, so longer items are split into equal parts of at most this many words.
MAX_PART_WORDS = 64

_MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"
_BIGRAM_TABLE_BITS = 21
_MAX_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class ContaminationRule:
    """Matching thresholds: up to ``edit_rate`` word edits per word, for items of at least ``min_words`` words.

    Shorter items occur in clean text by chance. Exact matches are always found; the number of walks is chosen
    to achieve the target ``recall`` for matches at the maximum allowed edit distance.
    """

    edit_rate: float = 0.2
    recall: float = 0.98
    min_words: int = 5

    def edits(self, num_words: int) -> int:
        return math.floor(self.edit_rate * num_words + 1e-9)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent words to a slot in the bigram table."""
    bigrams = words[..., :-1].astype(np.uint64) << 32 | words[..., 1:].astype(np.uint64)
    return (bigrams * arrays.HASH_BASE >> 64 - _BIGRAM_TABLE_BITS).view(np.int64)


@dataclass(frozen=True)
class _LengthGroup:
    """Benchmark items (or item parts) of equal length. ``words`` has one row per entry in ``item_ids``."""

    item_ids: list[int | None]
    words: np.ndarray
    edits: int
    family: WalkFamily

    def _keys(
        self, windows: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash keys of the given rows and each key's row index, in size-bounded batches."""
        for batch in np.array_split(
            rows, len(rows) * self.family.cells // _MAX_CELLS_PER_BATCH + 1
        ):
            keys = self.family.keys(windows[batch])
            yield keys.ravel(), np.tile(batch, len(keys))

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        keys, items = map(
            np.concatenate,
            zip(*self._keys(self.words, np.arange(len(self.words), dtype=np.int32))),
        )
        order = np.argsort(keys)
        return keys[order], items[order]

    def possible_starts(self, bigram_positions: np.ndarray) -> np.ndarray:
        """Return start positions of windows near enough matching bigrams. One edit breaks at most two bigrams."""
        length = self.words.shape[1]
        min_bigrams = length - 1 - 2 * self.edits
        last_pos = bigram_positions[min_bigrams - 1 :]
        first_pos = bigram_positions[: len(last_pos)]
        dense = last_pos - first_pos <= length + self.edits - 2
        lows, highs = arrays.merge_spans(
            last_pos[dense] + 2 - length - self.edits, first_pos[dense] + self.edits + 1
        )
        return arrays.concat_ranges(lows, highs - lows)

    def collisions(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the distinct ``item << 32 | start`` values where the window at ``start`` collides with the item."""
        table_keys, table_items = self._table
        candidates = []
        for keys, window_starts in self._keys(
            sliding_window_view(words, self.words.shape[1]), starts
        ):
            lows = np.searchsorted(table_keys, keys)
            hits = np.flatnonzero(table_keys.take(lows, mode="clip") == keys)
            counts = np.searchsorted(table_keys, keys[hits], "right") - lows[hits]
            items = table_items[arrays.concat_ranges(lows[hits], counts)].astype(
                np.int64
            )
            candidates.append(
                np.unique(items << 32 | np.repeat(window_starts[hits], counts))
            )
        return np.concatenate(candidates)

    def quotes(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(row, item_id, edits)`` for each verified match. Overlapping collisions are verified together."""
        hits = self.collisions(words, starts)
        lows, highs = arrays.merge_spans(
            hits - 2 * self.edits, hits + self.words.shape[1] + 2 * self.edits
        )
        for item, low, high in zip(
            (lows >> 32).tolist(),
            (lows & 0xFFFFFFFF).tolist(),
            (highs & 0xFFFFFFFF).tolist(),
        ):
            first_row, last_row = np.searchsorted(
                offsets[1:-1], [low, high - 1], "right"
            )
            for row in range(first_row, last_row + 1):
                span = words[max(low, offsets[row]) : min(high, offsets[row + 1])]
                if (
                    edits := substring_edit_distance(
                        self.words[item].tolist(), span.tolist()
                    )
                ) <= self.edits:
                    yield row, self.item_ids[item], edits


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items encoded as indices into ``vocabulary``. Hash tables are built lazily on the executors."""

    vocabulary: pa.Array
    by_length: dict[int, _LengthGroup]

    @classmethod
    def of(
        cls, items: pa.Table, rule: ContaminationRule, families: dict[int, WalkFamily]
    ) -> _BenchmarkBlock:
        """Build a block from ``items``. ``families`` caches the walk family for each length across blocks."""
        words, offsets = arrays.tokenize_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        parts_by_length = defaultdict(list)
        for item_id, item in zip(
            items["item_id"].to_pylist(),
            np.split(encoded.indices.to_numpy(), offsets[1:-1]),
        ):
            if len(item) >= rule.min_words:
                for part in np.array_split(item, math.ceil(len(item) / MAX_PART_WORDS)):
                    parts_by_length[len(part)].append((item_id, part))
        by_length = {}
        for length, parts in parts_by_length.items():
            if length not in families:
                families[length] = WalkFamily.reaching(
                    length, rule.edits(length), rule.recall
                )
            item_ids, rows = zip(*parts)
            by_length[length] = _LengthGroup(
                list(item_ids), np.array(rows), rule.edits(length), families[length]
            )
        return cls(encoded.dictionary, by_length)

    @cached_property
    def _lengths_with_pair(self) -> np.ndarray:
        """Map each bigram slot to a bitmask of the lengths of items with a bigram in that slot."""
        table = np.zeros(1 << _BIGRAM_TABLE_BITS, np.uint64)
        for length, group in self.by_length.items():
            table[_hash_bigrams(group.words)] |= np.uint64(1 << length - 1)
        return table

    def search(self, texts: pa.Array) -> pa.Array:
        words, offsets = arrays.tokenize_words(texts)
        # Pad with out-of-vocabulary words so that every window stays in bounds.
        padding = 3 * MAX_PART_WORDS
        oov_id = len(self.vocabulary)
        words = np.pad(
            arrays.lookup_indices(words, self.vocabulary),
            padding,
            constant_values=oov_id,
        )
        positions = np.flatnonzero((words[:-1] != oov_id) & (words[1:] != oov_id))
        length_masks = self._lengths_with_pair[_hash_bigrams(words)[positions]]
        positions = positions[length_masks > 0]
        length_masks = length_masks[length_masks > 0]

        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for length, group in self.by_length.items():
            starts = group.possible_starts(
                positions[length_masks & np.uint64(1 << length - 1) > 0]
            )
            for row, *match in (
                group.quotes(words, offsets + padding, starts) if len(starts) else ()
            ):
                matches[row].append(tuple(match))
        return pa.array(
            matches, pa.list_(pa.struct(dict(item_id=pa.int64(), edits=pa.int32())))
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    num_blocks = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    families: dict[int, WalkFamily] = {}
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield _BenchmarkBlock.of(block.toArrow(), rule, families)


def _append_block_matches(
    docs: DataFrame, column: str, texts: DataFrame, blocks: Iterator[_BenchmarkBlock]
) -> DataFrame:
    """Append matches from ``blocks`` to ``column``. Matches depend only on the text, so its digest is the join key."""
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    match_dfs = []
    for block in blocks:
        hits = texts.withColumn("quotes", map_texts(block.search, _MATCHES_TYPE))
        match_dfs.append(
            materialize(
                hits.select(digest.alias("digest"), F.explode("quotes").alias("quote")),
                "quotes",
            )
        )
    if not match_dfs:
        return docs
    matches_by_text = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(F.collect_set("quote").alias("quotes"))
    )
    joined, struct_col = join_as_struct(
        docs, materialize(matches_by_text, "quotes"), {"digest": digest}, "left"
    )
    return joined.withColumn(
        column, F.coalesce(F.concat(column, F.col(struct_col)["quotes"]), column)
    ).drop(struct_col)


def _best_match_per_item(matches: Column) -> Column:
    """Keep the first match for each item in a sorted array, which is the one with the fewest edits."""
    ids = matches["item_id"]
    return F.filter(
        matches,
        lambda match, i: (i == 0) | ~match["item_id"].eqNullSafe(F.get(ids, i - 1)),
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
    column: str = "quotes",
) -> DataFrame:
    """Add ``column`` with the ``item_id`` and minimum ``edits`` of each matched benchmark item, sorted by id.

    An item longer than ``MAX_PART_WORDS`` words matches if any of its parts does. Null and empty texts never
    match. Each document row is evaluated independently of its id; items that share an id (including null) are
    reported as one. The documents are scanned once per ``block_bytes`` of benchmark data.
    """
    if not 0 <= rule.edit_rate <= 0.3 or rule.min_words < 2:
        raise ValueError(
            "edit_rate must be between 0 and 0.3, and min_words at least 2"
        )
    blocks = _iter_benchmark_blocks(benchmark, rule, block_bytes)
    annotated = docs.withColumn(column, map_texts(next(blocks).search, _MATCHES_TYPE))
    annotated = _append_block_matches(annotated, column, docs.select("text"), blocks)
    return annotated.withColumn(column, F.sort_array(column)).withColumn(
        column, _best_match_per_item(F.col(column))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows for which ``find_benchmark_matches`` finds no match, preserving the input schema."""
    match_col = unique_column_name(docs)
    return (
        find_benchmark_matches(docs, benchmark, rule, column=match_col)
        .filter(F.size(match_col) == 0)
        .drop(match_col)
    )
