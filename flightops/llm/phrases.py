"""Executor-side steps of prefix-free parsing; see ``repeats`` for the overall algorithm.

A *window* is a substring of the minimum repeat length, and its *anchor* is the minimum rolling hash inside it.
A trigger fires where the anchor leaves the window or a smaller hash enters it. A *phrase* covers the windows
from one trigger to the next, so each window belongs to one phrase and equal windows have equal anchors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from flightops.llm import arrays
from flightops.llm.suffix_arrays import rolling_hashes, sort_suffixes

PARSE_SCHEMA = (
    "role int, variant long, anchor long, phrase long, doc long, start int, size int"
)
ENTRY_SCHEMA = "bucket long, doc long, variant long, start int, phrase binary, suffixes array<short>"
SPAN_SCHEMA = "doc long, variant long, start int, size int"

# Task-local role of a phrase: the only one with its anchor; the first of several with that anchor;
# any other of those; or a duplicate of an earlier phrase, in which case all its windows are repeats.
SOLE, FIRST_OF_MANY, ONE_OF_MANY, REPEAT = range(4)

_STEP_BYTES = 1 << 16
_PHRASE_BATCH_SIZE = 1 << 19
_START_BITS = 32


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _iter_phrases(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[list[np.ndarray]]:
    """Yield the row indices, starts, ends and anchors of all phrases in bounded batches.

    Phrases are also split at text and chunk boundaries, which does not change any window's anchor.
    """
    width = 1 << max((window // 3).bit_length() - 1, 0)
    boundaries = np.union1d(offsets, offsets - window + 1)
    num_windows = len(data) - window + 1
    buffer, count = [], 0
    for low in range(0, num_windows, _STEP_BYTES):
        high = min(low + _STEP_BYTES, num_windows)
        hashes = rolling_hashes(data[low : high + window - 1], width)
        anchors = _sliding_minima(hashes, window - width + 1)
        is_trigger = np.ones(high - low, bool)
        is_trigger[1:] = (hashes[: high - low - 1] <= anchors[1:]) | (
            anchors[1:] < anchors[:-1]
        )
        is_trigger[
            boundaries[slice(*np.searchsorted(boundaries, [low, high]))] - low
        ] = True
        starts = np.flatnonzero(is_trigger) + low
        ends = np.append(starts[1:], high) + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[rows + 1]
        buffer.append(
            [
                column[in_bounds]
                for column in (rows, starts, ends, anchors[starts - low])
            ]
        )
        count += len(starts)
        if count >= _PHRASE_BATCH_SIZE or high == num_windows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, count = [], 0


class _CorpusPositions:
    """Maps byte offsets in a batch's documents to positions in corpus order. Duplicate rows share positions."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        keys = np.column_stack([batch["doc"].to_numpy(), batch["variant"].to_numpy()])
        self._keys, self._ranks = np.unique(keys, axis=0, return_inverse=True)

    def of(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (self._ranks[rows] << _START_BITS) + starts

    def spans(self, positions: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        ranks, starts = np.divmod(positions, 1 << _START_BITS)
        docs = self._keys[ranks, 0]
        variants = self._keys[ranks, 1]
        return dict(
            doc=docs,
            variant=variants,
            start=starts.astype(np.int32),
            size=(ends - positions).astype(np.int32),
        )


def _build_parse_batch(
    roles: np.ndarray, anchors: np.ndarray, phrases: np.ndarray, spans: dict
) -> pa.RecordBatch:
    columns = dict(
        role=roles.astype(np.int32),
        anchor=anchors.view(np.int64),
        phrase=phrases.view(np.int64),
        **spans,
    )
    return pa.record_batch(columns).select(
        [field.split()[0] for field in PARSE_SCHEMA.split(",")]
    )


def parse(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Parse ``doc, variant, text`` rows into phrases, marking locally detectable repeats before the shuffle."""
    for batch in batches:
        data, offsets = arrays.to_bytes(batch["text"])
        text, corpus = memoryview(data), _CorpusPositions(batch)
        for rows, starts, ends, anchors in _iter_phrases(data, offsets, window):
            digests = (
                xxhash.xxh3_64_intdigest(text[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            )
            phrases = np.fromiter(digests, np.uint64, len(starts))
            positions = corpus.of(rows, starts - offsets[rows])
            order, ends = (
                np.lexsort((positions, phrases, anchors)),
                positions + ends - starts,
            )
            anchors, phrases, positions, ends = (
                anchors[order],
                phrases[order],
                positions[order],
                ends[order],
            )
            is_first = arrays.change_mask(anchors, phrases)

            is_repeat = positions > positions[is_first][np.cumsum(is_first) - 1]
            repeats = corpus.spans(
                *arrays.merge_spans(positions[is_repeat], ends[is_repeat])
            )
            # Known repeats only pass through the shuffle, so give them a synthetic anchor to avoid skew.
            salts = arrays.mix64(repeats["doc"] ^ repeats["variant"]) + repeats[
                "start"
            ].astype(np.uint64)
            yield _build_parse_batch(
                np.full(len(salts), REPEAT), salts, np.zeros_like(salts), repeats
            )

            is_new_anchor = arrays.change_mask(anchors[is_first])
            roles = np.where(
                is_new_anchor,
                np.where(np.roll(is_new_anchor, -1), SOLE, FIRST_OF_MANY),
                ONE_OF_MANY,
            )
            spans = corpus.spans(positions[is_first], ends[is_first])
            yield _build_parse_batch(roles, anchors[is_first], phrases[is_first], spans)


def _partition_suffixes(
    phrase: bytes, window: int, num_partitions: int
) -> dict[int, Iterable[int]]:
    """Hash-partition the phrase's window offsets by window content into sub-buckets of the anchor's bucket."""
    offsets = range(len(phrase) - window + 1)
    if num_partitions == 1:
        return {0: offsets}
    partitions = defaultdict(list)
    for offset in offsets:
        partitions[
            xxhash.xxh3_64_intdigest(phrase[offset : offset + window]) % num_partitions
        ].append(offset)
    return partitions


def dictionary_entries(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the phrases listed in ``wanted`` from each text and assign them to buckets."""
    types = dict(
        bucket=pa.int64(), doc=pa.int64(), variant=pa.int64(), start=pa.int32()
    )
    schema = pa.schema(types | dict(phrase=pa.binary(), suffixes=pa.list_(pa.int16())))
    previous_key = None
    for batch in batches:
        for chunk in arrays.chunk_slices(
            np.diff(arrays.to_bytes(batch["text"])[1]), arrays.CHUNK_BYTES
        ):
            entries = []
            for row in batch[chunk].to_pylist():
                key = row["doc"], row["variant"]
                for span in row["wanted"] if key != previous_key else ():
                    phrase = row["text"][span["start"] : span["start"] + span["size"]]
                    for partition, suffixes in _partition_suffixes(
                        phrase, window, span["parts"]
                    ).items():
                        entries.append(
                            (
                                span["anchor"] ^ partition,
                                *key,
                                span["start"],
                                phrase,
                                list(suffixes),
                            )
                        )
                previous_key = key
            if entries:
                yield pa.record_batch(
                    [list(column) for column in zip(*entries)], schema=schema
                )


def repeated_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield spans for all but the earliest occurrence of each window."""
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        data, offsets = arrays.to_bytes(batch["phrase"])
        rows = arrays.offsets_to_segment_ids(
            arrays.lengths_to_offsets(batch["suffixes"].value_lengths().to_numpy())
        )
        suffix_starts = batch["suffixes"].flatten().to_numpy()
        order = sort_suffixes(data, offsets, offsets[rows] + suffix_starts)
        rows = rows[order]
        suffix_starts = suffix_starts[order]
        corpus = _CorpusPositions(batch)
        is_run_start = arrays.change_mask(
            sliding_window_view(data, window)[offsets[rows] + suffix_starts]
            .view(f"S{window}")
            .ravel()
        )
        positions = corpus.of(rows, batch["start"].to_numpy()[rows] + suffix_starts)
        repeats = positions[
            positions
            > np.minimum.reduceat(positions, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]
        ]
        yield pa.record_batch(
            corpus.spans(*arrays.merge_spans(repeats, repeats + window))
        )


def cut_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Remove each text's sorted spans, returning the merged ``removed`` ranges and the ``kept`` bytes."""
    removed, kept = [], []
    for text, spans in zip(texts, found):
        text, runs = text.as_py(), []
        for span in spans.as_py() or ():
            start, end = span["start"], span["start"] + span["size"]
            if runs and start <= runs[-1][1]:
                runs[-1] = runs[-1][0], max(end, runs[-1][1])
            else:
                runs.append((start, end))
        bounds = [0, *(bound for run in runs for bound in run), len(text)]
        removed.append(runs)
        kept.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    run_type = pa.struct(dict(start=pa.int32(), end=pa.int32()))
    return arrays.to_struct_array(
        removed=pa.array(removed, pa.list_(run_type)), kept=pa.array(kept, pa.binary())
    )
