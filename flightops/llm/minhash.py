"""Word shingling, Jaccard similarity thresholds, and circulant MinHash with LSH banding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from flightops.llm import arrays

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, bands: array<long>>"

Sizes = TypeVar("Sizes", Column, np.ndarray)

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Match texts whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    LSH banding misses a pair exactly at the threshold with probability ``miss_rate``, and closer pairs far less often.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 50 <= self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "words must be positive, percent from 50 to 100 and miss_rate between 0 and 1"
            )

    def holds(self, overlap: Sizes, left_size: Sizes, right_size: Sizes) -> Sizes:
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words, offsets = arrays.spaced_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    hashes = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for position in range(width):
        shingles = (
            shingles * arrays.HASH_BASE + hashes[position : position + len(shingles)]
        )
    shingles = arrays.mix64(shingles).view(np.int64)
    for row, length in enumerate(np.diff(offsets).tolist()):
        start = offsets[row] + row * (width - 1)
        row_shingles = np.sort(
            shingles[start : start + max(length - width + 1, min(length, 1))]
        )
        yield row_shingles[arrays.change_mask(row_shingles)]


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    sets = list(iter_shingle_sets(texts, width))
    return arrays.to_list_array(
        np.concatenate(sets),
        arrays.lengths_to_offsets(np.array([len(s) for s in sets])),
    )


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with two permutations: the first shuffles the shingles, the second is circularly shifted for each hash."""

    width: int
    bands: int
    rows: int
    seed: int = 0

    @classmethod
    def reaching(cls, likeness: SimilarityConfig, rows: int = 6) -> CirculantMinHash:
        """Create a hasher with enough bands to miss a pair at the threshold with probability at most ``miss_rate``."""
        p_band_miss = 1 - (likeness.percent / 100) ** rows
        return cls(
            likeness.words,
            math.ceil(math.log(likeness.miss_rate, p_band_miss)) if p_band_miss else 1,
            rows,
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and each element's value under every shift of the circulant permutation."""
        rng = np.random.RandomState(self.seed)
        initial, circulant = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        num_hashes = self.bands * self.rows
        return initial, sliding_window_view(
            np.concatenate([circulant, circulant[: num_hashes - 1]]), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial, shifts = self._permutations
        positions = initial[shingles & _UNIVERSE_SIZE - 1]
        min_hashes = np.full(shifts.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size and 128-bit digest of each text's shingle set, plus one LSH bucket id per band."""
        sets = list(iter_shingle_sets(texts, self.width))
        signatures = np.array([self.signature(s) for s in sets], np.uint64).reshape(
            -1, self.rows, self.bands
        )
        buckets = arrays.mix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            buckets = arrays.mix64(buckets + signatures[:, row])
        return arrays.to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(
                [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()
            ),
            bands=arrays.to_list_array(
                buckets.view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
            ),
        )
