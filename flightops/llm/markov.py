"""Score tokens by the log-likelihood ratio of two character Markov models: random strings vs. ordinary identifiers."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm import arrays

# Token characters, grouped by class. An extra OOV symbol represents any other character and start-of-token padding.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_OOV_SYMBOL = len(_ALPHABET)
_NUM_SYMBOLS = _OOV_SYMBOL + 1
_COUNTS_SHAPE = (2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
_BYTE_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(byte)) % _NUM_SYMBOLS for byte in range(256)]
)
_SYMBOL_TO_CHAR_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [*map(len, _CHAR_CLASSES), 1]
)
IS_TOKEN_BYTE = _BYTE_TO_SYMBOL != _OOV_SYMBOL

# Each order is smoothed toward the next lower one with pseudo-counts and a fixed, count-independent backoff weight.
# Without the fixed weight, a large sample in one language would make the words of any other look random.
_PSEUDO_COUNTS = 20.0
_BACKOFF_WEIGHT = 0.5

# Give every character class transition a minimum share, so that no single transition can dominate a token's score.
_MIN_CHAR_CLASS_SHARE = 0.02


def _encode_trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each character of each token, along with the two preceding characters, as one integer."""
    symbols = trigrams = _BYTE_TO_SYMBOL[data]
    for weight in (_NUM_SYMBOLS, _NUM_SYMBOLS**2):
        symbols = np.roll(symbols, 1)
        symbols[offsets[offsets < len(data)]] = _OOV_SYMBOL
        trigrams = trigrams + weight * symbols
    return trigrams


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(np.prod(_COUNTS_SHAPE), np.int64)
    for batch in batches:
        data, offsets = arrays.to_bytes(batch["token"])
        labels = batch["random"].to_numpy(zero_copy_only=False)[
            arrays.offsets_to_segment_ids(offsets)
        ]
        counts += np.bincount(
            labels * _NUM_SYMBOLS**3 + _encode_trigrams(data, offsets),
            minlength=len(counts),
        )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch(dict(cell=nonzero_cells, uses=counts[nonzero_cells]))


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(char | previous two chars), interpolated with P(char | previous char) and P(class | previous class)."""
    one_hot = np.eye(len(_CHAR_CLASSES) + 1)[_SYMBOL_TO_CHAR_CLASS]
    class_counts = one_hot.T @ counts.sum(axis=0) @ one_hot + 1
    class_counts += _MIN_CHAR_CLASS_SHARE * class_counts.sum(axis=1, keepdims=True)
    probs = (
        one_hot
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / one_hot.sum(axis=0))
        @ one_hot.T
    )
    for ngram_counts in (counts.sum(axis=0), counts):
        smoothed = (ngram_counts + _PSEUDO_COUNTS * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _PSEUDO_COUNTS
        )
        probs = (1 - _BACKOFF_WEIGHT) * smoothed + _BACKOFF_WEIGHT * probs
    return probs


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary, in nats) of each trigram's last character given the first two."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train on ``token, random`` rows, skipping those with a null. With no training rows, every token scores 0."""
        partial_counts = (
            samples.select("token", "random")
            .dropna()
            .mapInArrow(_count_trigrams, "cell long, uses long")
        )
        cells, totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses")).toArrow().columns
        )
        counts = np.zeros(np.prod(_COUNTS_SHAPE))
        counts[cells.to_numpy()] = totals.to_numpy()
        ordinary_probs, random_probs = map(
            _interpolate_probabilities, counts.reshape(_COUNTS_SHAPE)
        )
        return cls(np.log(random_probs / ordinary_probs).astype(np.float32).ravel())

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's log-likelihood ratio, which is positive if the token looks random.

        Trigrams are deduplicated per token, so separator lines and repeated characters do not score high just by length.
        """
        keys = np.sort(
            arrays.offsets_to_segment_ids(offsets) * _NUM_SYMBOLS**3
            + _encode_trigrams(data, offsets)
        )
        token_indices, trigrams = np.divmod(
            keys[arrays.change_mask(keys)], _NUM_SYMBOLS**3
        )
        return np.bincount(token_indices, self.log_ratios[trigrams], len(offsets) - 1)
