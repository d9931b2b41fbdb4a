"""Locality-sensitive hashing (LSH) for edit distance using the CGK embedding.

A random walk scans a sequence from left to right. At each step it emits the current symbol, and a random bit
derived from the step and symbol decides whether it advances. Walks over two similar sequences diverge at an edit
and soon resynchronise, so a small edit distance maps to a small Hamming distance. Each LSH key hashes a sample of
the coordinates. Sequences that share any key from any walk are candidate matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flightops.llm import arrays

_COORDINATES_PER_KEY = 4
_KEYS_PER_WALK = 8
_WALK_COUNTS = (4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_NUM_TRIALS = 300


@dataclass(frozen=True)
class WalkFamily:
    """LSH family for fixed-length sequences: per-step hash multipliers (``coins``) and each key's ``sampled`` steps."""

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int) -> WalkFamily:
        """Generate a seeded random family. Walks advance every other step on average, so use ``2 * length`` steps."""
        rng = np.random.default_rng([length, num_walks])
        num_steps = 2 * length
        multipliers = (
            rng.integers(1 << 32, size=(num_steps, num_walks, 1), dtype=np.uint32) | 1
        )
        return cls(
            multipliers,
            rng.integers(
                num_steps, size=(_COORDINATES_PER_KEY, _KEYS_PER_WALK, num_walks)
            ),
        )

    @classmethod
    def reaching(cls, length: int, num_edits: int, min_recall: float) -> WalkFamily:
        """Return the smallest family that achieves ``min_recall`` on trials with ``num_edits`` random edits."""
        originals, edited = _generate_trials(length, num_edits)
        for num_walks in _WALK_COUNTS:
            family = cls.draw(length, num_walks)
            if (family.keys(originals) == family.keys(edited)).any(
                axis=0
            ).mean() >= min_recall:
                return family
        raise ValueError(
            f"no family finds {min_recall:.1%} of the sequences of {length} symbols after {num_edits} edits"
        )

    @property
    def cells(self) -> int:
        """Total number of embedding coordinates per sequence, across all walks."""
        return self.coins.size

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the hashed symbols with shape (steps, walks, sequences), zero-padded past the end of a sequence."""
        num_steps, num_walks, _ = self.coins.shape
        padded = np.zeros((len(sequences), num_steps), np.uint32)
        padded[:, : sequences.shape[1]] = arrays.mix64(sequences + 1) >> 32
        positions = np.tile(np.arange(len(sequences)) * num_steps, (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, len(sequences)), np.uint32)
        for symbols, multipliers in zip(embeddings, self.coins):
            padded.take(positions, out=symbols, mode="clip")
            positions += (symbols * multipliers) >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return the LSH keys as a matrix with one column per row of ``sequences``."""
        embeddings = self.embed(sequences)
        walk_indices = np.arange(self.coins.shape[1])
        keys = np.arange(1, _KEYS_PER_WALK * len(walk_indices) + 1, dtype=np.uint64)[
            :, None
        ]
        for step_indices in self.sampled:
            keys = keys * arrays.HASH_BASE + embeddings[
                step_indices, walk_indices
            ].reshape(len(keys), -1)
        return keys


def _generate_trials(length: int, num_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return random sequences and copies with insertions, deletions and substitutions, both cut to ``length``."""
    rng = np.random.default_rng([length, num_edits])
    originals = rng.integers(1 << 30, size=(_NUM_TRIALS, length + num_edits))
    edited = originals.tolist()
    edit_scripts = rng.integers(
        [length, 3, 1 << 30], size=(_NUM_TRIALS, num_edits, 3)
    ).tolist()
    for sequence, edit_script in zip(edited, edit_scripts):
        for position, edit_type, symbol in edit_script:
            sequence[position : position + (edit_type > 0)] = [symbol] * (edit_type < 2)
    return originals[:, :length], np.array([sequence[:length] for sequence in edited])


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' bit-vector algorithm)."""
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = masks.get(symbol, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos) ^ v_pos | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) & full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance
