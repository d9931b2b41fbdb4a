"""Subword segmentation using a Viterbi search vectorised over words of the same length.

A unigram model selects the path with the highest total piece score. BPE scores are merge priorities, and summing
them would not reproduce the result of applying the merges. However, the BPE result is the only segmentation in
which every pair of adjacent pieces also remains unmerged when encoded in isolation. The same search therefore
finds it by allowing transitions only between such compatible pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from flightops.llm import arrays

NO_PIECE = -1

_MAX_CELLS_PER_BATCH = 1 << 17
_LEADING_BITS = 18
_MAX_BATCHED_WORD_LENGTH = 256
_PAIR_CACHE_BITS = 20
_UNKNOWN_PENALTY = 10.0


def _polynomial_hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value * int(arrays.HASH_BASE) + ord(character) + 1) % (1 << 64)
    return value


@dataclass(frozen=True)
class PieceIndex:
    """A sorted index from piece key to id. Each key is a polynomial hash, multiplied to mix its high bits."""

    keys: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, ids: Mapping[str, int]) -> PieceIndex:
        keys = (
            np.array([_polynomial_hash(piece) for piece in ids], np.uint64)
            * arrays.HASH_BASE
        )
        order = np.argsort(keys)
        return cls(keys[order], np.array(list(ids.values()), np.int32)[order])

    @cached_property
    def _firsts(self) -> np.ndarray:
        """The start offset of each leading-bits bucket, which lets most lookups skip the binary search."""
        bounds = np.arange(1 << _LEADING_BITS, dtype=np.uint64) << 64 - _LEADING_BITS
        return np.searchsorted(self.keys[:-1], bounds).astype(np.int32)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        query_keys = hashes.ravel() * arrays.HASH_BASE
        positions = self._firsts.take((query_keys >> 64 - _LEADING_BITS).view(np.int64))
        unresolved = np.flatnonzero(self.keys.take(positions) < query_keys)
        positions[unresolved] = np.searchsorted(self.keys[:-1], query_keys[unresolved])
        return np.where(
            self.keys.take(positions) == query_keys, self.ids.take(positions), NO_PIECE
        ).reshape(hashes.shape)


@dataclass(frozen=True)
class MergeHistory:
    """The BPE merges that build each piece: each merge's priority and the first and last symbols before it is applied."""

    pieces: PieceIndex
    scores: np.ndarray
    hashes: np.ndarray
    shifts: np.ndarray
    priorities: np.ndarray
    left_ends: np.ndarray
    right_ends: np.ndarray
    reachable: np.ndarray

    @classmethod
    def replay(
        cls, ids: Mapping[str, int], pieces: PieceIndex, scores: np.ndarray, unk_id: int
    ) -> MergeHistory:
        shape = len(scores), max(map(len, ids))
        hashes = arrays.mix64(np.arange(1, len(scores) + 1))
        shifts = np.ones(len(scores), np.uint64)
        priorities = np.full(shape, -np.inf, np.float32)
        reachable = np.arange(len(scores)) == unk_id
        left_ends = np.full(shape, unk_id, np.int32)
        right_ends = np.full(shape, unk_id, np.int32)
        priority_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            hashes[piece_id], shifts[piece_id] = _polynomial_hash(piece), pow(
                int(arrays.HASH_BASE), len(piece), 1 << 64
            )
            symbols = list(piece)
            for step in range(len(piece)):
                left_ends[piece_id, step] = ids.get(symbols[0], unk_id)
                right_ends[piece_id, step] = ids.get(symbols[-1], unk_id)
                pair_priorities = [
                    priority_by_piece.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                if (best_priority := max(pair_priorities, default=-np.inf)) == -np.inf:
                    break
                priorities[piece_id, step], index = (
                    best_priority,
                    pair_priorities.index(best_priority),
                )
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            reachable[piece_id] = len(symbols) == 1
        return cls(
            pieces, scores, hashes, shifts, priorities, left_ends, right_ends, reachable
        )

    def _replay_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by priority, leftmost first, and return True where none crosses the boundary."""
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active_pairs):
            left_priority = self.priorities[left, left_step]
            right_priority = self.priorities[right, right_step]
            left_symbol = self.right_ends[left, left_step]
            right_symbol = self.left_ends[right, right_step]
            cross_priority = self.scores[
                self.pieces.probe(
                    self.hashes[left_symbol] * self.shifts[right_symbol]
                    + self.hashes[right_symbol]
                )
            ]
            is_merged = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_compatible[active_pairs[is_merged]] = False
            is_active = ~is_merged & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            advance_left = left_priority >= right_priority
            state = (
                active_pairs,
                left,
                right,
                left_step + advance_left,
                right_step + ~advance_left,
            )
            active_pairs, left, right, left_step, right_step = (
                array[is_active] for array in state
            )
        return is_compatible

    @cached_property
    def _remembered(self) -> np.ndarray:
        """A direct-mapped cache of ``stay_apart`` results. Each entry packs the pair key with a one-bit result."""
        return np.full(1 << _PAIR_CACHE_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether applying BPE to each concatenated pair of pieces yields the same two pieces."""
        pair_keys = left.astype(np.int64) * len(self.scores) + right
        slots = (
            pair_keys.view(np.uint64) * arrays.HASH_BASE >> 64 - _PAIR_CACHE_BITS
        ).view(np.int64)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = self._remembered[slots[misses]] = pair_keys[
                misses
            ] << 1 | self._replay_pairs(left[misses], right[misses])
        return entries & 1 == 1


@dataclass(frozen=True)
class Segmenter:
    """Splits words into pieces. ``scores`` has one entry per id, plus a final entry for ``NO_PIECE``."""

    pieces: PieceIndex
    scores: np.ndarray
    longest: int
    unknown: int
    merges: MergeHistory | None

    @classmethod
    def of(
        cls, ids: Mapping[str, int], scores: np.ndarray, unk_id: int, by_merges: bool
    ) -> Segmenter:
        """Build a segmenter. ``ids`` maps the pieces that can occur in text to their ids; ``scores`` covers every id."""
        pieces = PieceIndex.of(ids)
        scores = np.append(scores, -np.inf)
        scores[unk_id] = scores[pieces.ids].min() - _UNKNOWN_PENALTY
        merges = MergeHistory.replay(ids, pieces, scores, unk_id) if by_merges else None
        edge_scores = (
            scores if merges is None else np.where(merges.reachable, 0.0, -np.inf)
        )
        return cls(pieces, edge_scores, max(map(len, ids)), unk_id, merges)

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of pieces ending at each character, longest first. ``words`` has one column per word."""
        max_piece_length = min(self.longest, len(words))
        lattice = np.full(
            (len(words), max_piece_length, words.shape[1]), NO_PIECE, np.int32
        )
        hashes = characters = words + np.uint64(1)
        for size in range(1, max_piece_length + 1):
            lattice[size - 1 :, -size] = self.pieces.probe(hashes)
            hashes = hashes[:-1] * arrays.HASH_BASE + characters[size:]
        lattice[:, -1][lattice[:, -1] == NO_PIECE] = self.unknown
        return lattice

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        length, num_words = words.shape
        columns = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_piece, backpointers = np.zeros((2, length + 1, num_words), np.int32)
        for end, candidates in enumerate(self._lattice(words), 1):
            candidates = candidates[-end:]
            min_start = end - len(candidates)
            path_scores = best_scores[min_start:end] + self.scores[candidates]
            if self.merges is not None:
                has_predecessor = path_scores > -np.inf
                has_predecessor[0] &= min_start > 0
                is_allowed = self.merges.stay_apart(
                    last_piece[min_start:end][has_predecessor],
                    candidates[has_predecessor],
                )
                path_scores[has_predecessor] = np.where(is_allowed, 0.0, -np.inf)
            best_index = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end], backpointers[end] = (
                path_scores[best_index, columns],
                candidates[best_index, columns],
                min_start + best_index,
            )

        piece_ids = np.full((length + 1, num_words), NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while ends.any():
            piece_ids[ends, columns] = last_piece[ends, columns]
            ends = backpointers[ends, columns]
        return piece_ids[1:]

    def _steps(self, word: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(start, end, id, score)`` for each candidate piece in a long word, ordered by end position."""
        for chunk_start in range(0, len(word), _MAX_CELLS_PER_BATCH):
            overlap = min(chunk_start, self.longest)
            lattice = self._lattice(
                word[chunk_start - overlap : chunk_start + _MAX_CELLS_PER_BATCH, None]
            )[overlap:, :, 0]
            rows, slots = np.nonzero(self.scores[lattice] > -np.inf)
            ends = chunk_start + rows + 1
            pieces = lattice[rows, slots]
            yield from zip(
                *map(
                    memoryview,
                    (
                        ends + slots - lattice.shape[1],
                        ends,
                        pieces,
                        self.scores[pieces],
                    ),
                )
            )

    def _best_path(self, word: np.ndarray) -> np.ndarray:
        """Run a scalar Viterbi search on a word too long to batch, where vectorising would process one value per step."""
        best_scores = memoryview(np.append(0.0, np.full(len(word), -np.inf)))
        last_piece, backpointers = map(
            memoryview, np.zeros((2, len(word) + 1), np.int32)
        )
        is_allowed = cache(
            lambda *pair: self.merges is None
            or self.merges.stay_apart(*np.array(pair)[:, None]).item()
        )
        for start, end, piece, score in self._steps(word):
            if best_scores[start] + score > best_scores[end] and (
                not start or is_allowed(last_piece[start], piece)
            ):
                best_scores[end], last_piece[end], backpointers[end] = (
                    best_scores[start] + score,
                    piece,
                    start,
                )
        piece_ids = np.full(len(word), NO_PIECE, np.int32)
        end = len(word)
        while end:
            piece_ids[end - 1], end = last_piece[end], backpointers[end]
        return piece_ids

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words and return the id of the piece ending at each code point, or ``NO_PIECE``."""
        piece_ids = np.empty(len(code_points), np.int32)
        lengths = np.diff(offsets)
        is_batchable = lengths <= _MAX_BATCHED_WORD_LENGTH
        for length in np.unique(lengths[is_batchable]).tolist():
            starts = offsets[:-1][lengths == length]
            batch_size = _MAX_CELLS_PER_BATCH // length
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                piece_ids[positions] = self._best_paths(code_points[positions])
        for word_slice in map(
            slice, offsets[:-1][~is_batchable], offsets[1:][~is_batchable]
        ):
            piece_ids[word_slice] = self._best_path(code_points[word_slice])
        return piece_ids
