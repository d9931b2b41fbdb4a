"""Suffix sorting for highly repetitive text using prefix-free parsing (Boucher et al., 2019).

A trigger is a short string whose rolling hash is below a threshold. A phrase spans from the start of one trigger
to the end of the next, so the phrase suffixes longer than a trigger form a prefix-free set. Two text suffixes
therefore either differ within their phrase suffixes, which are ordered by the dictionary's suffix array, or
compare like the phrases that follow, which are ordered by the parse's suffix array. Repeated phrases are
deduplicated in the dictionary and sorted only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from flightops.llm import arrays

TRIGGER_BYTES = 4
TRIGGER_SPACING = 16


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each ``width``-byte window by doubling. ``width`` must be a power of two."""
    hashes = (data + np.uint64(1)) * arrays.HASH_BASE
    window_size = 1
    while window_size < width:
        hashes = (
            hashes[:-window_size]
            * np.uint64(pow(int(arrays.HASH_BASE), window_size, 1 << 64))
            + hashes[window_size:]
        )
        window_size *= 2
    return hashes


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences by prefix doubling.

    Suffixes do not cross sequence boundaries. Ranks are positive, and equal suffixes have the same rank.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    num_classes = 0
    while True:
        while (bits := int(ranks.max()).bit_length()) < 32:
            ranks = ranks << bits | np.where(
                suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), 0
            )
            prefix_length *= 2
        unique_ranks, ranks = np.unique(ranks, return_inverse=True)
        ranks += 1
        if len(unique_ranks) == num_classes or prefix_length >= suffix_lengths.max():
            return ranks
        num_classes = len(unique_ranks)


def _parse_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the phrase start offsets and the dictionary-encoded phrases. Phrases do not cross text boundaries."""
    triggers = np.flatnonzero(
        rolling_hashes(data, TRIGGER_BYTES) < (1 << 64) // TRIGGER_SPACING
    )
    within_text = (
        triggers + TRIGGER_BYTES <= offsets[np.searchsorted(offsets, triggers, "right")]
    )
    starts = np.union1d(triggers[within_text], offsets[offsets < len(data)])
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    lengths = (
        np.minimum(np.append(starts[1:], len(data)) + TRIGGER_BYTES, text_ends) - starts
    )
    phrases = arrays.from_bytes(
        data[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
    )
    return starts, phrases.view(pa.large_binary()).dictionary_encode()


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the permutation that lexicographically sorts the suffixes at ``positions`` in the concatenated texts."""
    starts, phrases = _parse_phrases(data, offsets)
    dictionary, entry_starts = arrays.to_bytes(phrases.dictionary)
    dictionary_offsets = entry_starts[phrases.indices.to_numpy()]
    dictionary_ranks = suffix_ranks(dictionary, entry_starts)
    parse_ranks = suffix_ranks(
        dictionary_ranks[dictionary_offsets], np.searchsorted(starts, offsets)
    )

    phrase_indices = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_offsets[phrase_indices] + positions - starts[phrase_indices]
    ]
    # The secondary sort key is arbitrary for a text's last phrase, but there it only breaks ties between equal suffixes.
    return np.argsort(
        phrase_suffix_ranks << 32 | parse_ranks.take(phrase_indices + 1, mode="clip")
    )
