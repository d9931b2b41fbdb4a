"""Brute-force reference implementations of the operators, shared across test modules."""

import re
from itertools import combinations

import numpy as np

from tests.llm.corpus import split_words


def brute_force_near_duplicates(rows, likeness):
    def build_shingles(words):
        return {
            tuple(words[start : start + likeness.words])
            for start in range(max(len(words) - likeness.words, 0) + 1)
        } - {()}

    shingle_sets = [build_shingles(split_words(text)) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= likeness.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged_cluster = clusters[left] | clusters[right]
            for index in merged_cluster:
                clusters[index] = merged_cluster
    cluster_doc_ids = [
        {rows[index][0] for index in cluster} - {None} for cluster in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, cluster_doc_ids)
    ]


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbor_ids = [
            index
            for index in np.argsort(-scores, kind="stable").tolist()
            if index != query_id
        ][:k]
        yield from (
            (query_id, rank, index, float(scores[index]))
            for rank, index in enumerate(neighbor_ids, 1)
        )


def brute_force_remove_repeats(texts, window_size):
    """Yield the removed duplicate spans and the remaining bytes of each text, in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes


def find_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
