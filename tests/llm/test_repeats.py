import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightops.llm.arrays import to_bytes
from flightops.llm.repeats import remove_repeats
from flightops.llm.suffix_arrays import sort_suffixes
from tests.compare import assert_same_rows
from tests.faults import make_fail_once_df
from tests.llm.brute_force import brute_force_remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

SHARED_PASSAGES = [
    "a",
    "ab",
    "\0",
    *(generate_text(seed, seed) for seed in range(1, 9)),
]


def assert_matches_brute_force(docs_df, min_length, **options):
    rows = (
        remove_repeats(docs_df, min_length, **options)
        .withColumn("tie", F.xxhash64("doc_id", "text"))
        .collect()
    )
    sorted_keys = sorted(
        {(row.doc_id is None, row.doc_id or 0, row.tie, row.text or "") for row in rows}
    )
    expected = dict(
        zip(
            sorted_keys,
            brute_force_remove_repeats([key[-1] for key in sorted_keys], min_length),
        )
    )
    for row in rows:
        key = row.doc_id is None, row.doc_id or 0, row.tie, row.text or ""
        assert (list(map(tuple, row.removed)), row.kept) == expected[key], row.doc_id
    return rows


def make_texts_with_repeats(count):
    """Build (doc_id, text) rows from random slices of shared passages, unique text, and short repeating patterns."""
    rng = random.Random(3)
    passages = [generate_text(seed, 80) for seed in range(5)]

    def make_segment():
        start = rng.randrange(300)
        shared = rng.choice(passages)[
            start : start + rng.choice([60, 98, 99, 100, 101, 250])
        ]
        unique = generate_text(rng.random(), 9)
        periodic = rng.choice(["a", "ab", "é\0 "]) * rng.randrange(140)
        return rng.choice([shared, shared, unique, periodic])

    return [
        (
            rng.randrange(10**12),
            "".join(make_segment() for _ in range(rng.randrange(6))),
        )
        for _ in range(count)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(SHARED_PASSAGES)).map("".join)))
def test_sort_suffixes_matches_naive_sort(texts):
    suffixes = [
        text[start:]
        for text in map(str.encode, [*texts, "b"])
        for start in range(len(text))
    ]
    suffix_array = sort_suffixes(
        *to_bytes(pa.array([*texts, "b"])), np.arange(len(suffixes))
    )
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)


@pytest.mark.parametrize(
    "size, bucket_phrases", [(100, 4096), (100, 3), (17, 50), (1, 4096)]
)
def test_remove_repeats_matches_brute_force(spark, configure, size, bucket_phrases):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rows = assert_matches_brute_force(
        documents(spark, make_texts_with_repeats(300)),
        size,
        bucket_phrases=bucket_phrases,
    )
    assert len(rows) == 300 and sum(bool(row.removed) for row in rows) > 100


def test_min_length_is_inclusive_and_repeats_do_not_span_document_boundaries(spark):
    passage = generate_text(1, 60).encode("ascii", "ignore").decode()[:100]
    rows = [
        (1, passage[:50]),
        (2, passage[50:]),
        (3, passage),
        (4, f"[{passage[:99]}]"),
        (5, f"<{passage}>"),
    ]
    deduplicated_texts = {
        row.doc_id: row.kept.decode()
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert deduplicated_texts == dict(rows) | {5: "<>"}


def test_handles_edge_case_rows_with_task_retries(spark):
    input_rows = [
        *EDGE_CASE_ROWS,
        (907, EDGE_CASE_ROWS[-1][1][500:]),
        (908, "a" * 300_000),
        (None, generate_text(3, 50)),
        (904, generate_text(4, 50)),
    ]
    rows = assert_matches_brute_force(
        add_conflicting_columns(make_fail_once_df(documents(spark, input_rows))), 100
    )
    assert_same_rows([(row.doc_id, row.text) for row in rows], input_rows)
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
