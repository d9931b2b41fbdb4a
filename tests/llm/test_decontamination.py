import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightops.llm.cgk import WalkFamily, substring_edit_distance
from flightops.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

# The benchmark items and the documents that quote them are synthetic.
BENCHMARK_ITEMS = [
    generate_text(500 + i, length)
    for i, length in enumerate([5, 9, 14, 20, 20, 33, 47, 64])
]


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(table(spark, "item_id long, text string", rows))


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_symbol != symbol),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_edit_distance_matches_dynamic_programming_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_cgk_embeddings_realign_after_deletion():
    sequences = np.array(
        [np.arange(60), np.delete(np.arange(61), 5), np.arange(100, 160)]
    )
    embedded = WalkFamily.draw(60, 64).embed(sequences)
    assert (
        np.mean(sequences[0] == sequences[1]) < 0.1
        and np.mean(embedded[..., 0] == embedded[..., 1]) > 0.6
    )
    assert np.mean(embedded[..., 0] == embedded[..., 2]) < 0.05


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(1)
    rule = ContaminationRule()
    texts = []
    expected = set()
    for doc_id in range(800):
        item_words = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)].split()
        edited_words = list(item_words)
        for _ in range(rng.randint(0, rule.edits(len(item_words)) + 2)):
            position = rng.randrange(len(edited_words))
            edit_type = rng.randrange(3)
            edited_words[position : position + (edit_type > 0)] = ["changed"] * (
                edit_type < 2
            )
        prefix, suffix = (
            generate_text(seed, rng.choice([0, 20])).split()
            for seed in (doc_id, -doc_id - 0.5)
        )
        words = [*prefix, *edited_words, *suffix]
        texts.append(" ".join(words))
        for item_id, candidate in enumerate(map(str.split, BENCHMARK_ITEMS)):
            if len(set(candidate) & set(words)) > len(candidate) / 2:
                if (edits := reference_edit_distance(candidate, words)) <= rule.edits(
                    len(candidate)
                ):
                    expected.add((doc_id, item_id, edits))
    rows = find_benchmark_matches(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
    ).collect()
    actual = {(row.doc_id, *match) for row in rows for match in row.quotes}
    assert actual <= expected and len(actual) >= rule.recall * len(expected) > 400
    assert {match for match in expected if match[2] == 0} <= actual


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_500])
def test_handles_edge_case_items_and_documents(spark, block_bytes):
    long_item = generate_text(77, 300)
    words = BENCHMARK_ITEMS[3].split()
    items = [
        (1, BENCHMARK_ITEMS[3]),
        (1, BENCHMARK_ITEMS[3]),
        (None, BENCHMARK_ITEMS[2]),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "ka lo"),
    ]
    cases = {
        "“"
        + "—, ".join(word.replace("k", "K").replace("é", "É") for word in words)
        + "”": [(1, 0)],
        f"{generate_text(8, 40_000)} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[2]} {' '.join(words[1:])}": [
            (None, 0),
            (1, 0),
        ],
        " ".join(long_item.split()[110:250]): [(2, 0)],
        " ".join(words[:10]): [],
        " ".join(words[10:]): [],
        "ka lo": [],
    }
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]).coalesce(1)
    )
    rows = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, items), block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(cases) + len(EDGE_CASE_ROWS)
    assert all(list(map(tuple, row.quotes)) == cases.get(row.text, []) for row in rows)
    assert_conflicting_columns_preserved(rows)


def test_multi_block_benchmark_materializes_matches_without_text(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20)} {item}")
            for doc_id, item in enumerate(BENCHMARK_ITEMS)
        ]
        * 2,
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)), block_bytes=600
    )
    assert [
        list(map(tuple, row.quotes)) == [(row.doc_id, 0)]
        for row in matches_df.collect()
    ] == [True] * 2 * len(BENCHMARK_ITEMS)
    assert spark.read.parquet(*matches_df.inputFiles()).columns == ["digest", "quotes"]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, BENCHMARK_ITEMS[4]), (903, BENCHMARK_ITEMS[5])]
    ).withColumn("quotes", F.lit(7))
    assert_same_rows(
        drop_contaminated(
            docs_df, make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
        ),
        [(*row, 7) for row in EDGE_CASE_ROWS],
    )


def test_handles_empty_input(spark):
    assert (
        find_benchmark_matches(
            documents(spark, []), make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            documents(spark, [(1, BENCHMARK_ITEMS[0])]), make_benchmark_df(spark, [])
        )
        .first()
        .quotes
        == []
    )
