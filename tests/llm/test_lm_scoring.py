import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flightops.llm.context_tree import END, START
from flightops.llm.lm_scoring import score_texts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def iter_bit_contexts(text, depth):
    """Yield (preceding bits of the byte, context, bit) for each bit of the text. Contexts list the most recent byte first."""
    data = bytes([START] * depth) + ascii_lower(text).encode() + bytes([END])
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Return the context-tree weighting (CTW) probability of (context, bit) events as an exact fraction."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_score(text, training_texts, depth):
    trees = defaultdict(list)
    for bit_prefix, *event in (
        entry
        for training_text in training_texts
        for entry in iter_bit_contexts(training_text, depth)
    ):
        trees[bit_prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*trees[bit_prefix], event])
            / weighted_probability(trees[bit_prefix])
        )
        for bit_prefix, *event in iter_bit_contexts(text, depth)
    )


def reference_unigram_rows(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in [*split_words(text), None]
    )
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), score


@pytest.mark.parametrize("depth, frequent_items", [(2, 1000), (4, 8)])
def test_scores_match_reference_regardless_of_frequent_item_limit(
    spark, configure, depth, frequent_items
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [
        "abab abab abac",
        "Abé abab",
        "cab cab cab",
        "",
        "abab cab",
        "zürich!",
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    scores_df = score_texts(
        docs_df, F.col("doc_id") < 4, depth=depth, frequent_items=frequent_items
    )
    unigram_rows = reference_unigram_rows(
        list(enumerate(texts)), lambda doc_id: doc_id < 4
    )
    expected = [
        (*row, reference_score(texts[row[0]], texts[:4], depth)) for row in unigram_rows
    ]
    assert_same_rows(scores_df.drop("bits_per_byte"), expected)


def test_scores_edge_case_rows_and_ranks_held_out_text_above_noise(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(11, 200)),
        (2, generate_text(11, 200)[::-1]),
    ]
    scored_rows = score_texts(
        add_conflicting_columns(documents(spark, rows)),
        F.col("doc_id") > 2,
        ["doc_id", *CONFLICTING_COLUMNS],
    ).collect()
    unigram_rows = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored_rows
    ]
    assert_same_rows(
        unigram_rows, reference_unigram_rows(rows, lambda doc_id: (doc_id or 0) > 2)
    )
    assert_conflicting_columns_preserved(scored_rows)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert (
        bits_per_byte[1] < 2.5
        and bits_per_byte[2] > 2 * bits_per_byte[1]
        and all(-math.inf < row.score < 0 for row in scored_rows)
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(documents(spark, [(1, "two words")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_handles_empty_input(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
