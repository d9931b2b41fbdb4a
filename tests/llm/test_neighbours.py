import math

import numpy as np
import pytest

from flightops.llm.neighbours import (
    BLOCK_BYTES,
    InvertedIndex,
    PermutationIndex,
    block_count,
)
from tests.compare import assert_same_rows
from tests.llm.brute_force import brute_force_top_k
from tests.llm.corpus import table, add_conflicting_columns


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def test_inverted_index_matches_spearman_footrule_distance():
    rng = np.random.default_rng(1)
    num_pivots = 30
    prefix_length = 8
    permutations = np.array(
        [rng.permutation(num_pivots)[:prefix_length] for _ in range(50)]
    )
    ranks = np.full((len(permutations), num_pivots), prefix_length)
    np.put_along_axis(ranks, permutations, np.arange(prefix_length), axis=1)
    footrule = np.abs(ranks - ranks[0]).sum(axis=1)
    assert (
        prefix_length * (prefix_length + 1)
        - InvertedIndex(permutations, num_pivots).closeness(permutations[0])
        == footrule
    ).all()


@pytest.mark.parametrize("length_spread", [0.0, 0.5])
def test_recall_against_brute_force_on_random_vectors(spark, length_spread):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4_000, 64))
    vectors *= rng.lognormal(0, length_spread, (len(vectors), 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 40 = 0")
    neighbours = index.search(queries_df, 20).collect()
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            vectors, range(0, len(vectors), 40), 20
        )
    }
    recall = len(
        exact_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) / len(exact_pairs)
    assert len(neighbours) == len(exact_pairs) and recall >= 0.95
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12)
        for row in neighbours
    )
    assert index.recall(queries_df, 20) == pytest.approx(recall)


def test_breaks_ties_between_duplicate_vectors_by_lowest_id_across_blocks(spark):
    vectors = np.random.default_rng(3).standard_normal((240, 8))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = PermutationIndex.build(embeddings_df, pivots=64, prefix=16).search(
        embeddings_df, 5, block_bytes=4_800
    )
    assert_same_rows(neighbours_df, brute_force_top_k(vectors, range(240), 5))


def test_saved_index_supports_upserts(spark, tmp_path):
    vectors = np.random.default_rng(4).standard_normal((90, 8))
    rows = list(enumerate(vectors.tolist()))
    original_index = PermutationIndex.build(
        make_embeddings_df(spark, [*rows[:60], (60, [9.0] * 8)]), pivots=64, prefix=16
    )
    original_index.save(str(tmp_path / "index"))
    loaded_index = PermutationIndex.load(spark, str(tmp_path / "index"))
    assert loaded_index.prefix == original_index.prefix and np.array_equal(
        loaded_index.pivots, original_index.pivots
    )
    neighbours_df = loaded_index.updated(make_embeddings_df(spark, rows[60:])).search(
        make_embeddings_df(spark, rows), 5
    )
    assert_same_rows(neighbours_df, brute_force_top_k(vectors, range(90), 5))


def test_block_count_plateaus_until_blocks_reach_byte_limit():
    assert [
        block_count(num_rows, 1_024) for num_rows in (0, 10_000, 100_000, 500_000)
    ] == [1, 3, 16, 16]
    assert block_count(1 << 30, 1_024) * BLOCK_BYTES == 1 << 40


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [3.0, 1.0]),
        (3, [1.0, 9.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -5.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -5.0),
    ]
    assert_same_rows(
        PermutationIndex.build(embeddings_df).search(embeddings_df, 20), expected
    )


def test_handles_empty_input(spark):
    index = PermutationIndex.build(make_embeddings_df(spark, []))
    assert index.search(make_embeddings_df(spark, [(1, [1.0])]), 20).collect() == []
    assert (
        index.updated(make_embeddings_df(spark, [(1, [1.0, 2.0])])).entries.count() == 1
    )
