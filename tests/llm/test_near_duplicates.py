import random

import numpy as np
import pyarrow as pa
import pytest

from flightops.llm import components, frames, prefix_filter
from flightops.llm.components import connected_components, contract_edges
from flightops.llm.minhash import CirculantMinHash, SimilarityConfig, iter_shingle_sets
from flightops.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.faults import make_fail_once_df
from tests.llm.brute_force import brute_force_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def make_near_duplicate_corpus():
    """Build variants above and below the similarity threshold, a chain of overlapping texts, and boilerplate-heavy texts."""
    rng, texts = random.Random(5), []
    for base_seed in range(6):
        for _ in range(25):
            words = generate_text(base_seed, 120).split()
            for position in rng.sample(range(120), rng.randrange(6)):
                words[position] = rng.choice(["ONE", "one", "two"])
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text(60, 60)} {generate_text(100 + seed // 2, rng.randint(4, 14))}"
        for seed in range(150)
    ]
    return list(zip(rng.sample(range(10**6), len(texts)), texts))


@pytest.mark.parametrize(
    "likeness, block",
    [(SimilarityConfig(), 100_000), (SimilarityConfig(words=3, percent=85), 1_000)],
)
def test_groups_match_brute_force(spark, monkeypatch, likeness, block):
    monkeypatch.setattr(prefix_filter, "BLOCK_SHINGLES", block)
    rows = make_near_duplicate_corpus()
    expected = brute_force_near_duplicates(rows, likeness)
    assert 50 < len({row[2] for row in expected}) < 250
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), likeness), expected
    )


def test_finds_sparse_matches_among_many_pairs_just_below_threshold(spark):
    rng = random.Random(6)
    base_words = generate_text(70, 100).split()
    config = SimilarityConfig(words=3, percent=85)
    rows = []
    for doc_id in range(700):
        edited_positions = rng.sample(range(5, 100, 5), 5)
        rows.append(
            (
                doc_id,
                " ".join(
                    "changed" if position in edited_positions else word
                    for position, word in enumerate(base_words)
                ),
            )
        )
    expected = brute_force_near_duplicates(rows, config)
    assert 10 < len({row[2] for row in expected}) < 600
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), config), expected
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_assigned_groups(spark):
    words = [f"w{i}" for i in range(60)]
    rows = list(
        enumerate(
            map(" ".join, (words[:22], words[:19], words[30:53], words[30:49])), 1
        )
    )
    rows += [
        (5, "a b"),
        (6, "A\tb\n"),
        (7, "b a"),
        (8, "a"),
        (9, generate_text(1, 40)),
        *EDGE_CASE_ROWS,
    ]
    config = SimilarityConfig(words=3, percent=85)
    actual = find_near_duplicate_groups(
        add_conflicting_columns(make_fail_once_df(documents(spark, rows))), config
    ).collect()
    assert_same_rows(actual, brute_force_near_duplicates(rows, config))
    assert {
        (2, 17, 1),
        (4, 17, 4),
        (6, 1, 5),
        (7, 1, 7),
        (901, 0, 901),
        (None, 38, 9),
    } <= set(map(tuple, actual))


def test_keeps_one_row_per_group_without_broadcast_join(spark, monkeypatch, configure):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = [
        (1_000 + i, generate_text(4, 40) + " more" * (i % 2)) for i in range(300)
    ]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                *duplicates,
                *EDGE_CASE_ROWS,
                EDGE_CASE_ROWS[0],
                (None, generate_text(5, 40)),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows([(row.doc_id, row.text) for row in rows], set(EDGE_CASE_ROWS))
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(900)]
    hasher = CirculantMinHash(width=1, bands=250, rows=8)
    left, right = map(
        hasher.signature,
        iter_shingle_sets(pa.array([" ".join(words[:750]), " ".join(words[150:])]), 1),
    )
    assert np.mean(left == right) == pytest.approx(600 / 900, abs=0.03)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    roots_df = connected_components(table(spark, "a long, b long", edges))
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
    assert_same_rows(roots_df, expected.items())


def test_edge_contraction_is_deterministic_when_retry_reorders_input(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 20)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    path = [(node + 1, node) for node in range(100)]
    orderings = path, random.Random(3).sample(path, len(path))
    first, retried = (
        contract_edges(
            table(spark, components.EDGE_SCHEMA, edges).coalesce(1)
        ).collect()
        for edges in orderings
    )
    assert first == retried and len({edge.root for edge in first}) > 1
