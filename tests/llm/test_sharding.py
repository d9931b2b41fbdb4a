from collections import Counter, defaultdict

import pytest

from flightops.llm import frames
from flightops.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_directory,
    document_hash,
    write_shards,
)
from tests.compare import assert_same_rows, list_data_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

ROWS = [(doc_id, generate_text(doc_id, 5 + doc_id % 60)) for doc_id in range(400)]


def collect_sharded_rows(docs_df, max_bytes):
    return (
        assign_shards(docs_df, build_directory(docs_df, max_bytes))
        .withColumn("hashed", document_hash())
        .collect()
    )


def reference_extendible_hashing(rows, max_bytes):
    """Assign shards by standard extendible hashing: insert rows one at a time, splitting buckets that overflow."""
    buckets = {"": []}
    for row in rows:
        bits = f"{row.hashed:0{HASH_BITS}b}"
        pending_prefixes = [
            next(prefix for prefix in buckets if bits.startswith(prefix))
        ]
        buckets[pending_prefixes[0]].append((bits, row))
        while pending_prefixes:
            prefix = pending_prefixes.pop()
            if (
                len(buckets[prefix]) > 1
                and sum(len(row.text.encode()) for _, row in buckets[prefix])
                > max_bytes
            ):
                entries = buckets.pop(prefix)
                for child_prefix in (prefix + "0", prefix + "1"):
                    buckets[child_prefix] = [
                        entry for entry in entries if entry[0].startswith(child_prefix)
                    ]
                    pending_prefixes.append(child_prefix)
    return {
        row.doc_id: "s" + prefix
        for prefix, entries in buckets.items()
        for _, row in entries
    }


@pytest.mark.parametrize("limit", [450, 5_000, 10**9])
def test_shards_match_reference_extendible_hashing(spark, limit):
    rows = collect_sharded_rows(documents(spark, ROWS), limit)
    assert {row.doc_id: row.shard for row in rows} == reference_extendible_hashing(
        rows, limit
    )
    assert len(rows) == len(ROWS) and all(
        row.depth == len(row.shard) - 1 for row in rows
    )


def test_adding_documents_only_splits_shards_without_broadcast_join(
    spark, monkeypatch, configure
):
    before = {
        row.doc_id: row.shard
        for row in collect_sharded_rows(documents(spark, ROWS[:300]), 5_000)
    }
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    after = {
        row.doc_id: row.shard
        for row in collect_sharded_rows(documents(spark, ROWS), 5_000)
    }
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_shards_respect_size_limit_with_edge_case_rows_and_hot_key(spark):
    input_rows = [*EDGE_CASE_ROWS, *[(7, "x" * 300)] * 100]
    rows = collect_sharded_rows(
        add_conflicting_columns(documents(spark, input_rows)), 1_000
    )
    assert_same_rows([(row.doc_id, row.text) for row in rows], input_rows)
    assert_conflicting_columns_preserved(rows)
    sizes_by_shard = defaultdict(list)
    for row in rows:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 1_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_overflow_shards_are_deterministic_when_retry_reorders_input(spark):
    rows = [(7, "x" * 300, [("crawl", i)]) for i in range(20)]
    input_dfs = (
        table(spark, "doc_id long, text string, tags map<string, int>", ordering)
        for ordering in (rows, rows[::-1])
    )
    first, retried = (
        {
            row.tags["crawl"]: row.shard
            for row in collect_sharded_rows(docs_df.coalesce(1), 1_000)
        }
        for docs_df in input_dfs
    )
    assert first == retried and len(set(first.values())) == 7


def test_writes_one_file_per_shard(spark, tmp_path):
    written_rows = write_shards(
        documents(spark, ROWS), str(tmp_path / "shards"), 20_000
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], ROWS)
    assert Counter(file.parent.name for file in list_data_files(tmp_path)) == {
        f"shard={row.shard}": 1 for row in written_rows
    }


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"))
        .select("shard")
        .collect()
        == []
    )
