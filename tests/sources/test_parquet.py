from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from flightops import schemas
from flightops.sources import tables
from flightops.sources.parquet import ParquetTable
from flightops.sources.storage import StoragePath
from flightops.sources.tables import BatchId
from tests import build
from tests.build import at, make_date
from tests.compare import assert_same_rows, list_data_files, collect_rows
from tests.faults import (
    INJECTED_FAILURE_MESSAGE,
    make_failing_df,
    make_fail_once_df,
    stopped_after,
)

JANUARY, FEBRUARY, MARCH = (
    dict(flightdate=date(2024, month, 1)) for month in (1, 2, 3)
)

parametrize_layouts = pytest.mark.parametrize(
    "spec",
    [tables.FLIGHTS, replace(tables.FLIGHTS, partitioning=tables.UNPARTITIONED)],
    ids=["monthly", "whole"],
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(tables.FLIGHTS)


def test_new_table_is_empty_with_expected_schema(table):
    assert not table.exists()
    table.create_if_missing()
    assert (
        table.exists()
        and table.read().schema == schemas.FLIGHT_SCHEMA
        and table.read().isEmpty()
    )


def test_refuses_to_overwrite_unrelated_directory_or_table(warehouse, table, tmp_path):
    unrelated_file = build.write_raw_csv(tmp_path / "warehouse/flights/keep.csv", {})
    with pytest.raises(FileExistsError):
        table.replace(build.flights({}))
    assert unrelated_file.exists()

    warehouse.table(tables.AIRLINES).create_if_missing()
    with pytest.raises(ValueError, match="was created as"):
        warehouse.table(replace(tables.FLIGHTS, name="airlines")).replace(
            build.flights({})
        )


def test_replace_removes_stale_partitions(table):
    table.replace(build.flights(JANUARY, FEBRUARY))
    replacement_df = build.flights(
        FEBRUARY,
        FEBRUARY,
        dict(flightdate=date(1, 1, 1)),
        dict(flightdate=date(9999, 12, 31)),
    )
    assert table.replace(replacement_df) == 4
    assert_same_rows(table.read(), replacement_df)
    assert table.replace(build.flights()) == 0
    assert table.read().isEmpty()


@parametrize_layouts
def test_failed_replace_preserves_existing_rows(warehouse, spec):
    table = warehouse.table(spec)
    table.replace(build.flights(JANUARY))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(make_failing_df(build.flights(JANUARY, MARCH)))
    assert_same_rows(table.read(), build.flights(JANUARY))


def test_task_retries_do_not_duplicate_or_miscount_rows(table):
    flights_df = build.flights(JANUARY, JANUARY, MARCH)
    assert table.replace(make_fail_once_df(flights_df)) == 3
    assert_same_rows(table.read(), flights_df)


@parametrize_layouts
def test_rows_are_written_in_sort_key_order(warehouse, spec):
    table = warehouse.table(spec)
    keys = [
        (make_date(0), "AAA", "ZZ"),
        (make_date(0), "BBB", "AA"),
        (make_date(0), "BBB", "BB"),
        (make_date(1), "AAA", "AA"),
    ]
    table.replace(
        build.flights(
            *(dict(zip(table.spec.sort_by, key)) for key in reversed(keys))
        ).coalesce(1)
    )
    (file,) = list_data_files(table.folder)
    assert [
        tuple(row.values())
        for row in pq.read_table(file, columns=list(table.spec.sort_by)).to_pylist()
    ] == keys


@pytest.mark.parametrize("write", [ParquetTable.replace, ParquetTable.upsert])
def test_large_partition_is_written_by_multiple_tasks(warehouse, configure, write):
    for size_key in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        configure({f"spark.sql.adaptive.{size_key}": "2k"})
    table = warehouse.table(tables.VOLUME)
    write(
        table,
        build.make_df(
            table.spec.schema,
            (dict(time=at(seconds=n), flights=n) for n in range(3_000)),
        ),
    )
    assert len(list_data_files(table.folder)) > 1


def test_unclustered_input_writes_one_file_per_small_partition(table):
    table.replace(
        build.flights(
            *(dict(flightdate=make_date(day)) for day in range(360))
        ).repartition(16)
    )
    assert len(list_data_files(table.folder)) == 12


def test_time_range_read_prunes_partitions(warehouse):
    table = warehouse.table(tables.FLIGHTS_LIVE)
    table.replace(
        build.live(
            *(dict(event_time=at(minutes)) for minutes in (-120, 0, 10, 20, 30, 120))
        )
    )
    for file in list_data_files(table.folder):
        if not file.parent.name.endswith("2026011612"):
            # Corrupt the file so that any attempt to read it fails.
            file.write_text("not Parquet")
    assert collect_rows(
        warehouse.read(table.spec, at(10), at(20)).select("event_time")
    ) == [(at(10),), (at(20),)]


def test_append_preserves_existing_rows(table):
    assert [table.append(build.flights(JANUARY)) for _ in range(2)] == [1, 1]
    assert table.read().count() == 2


def test_append_batch_is_idempotent_per_stream_and_batch_number(table):
    flights_df = build.flights(JANUARY, MARCH)
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 1),
    ):
        assert table.append_batch(flights_df, batch_id) == 2
    assert table.read().count() == 6


def test_append_batch_commits_all_files_of_large_batch(table, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    flights_df = build.flights(*[JANUARY] * 40, MARCH)
    assert (
        table.append_batch(flights_df, BatchId("a", 0))
        == len(list_data_files(table.folder))
        == 41
    )
    assert_same_rows(table.read(), flights_df)


def test_replay_completes_partially_committed_batch(table):
    flights_df = build.flights(JANUARY, FEBRUARY, MARCH)
    batch_id = BatchId("a", 0)
    with stopped_after(
        StoragePath, "move_to", lambda file, _: file.name.startswith("part-")
    ):
        table.append_batch(flights_df, batch_id)
    assert table.read().count() == 1
    assert table.append_batch(flights_df, batch_id) == 3
    assert_same_rows(table.read(), flights_df)


def test_upsert_rewrites_only_changed_partitions(warehouse):
    table = warehouse.table(tables.VOLUME)

    def upsert(counts):
        table.upsert(
            build.make_df(
                table.spec.schema,
                (dict(time=time, flights=n) for time, n in counts.items()),
            )
        )

    earlier_time = datetime(2026, 1, 1)
    upsert({earlier_time: 1})
    initial_files = list_data_files(table.folder)
    upsert({at(0): 5, at(1): 5})
    upsert({at(1): 2, at(2): 3})
    upsert({})
    assert dict(collect_rows(table.read())) == {
        earlier_time: 1,
        at(0): 5,
        at(1): 2,
        at(2): 3,
    }
    files = list_data_files(table.folder)
    assert initial_files <= files
    upsert({earlier_time: 1, at(1): 2})
    assert list_data_files(table.folder) == files


def test_reading_missing_table_raises_with_table_name(warehouse):
    with pytest.raises(FileNotFoundError, match="no table flights"):
        warehouse.read(tables.FLIGHTS)
