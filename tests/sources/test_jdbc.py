from dataclasses import replace
from unittest.mock import patch

import pytest

from flightops.sources import tables
from flightops.sources.jdbc import JdbcConnection, JdbcTable
from tests import build
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, make_failing_df, make_fail_once_df

EDGE_CASE_FLIGHTS = (
    *(dict(month=month) for month in (None, -1, 0, 1, 1, 4, 7, 12, 13)),
    dict(
        origin=None,
        depdelay=None,
        origincityname="Zürich " * 300,
        flightdate=build.make_date(40),
    ),
)


def test_read_partitioned_by_month_returns_each_row_once(database):
    table = database.table(tables.FLIGHTS)
    flights_df = build.flights(*EDGE_CASE_FLIGHTS)
    assert not table.exists()
    assert [
        table.replace(df) for df in (flights_df, make_fail_once_df(flights_df))
    ] == [len(EDGE_CASE_FLIGHTS)] * 2
    assert table.read().rdd.getNumPartitions() == 4
    assert_same_rows(table.read(), flights_df)


def test_appends_accumulate_and_date_filter_is_pushed_down(database):
    table = database.table(tables.FLIGHTS)
    table.create_if_missing()
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(build.flights(*EDGE_CASE_FLIGHTS))
        table.create_if_missing()
    filtered_df = table.read(since=build.make_date(1))
    assert (
        filtered_df.count() == 2
        and "*GreaterThanOrEqual(flightdate"
        in get_physical_plan(filtered_df, "formatted")
    )


def test_replace_preserves_existing_table_schema(database):
    wide_table = database.table(tables.AIRLINES)
    wide_table.replace(build.make_airlines_df(AA="Alpha Air"))
    database.table(replace(tables.AIRLINES, schema=tables.AIRLINES.schema[:1])).replace(
        build.make_airlines_df(BB="unused")
    )
    assert collect_rows(wide_table.read()) == [("BB", None)]


def test_bad_input_fails_before_table_is_truncated(database):
    table = database.table(tables.FLIGHTS)
    table.replace(build.flights({}))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(make_failing_df(build.flights({}, {})))
    assert table.read().count() == 1


def test_creates_one_index_per_live_table(spark, database):
    for spec in tables.LIVE_TABLES * 2:
        database.table(spec).create_if_missing()
    query = "SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex AND conglomeratename LIKE '%_ORDER'"
    indexes_df = (
        spark.read.format("jdbc")
        .options(url=database.connection.url, query=query)
        .load()
    )
    assert_same_rows(
        indexes_df, [("FLIGHTS_LIVE_ORDER",), ("LIVE_AIRLINE_STATS_ORDER",)]
    )


def test_sort_key_is_substituted_into_create_table_options(spark, database):
    connection = replace(
        database.connection, options={"createTableOptions": "ORDER BY ({sort_key})"}
    )
    with patch.object(JdbcTable, "_save") as mock_save:
        JdbcTable(spark, connection, tables.LIVE_AIRLINE_STATS).create_if_missing()
    assert mock_save.call_args.kwargs == {
        "createTableOptions": 'ORDER BY ("batch_time", "airline")'
    }


def test_connection_repr_hides_credentials():
    # Dummy credentials for this test.
    connection = JdbcConnection(
        "jdbc:example://host?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(connection)
