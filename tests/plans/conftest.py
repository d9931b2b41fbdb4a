"""Dataset fixtures: the sample tables with duplicates, nulls and skew, and empty tables with the same schemas."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from flightops.sources import tables

# Non-nullable columns of each input table.
NON_NULL_COLUMNS = {
    "raw_flights": {"source_file"},
    "flights": {"flightdate", "cancelled", "cancellationcode", "diverted"},
    "flight_events": {"record_id", "received_at"},
    "flights_live": set(
        "event_time flight_date airline route cancelled cancellation_code delay_category".split()
    ),
    "live_airline_stats": set(tables.LIVE_AIRLINE_STATS.columns),
    "predictions": set(),
    "outlook_requests": {"request_id", "origin", "dest", "block"},
    "timed_flights": {"flight_id", "cancelled", "diverted"},
}
ID_COLUMNS = {"record_id", "request_id", "flight_id"}


def _add_duplicates_nulls_and_skew(
    table: pa.Table, non_null_columns: set[str]
) -> pa.Table:
    """Return ``table`` shuffled, with added duplicates, rows with nulls, and one hot row making up 25% of the result."""
    rng = np.random.default_rng(7)
    row_count = len(table)
    duplicates = table.take(rng.integers(row_count, size=row_count // 10))
    columns_with_nulls = {
        name: (
            column
            if name in non_null_columns
            else pc.if_else(rng.random(len(column)) < 0.3, None, column)
        )
        for name, column in zip(duplicates.column_names, duplicates.columns)
    }
    skewed_rows = table.take(np.full(row_count * 2 // 5, row_count // 2))
    combined = pa.concat_tables(
        [table, duplicates, pa.table(columns_with_nulls, table.schema), skewed_rows]
    )
    combined = combined.take(rng.permutation(len(combined)))
    first_field = combined.schema[0]
    return (
        combined.set_column(0, first_field, pa.array(range(len(combined))))
        if first_field.name in ID_COLUMNS
        else combined
    )


@pytest.fixture(scope="session")
def rough(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        pq.write_table(
            _add_duplicates_nulls_and_skew(
                pq.read_table(f"{sample}/{name}.parquet"), non_null_columns
            ),
            data_dir / f"{name}.parquet",
        )
    pq.write_table(
        pq.read_table(f"{sample}/airlines.parquet"), data_dir / "airlines.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (*NON_NULL_COLUMNS, "airlines"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
