import pytest
from flightops.jobs.incremental import run_monthly_update
from flightops.sources import tables
from tests.build import write_raw_csv
from tests.compare import assert_same_rows, list_data_files

ROWS_BY_FILE = {
    "2024_1": [
        dict(depdelay=1),
        dict(depdelay=2, flight_number="7"),
        dict(depdelay=3, flight_number=""),
    ],
    "2024_2": [
        *[dict(depdelay=4, nasdelay=9)] * 2,
        dict(depdelay=5, flight_number=""),
        dict(depdelay=6, origin="NEW"),
    ],
    "2024_10": [dict(depdelay=7, flightdate="2024-10-01", weatherdelay=3)],
}


@pytest.fixture
def deliver(tmp_path, warehouse):
    for name, rows in ROWS_BY_FILE.items():
        write_raw_csv(tmp_path / name / f"{name}.csv", *rows)
    return lambda name: run_monthly_update(str(tmp_path / name), warehouse)


def test_large_month_partition_is_sorted_by_multiple_tasks(
    warehouse, configure, tmp_path
):
    # Each stored file counts as at least 4 MB, so these 20 files simulate an 80 MB month partition.
    configure(
        {"spark.sql.files.maxRecordsPerFile": 100, "spark.sql.files.minPartitionNum": 1}
    )
    for size_key in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        configure({f"spark.sql.adaptive.{size_key}": "2k"})
    write_raw_csv(
        tmp_path / "new/2024_1.csv",
        *(dict(flight_number=i, depdelay=i) for i in range(2_000)),
    )

    assert run_monthly_update(str(tmp_path / "new"), warehouse) == {202401}

    flights_table = warehouse.table(tables.FLIGHTS)
    assert (
        len({file.name.split("-")[1] for file in list_data_files(flights_table.folder)})
        > 1
    )
    assert_same_rows(
        flights_table.read().select("depdelay"), [(float(i),) for i in range(2_000)]
    )
    assert warehouse.spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
