"""Warehouses: collections of tables stored in a Parquet directory or a SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightops.session import new_work_dir
from flightops.sources import tables
from flightops.sources.jdbc import MONTH_RANGES, JdbcConnection, JdbcTable, RangeSplit
from flightops.sources.parquet import ParquetTable
from flightops.sources.storage import StoragePath
from flightops.sources.tables import TableSpec


class ParquetWarehouse:
    """A root directory with one Parquet subdirectory per table."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self.root = StoragePath(spark, location)

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, self.root, spec)

    def locate(self, spec: TableSpec) -> StoragePath:
        """Return the table's directory, falling back to an export named ``<table>.parquet``."""
        for path in (self.root / spec.name, self.root / f"{spec.name}.parquet"):
            if path.exists():
                return path
        raise FileNotFoundError(f"no table {spec.name} in {self.root}")

    def has(self, spec: TableSpec) -> bool:
        return bool(self.root.glob(f"{spec.name}{{,.parquet}}"))

    def read(
        self, spec: TableSpec, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        table = self.table(spec)
        if table.exists():
            return table.read(since, until)
        export_df = self.spark.read.schema(spec.schema).parquet(
            self.locate(spec).pattern
        )
        return spec.bounded(export_df, since, until).select(*spec.columns)


class JdbcWarehouse:
    """A SQL database. The fact table is read in parallel, partitioned by ``fact_split``."""

    def __init__(
        self,
        spark: SparkSession,
        connection: JdbcConnection,
        fact_split: RangeSplit = MONTH_RANGES,
    ):
        self.spark = spark
        self.connection = connection
        self.fact_split = fact_split

    def table(self, spec: TableSpec) -> JdbcTable:
        return JdbcTable(
            self.spark,
            self.connection,
            spec,
            self.fact_split if spec == tables.FLIGHTS else None,
        )

    def has(self, spec: TableSpec) -> bool:
        return self.table(spec).exists()

    def read(
        self, spec: TableSpec, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        return self.table(spec).read(since, until)


Warehouse = ParquetWarehouse | JdbcWarehouse
Table = ParquetTable | JdbcTable

# A warehouse instance, or the directory path or ``jdbc:`` URL of one.
WarehouseSource = str | Warehouse


def open_warehouse(
    spark: SparkSession,
    location: WarehouseSource,
    jdbc_options: Mapping[str, str] | None = None,
) -> Warehouse:
    """Open the warehouse at a directory or ``jdbc:`` URL. A warehouse instance is returned unchanged."""
    if isinstance(location, Warehouse):
        return location
    if str(location).startswith("jdbc:"):
        return JdbcWarehouse(spark, JdbcConnection(location, jdbc_options or {}))
    return ParquetWarehouse(spark, location)


def read_table(
    spark: SparkSession,
    location: WarehouseSource,
    spec: TableSpec,
    since: date | None = None,
) -> DataFrame:
    """Read a table. If ``since`` is given, partitions before that date or timestamp are pruned."""
    return open_warehouse(spark, location).read(spec, since)


def create_temp_warehouse(spark: SparkSession, purpose: str) -> ParquetWarehouse:
    """Create an empty warehouse in the cluster's shared working directory."""
    return ParquetWarehouse(spark, new_work_dir(spark, purpose))
