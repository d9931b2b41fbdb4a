"""JDBC-backed tables for serving data to dashboards and BI tools."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.functions.clock import resolve_timestamp
from flightops.schemas import STRING
from flightops.session import cached
from flightops.sources.tables import BatchId, TableSpec


@dataclass(frozen=True)
class RangeSplit:
    """Options for a parallel read over ``parts`` connections, range-partitioned on a numeric column.

    The bounds only set the partition stride: out-of-range rows and nulls are still read exactly once.
    """

    column: str
    lower: int
    upper: int
    parts: int


MONTH_RANGES = RangeSplit("month", lower=1, upper=12, parts=4)

_SORT_KEY = "{sort_key}"


@dataclass(frozen=True)
class JdbcConnection:
    """Connection settings. ``options`` (user, password, createTableOptions, etc.) pass through to Spark's JDBC source.

    ``writers`` caps the number of concurrent write connections, and ``batch_rows`` is the insert
    batch size. Streaming jobs make small, frequent writes, so they have separate limits.

    New tables get an index, with indexed string columns created as VARCHAR(``indexed_text_length``). For
    databases that use a sort key instead, put the ``{sort_key}`` placeholder in createTableOptions and it
    is replaced with each table's sort columns: ``ENGINE = MergeTree ORDER BY ({sort_key})``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = 50_000
    writers: int = 2
    stream_batch_rows: int = 5_000
    stream_writers: int = 1
    indexed_text_length: int = 700


class JdbcTable:
    """A database table accessed over JDBC.

    JDBC writes are not transactional across tasks, so a retried task or a replayed micro-batch can
    insert duplicate rows. For batch loads, the row count check detects this.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: JdbcConnection,
        spec: TableSpec,
        split: RangeSplit | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._connection = connection
        self._split = split
        self._options = {
            **connection.options,
            "url": connection.url,
            "dbtable": spec.name,
        }
        self._known_to_exist = False

    def exists(self) -> bool:
        """Return whether the database is reachable and the table exists."""
        try:
            return bool(
                self.spark.read.format("jdbc").options(**self._options).load().columns
            )
        except (Py4JJavaError, PySparkException):
            return False

    def create_if_missing(self) -> None:
        """Create an empty table with its sort key or index if it does not exist."""
        if not (self._known_to_exist or self.exists()):
            self._create()
        self._known_to_exist = True

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read the table, optionally filtered to an inclusive range on its date or timestamp column."""
        reader = self.spark.read.format("jdbc").options(**self._options)
        if split := self._split:
            reader = reader.options(
                partitionColumn=split.column,
                lowerBound=split.lower,
                upperBound=split.upper,
                numPartitions=split.parts,
            )
        return self.spec.bounded(self.spec.conform(reader.load()), since, until)

    def append(self, rows: DataFrame) -> int:
        return self._insert(
            rows, "append", self._connection.batch_rows, self._connection.writers
        )

    def append_batch(self, rows: DataFrame, batch_id: BatchId) -> int:
        """Append a micro-batch with at-least-once semantics."""
        connection = self._connection
        return self._insert(
            rows, "append", connection.stream_batch_rows, connection.stream_writers
        )

    def replace(self, rows: DataFrame) -> int:
        """Truncate the table, preserving its definition, and load ``rows``."""
        return self._insert(
            rows, "overwrite", self._connection.batch_rows, self._connection.writers
        )

    def expire(self, cutoff: datetime) -> int:
        """Delete rows with a timestamp at or before ``cutoff`` in the database and return the deleted row count."""
        instant = (
            self._java("java.time.OffsetDateTime")
            .parse(resolve_timestamp(cutoff).isoformat())
            .toInstant()
        )
        statement = f"DELETE FROM {self.spec.name} WHERE {self._quoted(self.spec.partitioning.column)} <= ?"
        return self._execute(
            statement, getattr(self._java("java.sql.Timestamp"), "from")(instant)
        )

    def _create(self) -> None:
        spec = self.spec
        table_options = self._options.get("createTableOptions", "")
        index_columns = () if _SORT_KEY in table_options else spec.indexed
        options = {
            "createTableOptions": table_options.replace(
                _SORT_KEY, self._quoted(*spec.sort_by)
            )
        }
        if string_columns := [
            name for name in index_columns if spec.schema[name].dataType == STRING
        ]:
            length = self._connection.indexed_text_length
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR({length})" for name in string_columns
            )
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in spec.schema
        ]
        self._save(self.spark.range(0).select(*null_columns), "ignore", **options)
        if index_columns:
            self._execute(
                f"CREATE INDEX {spec.name}_order ON {spec.name} ({self._quoted(*index_columns)})"
            )

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, class_name)

    def _dialect(self) -> JavaObject:
        return self._java("org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._connection.url
        )

    def _quoted(self, *columns: str) -> str:
        return ", ".join(map(self._dialect().quoteIdentifier, columns))

    def _execute(self, statement: str, *params: JavaObject) -> int:
        """Execute a statement that Spark's JDBC source has no API for, using Spark's own connection factory."""
        scala_options = self._java(
            "org.apache.spark.api.python.PythonUtils"
        ).toScalaMap({key: str(value) for key, value in self._options.items()})
        options = self._java(
            "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(scala_options)
        with (
            closing(
                self._dialect().createConnectionFactory(options).apply(-1)
            ) as connection,
            closing(connection.prepareStatement(statement)) as prepared_statement,
        ):
            for index, value in enumerate(params, 1):
                prepared_statement.setObject(index, value)
            return prepared_statement.executeUpdate()

    def _insert(
        self, rows: DataFrame, mode: str, batch_size: int, num_writers: int
    ) -> int:
        self.create_if_missing()
        rows = self.spec.conform(rows)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*self.spec.sort_by)
        # Materialize the rows at full parallelism first, so that only the inserts are coalesced to
        # ``num_writers`` partitions and invalid input fails before the table is truncated.
        with cached(rows):
            row_count = rows.count()
            self._save(
                rows,
                mode,
                truncate=True,
                batchsize=batch_size,
                numPartitions=num_writers,
            )
        return row_count

    def _save(self, rows: DataFrame, mode: str, **options: object) -> None:
        rows.write.format("jdbc").options(**self._options).options(**options).mode(
            mode
        ).save()
