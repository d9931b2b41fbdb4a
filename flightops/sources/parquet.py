"""Tables stored as plain Parquet directories, with idempotent writes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightops.session import MICRO_BATCH_SETTINGS, cached, short_tasks
from flightops.sources.leases import lease
from flightops.sources.storage import StoragePath
from flightops.sources.tables import UNPARTITIONED, BatchId, TableSpec

# A partition needs compaction if its file count exceeds its size divided by this many bytes, plus one.
SMALL_FILE_BYTES = 4 << 20

_PARALLEL_JOBS = 16


class WriteResult(NamedTuple):
    rows: int
    partitions: frozenset[int]


class ParquetTable:
    """A Parquet table stored at ``<warehouse>/<table name>``.

    Writes are rebalanced by partition, so a small partition gets one file and a large one is split
    across several tasks. Any number of streaming jobs may append during retention cleanup or
    compaction; all other writes assume exclusive access to their partitions.
    """

    def __init__(self, spark: SparkSession, warehouse: StoragePath, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = warehouse / spec.name
        self._schema_record = warehouse / f"_schemas/{spec.name}"
        self._warehouse = warehouse

    def exists(self) -> bool:
        return self._schema_record.exists() and self.folder.exists()

    def create_if_missing(self) -> None:
        """Create an empty table and record its schema, unless it already exists.

        Raises if the directory has a different schema or contains files that do not belong to
        this table, so that a mistyped location cannot overwrite unrelated data.
        """
        schema = f"{self.spec.schema.simpleString()} by {self.spec.partitioning.name}"
        if not self._schema_record.exists():
            if self.folder.glob("*"):
                raise FileExistsError(
                    f"{self.folder} holds files but is not a table of this warehouse"
                )
            with suppress(FileExistsError):
                self._schema_record.create_text(schema)
        if (stored_schema := self._schema_record.read_text()) != schema:
            raise ValueError(
                f"{self.folder} was created as {stored_schema}, not as {schema}"
            )
        self.folder.make_folder()

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read the table, optionally filtered to inclusive bounds on its date or timestamp partitioning column."""
        if since is None and until is None:
            return self._scan([self.folder])
        return self.spec.bounded(
            self.read_partitions(self.stored_partitions(since, until)), since, until
        )

    def stored_partitions(
        self, since: date | None = None, until: date | None = None
    ) -> set[int]:
        """List the partitions that have a directory, optionally pruned to those that overlap the bounds."""
        partitioning = self.spec.partitioning
        partition_values = (
            int(path.name.split("=")[1])
            for path in self.folder.glob(f"{partitioning.name}=*")
        )
        return {
            value
            for value in partition_values
            if partitioning.can_hold(value, since, until)
        }

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._scan(
            [path for path in map(self._partition, sorted(partitions)) if path.exists()]
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``: one per month, day, hour or bucket."""
        return {
            row[0]
            for row in df.select(self.spec.partitioning.of_rows()).distinct().collect()
        }

    def append(self, df: DataFrame) -> int:
        self.create_if_missing()
        return self._write(df, self.folder, "append").rows

    def append_batch(self, df: DataFrame, batch_id: BatchId) -> int:
        """Append a micro-batch exactly once, even if it is replayed after a restart.

        The batch is written to a staging directory, followed by a commit marker; its files are then
        moved into the table in parallel. A replay that finds the marker only moves the remaining files.
        """
        self.create_if_missing()
        staging_dir = self._warehouse / f"_staging/{self.spec.name}/{batch_id.stream}"
        commit_marker = staging_dir / f"_batch_{batch_id.number}"
        if commit_marker.exists():
            # Force evaluation: a streaming query only commits its state when the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            with short_tasks(df.sparkSession, MICRO_BATCH_SETTINGS):
                commit_marker.create_text(
                    str(self._write(df, staging_dir, "overwrite").rows)
                )
        for partition_dir in staging_dir.glob("*=*"):
            files = partition_dir.glob("part-*")
            with self._turn_at(partition_dir), ThreadPoolExecutor(
                _PARALLEL_JOBS
            ) as pool:
                list(
                    pool.map(
                        lambda file: file.move_to(
                            self.folder / file.relative_to(staging_dir)
                        ),
                        files,
                    )
                )
        return int(commit_marker.read_text())

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table with ``df``. Existing rows remain until the new ones are fully written."""
        return self.replace_partitions(df, self.stored_partitions()).rows

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that get no rows.

        Other partitions are left untouched. ``df`` may be read from this same table.
        """
        self.create_if_missing()
        result = self._write(df, self.folder, "overwrite", overwrite_scope="dynamic")
        empty_df = self.read_partitions([])
        stale_partitions = [
            value for value in set(partitions) - result.partitions if self._files(value)
        ]
        with ThreadPoolExecutor(_PARALLEL_JOBS) as pool:
            list(pool.map(lambda value: self._empty(value, empty_df), stale_partitions))
        return result

    def keep_only(self, condition: Column, partitions: Collection[int]) -> None:
        """Rewrite ``partitions``, keeping rows that match ``condition``. Streaming appends to them block until done."""
        with ExitStack() as leases:
            for partition_value in sorted(partitions):
                leases.enter_context(self._turn_at(self._partition(partition_value)))
            if partitions:
                self.replace_partitions(
                    self.read_partitions(partitions).filter(condition), partitions
                )

    def compact(self) -> set[int]:
        """Compact the partitions that have too many small files, and return their partition values."""
        fragmented_partitions = {
            value
            for value in self.stored_partitions()
            if len(self._files(value))
            > self._partition(value).size() // SMALL_FILE_BYTES + 1
        }
        self.keep_only(F.lit(True), fragmented_partitions)
        return fragmented_partitions

    def upsert(self, df: DataFrame, precedence: Sequence[str] = ()) -> None:
        """Insert or update by the table's key, rewriting only the partitions in which a row changes.

        For each key, the existing or incoming row with the highest ``precedence`` is kept (nulls
        rank lowest), and ties go to the incoming row. Repeating an upsert therefore writes nothing.
        """
        self.create_if_missing()
        key_cols = self.spec.key
        other_cols = [
            name for name in self.spec.columns if name not in (*key_cols, *precedence)
        ]
        values = F.struct(*precedence, *other_cols)
        is_new = F.col("is_new")
        deduped_df = (
            self.spec.conform(df)
            .groupBy(*key_cols)
            .agg(F.max(values).alias("winner"))
            .select(*key_cols, "winner.*")
        )
        with cached(deduped_df) as incoming_df:
            existing_df = self.read_partitions(
                self.partitions_of(incoming_df)
            ).withColumn("is_new", F.lit(False))
            merged_df = (
                existing_df.unionByName(incoming_df.withColumn("is_new", F.lit(True)))
                .groupBy(*key_cols)
                .agg(
                    F.max_by(values, F.struct(*precedence, is_new)).alias("winner"),
                    F.max(F.when(~is_new, values)).alias("before"),
                )
                .select(
                    *key_cols,
                    "winner.*",
                    F.col("winner").eqNullSafe(F.col("before")).alias("unchanged"),
                )
            )
            with cached(merged_df) as cached_df:
                if changed_partitions := self.partitions_of(
                    cached_df.filter(~F.col("unchanged"))
                ):
                    self.replace_partitions(
                        cached_df.filter(
                            self.spec.partitioning.of_rows().isin(
                                list(changed_partitions)
                            )
                        )
                    )

    def _scan(self, paths: Sequence[StoragePath]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(path.pattern for path in paths))

    def _partition(self, partition_value: int) -> StoragePath:
        return self.folder / f"{self.spec.partitioning.name}={partition_value}"

    def _files(self, partition_value: int) -> list[StoragePath]:
        return self._partition(partition_value).glob("part-*")

    def _turn_at(self, partition_dir: StoragePath) -> AbstractContextManager[None]:
        return lease(self._warehouse / f"_leases/{self.spec.name}/{partition_dir.name}")

    def _empty(self, partition_value: int, empty_df: DataFrame) -> None:
        """Truncate a partition. Uses a partitioned write because an unpartitioned one would leave an empty file."""
        partition_col = self.spec.partitioning.name
        writer = empty_df.withColumn(
            partition_col, F.lit(partition_value)
        ).write.option("partitionOverwriteMode", "static")
        writer.parquet(
            str(self._partition(partition_value)),
            "overwrite",
            partitionBy=partition_col,
        )

    def _write(
        self,
        df: DataFrame,
        path: StoragePath,
        mode: str,
        overwrite_scope: str = "static",
    ) -> WriteResult:
        partitioning = self.spec.partitioning
        observation = Observation()
        output_df = self.spec.conform(df).withColumn(
            partitioning.name, partitioning.of_rows()
        )
        # Keep tasks small, since each write task buffers its rows to sort them.
        # Use the DataFrame's session: a micro-batch is planned in its stream's session, not the table's.
        with short_tasks(df.sparkSession):
            (
                (
                    output_df
                    if partitioning == UNPARTITIONED
                    else output_df.hint("rebalance", partitioning.name)
                )
                .observe(
                    observation,
                    F.count("*").alias("rows"),
                    F.collect_set(partitioning.name).alias("partitions"),
                )
                .sortWithinPartitions(partitioning.name, *self.spec.sort_by)
                .write.option("partitionOverwriteMode", overwrite_scope)
                .parquet(str(path), mode, partitionBy=partitioning.name)
            )
        metrics = observation.get
        return WriteResult(metrics["rows"], frozenset(metrics["partitions"]))
