"""Topics of flight events as unkeyed JSON messages, backed by Kafka or by a directory that emulates it.

Subscribing returns a stream of ``record_id``, ``received_at`` and ``value``, regardless of the transport.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flightops import schemas
from flightops.session import read_stream_with_small_splits
from flightops.sources.storage import NO_FILE_AGE_LIMIT_OPTIONS, StoragePath
from flightops.sources.tables import FLIGHT_EVENTS
from flightops.sources.warehouse import (
    ParquetWarehouse,
    WarehouseSource,
    open_warehouse,
)

# A Kafka record's ID is its offset shifted left by this many bits, plus its partition number.
_PARTITION_BITS = 16

# A large Kafka partition is split across several tasks, each reading at most this many records.
RECORDS_PER_TASK = 250_000

BATCH_RECORDS = 5_000

# File sources limit micro-batches by bytes, at file boundaries. The event size is a lower bound (field names,
# JSON punctuation and one character per value); the archived record size is a typical value.
_MIN_EVENT_BYTES = sum(len(f'"{name}":0,') for name in schemas.EVENT_SCHEMA.names)
_ARCHIVED_RECORD_BYTES = 32


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed to it unchanged."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, initial_start_time: datetime | None, max_records: int
    ) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if initial_start_time is None else "latest",
            "maxOffsetsPerTrigger": max_records,
            "maxRecordsPerPartition": RECORDS_PER_TASK,
            **self.options,
        }

    def writer_options(self) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, initial_start_time: datetime | None, max_records: int
    ) -> DataFrame:
        """Stream the records that arrive after the job's ``initial_start_time``, or all records if it is None."""
        options = self.reader_options(initial_start_time, max_records)
        return kafka_to_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, values_df: DataFrame) -> None:
        """Publish the ``value`` column. The job fails if the brokers do not acknowledge a record."""
        values_df.write.format("kafka").options(**self.writer_options()).save()


def kafka_to_records(messages_df: DataFrame) -> DataFrame:
    """Convert the Kafka connector's rows to the topic record schema."""
    return messages_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "record_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of text files with one event per line.

    ``record_id`` is a hash of the file name and line position, and ``received_at`` is the file's modification
    time. Micro-batches read whole files, so ``publish`` writes at most ``records_per_file`` records to each.
    """

    location: str
    records_per_file: int = BATCH_RECORDS

    def subscribe(
        self, spark: SparkSession, initial_start_time: datetime | None, max_records: int
    ) -> DataFrame:
        topic_dir = StoragePath(spark, self.location)
        topic_dir.make_folder()
        lines_df = _build_file_reader(spark, max_records * _MIN_EVENT_BYTES).text(
            topic_dir.pattern
        )
        split_id = F.xxhash64("_metadata.file_name", "_metadata.file_block_start")
        return _filter_modified_since(lines_df, initial_start_time).select(
            F.xxhash64(split_id, _line_number_in_split(split_id)).alias("record_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "value",
        )

    def publish(self, values_df: DataFrame) -> None:
        values_df.write.mode("append").option(
            "maxRecordsPerFile", self.records_per_file
        ).text(self.location)


@dataclass(frozen=True)
class ArchivedTopic:
    """A Parquet file or directory of topic records, replayed with their original IDs and arrival times."""

    location: str

    def subscribe(
        self, spark: SparkSession, initial_start_time: datetime | None, max_records: int
    ) -> DataFrame:
        archive_path = StoragePath(spark, self.location)
        parent, name = archive_path.pattern.rsplit("/", 1)
        # The file stream source accepts a directory or a glob but not a single file, so turn the name into a glob.
        name_glob = "{" + name.replace(",", "\\,") + "}"

        def read_archive(session: SparkSession) -> DataFrame:
            reader = _build_file_reader(
                session, max_records * _ARCHIVED_RECORD_BYTES
            ).schema(schemas.RECORD_SCHEMA)
            records_df = reader.option("recursiveFileLookup", True).parquet(
                f"{parent}/{name_glob}"
            )
            return _filter_modified_since(records_df, initial_start_time)

        return read_stream_with_small_splits(spark, read_archive)


WritableTopic = KafkaTopic | FolderTopic
Topic = WritableTopic | ArchivedTopic


def open_topic(address: str, kafka_options: Mapping[str, str] | None = None) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/topic``, ``archive:<Parquet location>`` or a directory."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not (servers and name):
            raise ValueError(f"expected kafka://host:port/topic, got {address}")
        return KafkaTopic(servers, name, kafka_options or {})
    if address.startswith("archive:"):
        return ArchivedTopic(address.removeprefix("archive:"))
    return FolderTopic(address)


def open_archived_topic(spark: SparkSession, source: WarehouseSource) -> ArchivedTopic:
    """Open a warehouse's archived records as a topic."""
    warehouse = open_warehouse(spark, source)
    if not isinstance(warehouse, ParquetWarehouse):
        raise ValueError("only a folder of archived records can be read as a stream")
    return ArchivedTopic(str(warehouse.locate(FLIGHT_EVENTS)))


def _build_file_reader(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes, **NO_FILE_AGE_LIMIT_OPTIONS
    )


def _line_number_in_split(split_id: Column) -> Column:
    """Number the lines within each file split.

    Uses a UDF because text files have no row index and streams do not support ``monotonically_increasing_id``.
    """

    def assign_line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        line_counts: Counter[int] = Counter()
        for split_ids in batches:
            line_numbers = []
            for split_key in split_ids.to_pylist():
                line_numbers.append(line_counts[split_key])
                line_counts[split_key] += 1
            yield pa.array(line_numbers, pa.int64())

    return F.arrow_udf(assign_line_numbers, "long")(split_id)


def _filter_modified_since(df: DataFrame, since: datetime | None) -> DataFrame:
    return (
        df
        if since is None
        else df.filter(F.col("_metadata.file_modification_time") >= F.lit(since))
    )
