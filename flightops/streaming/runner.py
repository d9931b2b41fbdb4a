"""Shared settings, job metadata and startup logic for streaming jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightops.functions.clock import format_interval, resolve_timestamp
from flightops.operators.events import BATCH_INTERVAL
from flightops.sources.parquet import ParquetTable
from flightops.sources.storage import StoragePath
from flightops.sources.tables import BatchId
from flightops.sources.topics import BATCH_RECORDS, Topic
from flightops.sources.warehouse import Table

BACKFILL_RECORDS = 200_000_000


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    ``checkpoint`` is a directory on shared storage that must be unique to the job. ``start`` applies
    only to the first run. A ``trigger`` of None processes all available data and then stops.
    ``max_records`` caps the micro-batch size; remaining records are deferred to the next batch. Every
    ``compact_every`` batches, the job compacts the small files produced by its appends.
    """

    checkpoint: str
    start: Literal["latest", "earliest"] = "latest"
    trigger: timedelta | None = BATCH_INTERVAL
    max_records: int = BATCH_RECORDS
    compact_every: int = 240

    def __post_init__(self) -> None:
        if self.start not in ("latest", "earliest"):
            raise ValueError(f"start must be latest or earliest, not {self.start}")

    def compacts_after(self, batch_id: BatchId) -> bool:
        return (batch_id.number + 1) % self.compact_every == 0

    @classmethod
    def backfill(
        cls, checkpoint: object, max_records: int = BACKFILL_RECORDS
    ) -> StreamSettings:
        """Return settings that process all available data in large batches and then stop."""
        return cls(str(checkpoint), "earliest", None, max_records)


class StreamJob:
    """A restartable streaming job whose ID and first start time are persisted with its checkpoint."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self._spark = spark
        self._settings = settings
        self._folder = StoragePath(spark, settings.checkpoint)
        metadata_path = self._folder / "job.json"
        if not metadata_path.exists():
            metadata_path.create_text(
                json.dumps(
                    {
                        "id": uuid.uuid4().hex,
                        "first_start": resolve_timestamp().isoformat(),
                    }
                )
            )
        self._identity = json.loads(metadata_path.read_text())
        self._skips_backlog = False

    def subscribe(self, topic: Topic) -> DataFrame:
        from_earliest = self._settings.start == "earliest"
        first_start = (
            None
            if from_earliest
            else datetime.fromisoformat(self._identity["first_start"])
        )
        self._skips_backlog = (
            not from_earliest and not (self._folder / "caught-up").exists()
        )
        return topic.subscribe(self._spark, first_start, self._settings.max_records)

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, BatchId], object],
        output_mode: str = "append",
        appends_to: Collection[Table] = (),
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` on each micro-batch. A restart may replay the last batch."""
        interval = self._settings.trigger
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": format_interval(interval)}
        )

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch_id = BatchId(self._identity["id"], batch_number)
            batch_handler(batch_df, batch_id)
            for table in appends_to:
                if isinstance(table, ParquetTable) and self._settings.compacts_after(
                    batch_id
                ):
                    table.compact()

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        writer = writer.option("checkpointLocation", str(self._folder / "progress"))
        if self._skips_backlog:
            # The once trigger ignores the batch size limit, so all files predating the first start are skipped in one batch.
            writer.trigger(once=True).start().awaitTermination()
            (self._folder / "caught-up").create_text("")
        return writer.trigger(**trigger).start()

    def append_to(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        table.create_if_missing()
        return self.start(stream_df, table.append_batch, appends_to=[table])

    def upsert_into(
        self, table: ParquetTable, aggregated_df: DataFrame
    ) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregation by upserting the groups updated in each batch."""
        table.create_if_missing()
        return self.start(
            aggregated_df, lambda updates_df, _: table.upsert(updates_df), "update"
        )
