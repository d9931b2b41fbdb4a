from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from flightops import schemas
from flightops.sources.topics import ArchivedTopic
from flightops.sources.warehouse import Warehouse
from flightops.streaming.runner import StreamSettings
from tests import build


class StreamHarness:
    """Run a streaming job against an append-only test topic. Each ``run`` restarts it from the same checkpoint."""

    def __init__(self, base_dir: Path, warehouse: Warehouse):
        self.warehouse = warehouse
        self._topic = base_dir / "topic, [live]"
        self._topic.mkdir()
        self._settings = StreamSettings.backfill(base_dir / "checkpoint")
        self._sent = 0

    def run(
        self, start_query: Callable[..., StreamingQuery], *records: str | dict | None
    ) -> StreamingQuery:
        """Append ``records`` to the topic and run the job until it has processed all available records."""
        if records:
            arrow_table = build.make_arrow_table(
                schemas.RECORD_SCHEMA, build.make_record_rows(records, self._sent)
            )
            pq.write_table(arrow_table, self._topic / f"from-{self._sent}.parquet")
            self._sent += len(records)
        query = start_query(
            ArchivedTopic(str(self._topic)), self.warehouse, self._settings
        )
        query.awaitTermination()
        return query


@pytest.fixture
def feed(
    tmp_path: Path, warehouse: Warehouse, configure: Callable[[dict], None]
) -> StreamHarness:
    configure({"spark.sql.shuffle.partitions": 2})
    return StreamHarness(tmp_path, warehouse)
