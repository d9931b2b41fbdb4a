"""Streaming jobs that score each incoming event for delay risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightops.functions.labels import risk_band
from flightops.ml.features import as_scheduled_flights
from flightops.ml.models import score_flights
from flightops.ml.store import load_model
from flightops.operators.events import get_valid_events
from flightops.operators.outlook import ITINERARY_KEYS, lookup_outlook
from flightops.session import cached
from flightops.sources import tables
from flightops.sources.tables import BatchId
from flightops.sources.topics import Topic
from flightops.sources.warehouse import Warehouse
from flightops.streaming.runner import StreamJob, StreamSettings


def start_event_outlook(
    topic: Topic, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Append each event enriched with the delay risk of comparable scored flights across all weekdays.

    The outlook levels table is reloaded for every batch, so refreshing it does not require a restart.
    """
    outlook_table = warehouse.table(tables.EVENT_OUTLOOK)
    outlook_table.create_if_missing()

    def enrich_and_append(batch_df: DataFrame, batch_id: BatchId) -> None:
        outlook_levels = warehouse.read(tables.OUTLOOK_LEVELS).filter(
            F.col("dow").isNull()
        )
        with cached(batch_df):
            outlook_table.append_batch(
                lookup_outlook(batch_df, outlook_levels).withColumn(
                    "risk", risk_band("p")
                ),
                batch_id,
            )

    job = StreamJob(warehouse.spark, settings)
    events = get_valid_events(
        job.subscribe(topic), ("airline", "origin", "dest", "dep_time_blk")
    )
    itineraries = events.withColumns(
        {"block": F.col("dep_time_blk"), "dow": F.lit(None).cast("int")}
    )
    return job.start(
        itineraries.select("record_id", "event_time", *ITINERARY_KEYS),
        enrich_and_append,
    )


def start_event_scoring(
    topic: Topic, warehouse: Warehouse, settings: StreamSettings, models: str
) -> StreamingQuery:
    """Append each event's delay probability, using the latest model in ``models`` at job startup."""
    model = load_model(warehouse.spark, models)
    job = StreamJob(warehouse.spark, settings)
    flights = as_scheduled_flights(get_valid_events(job.subscribe(topic)))
    scores = score_flights(model, flights, "delay_probability").select(
        *tables.EVENT_SCORES.columns
    )
    return job.append_to(warehouse.table(tables.EVENT_SCORES), scores)
