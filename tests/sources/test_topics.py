import pytest

from flightops import schemas
from flightops.sources.topics import (
    ArchivedTopic,
    FolderTopic,
    KafkaTopic,
    kafka_to_records,
    open_topic,
)
from tests import build
from tests.compare import collect_rows


def test_open_topic_selects_transport_from_uri():
    assert open_topic("kafka://a:9092,b:9092/flights") == KafkaTopic(
        "a:9092,b:9092", "flights"
    )
    assert open_topic("archive:hdfs:///events") == ArchivedTopic("hdfs:///events")
    assert open_topic("/events") == FolderTopic("/events")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_options_include_starting_offsets_and_batch_limit():
    topic = KafkaTopic("a:9092", "flights", {"kafka.security.protocol": "SSL"})
    common_options = {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
    }
    reader_options = common_options | {
        "subscribe": "flights",
        "maxOffsetsPerTrigger": 7,
        "maxRecordsPerPartition": 250_000,
    }
    assert topic.reader_options(build.NOON, 7) == reader_options | {
        "startingOffsets": "latest"
    }
    assert topic.reader_options(None, 7) == reader_options | {
        "startingOffsets": "earliest"
    }
    assert topic.writer_options() == common_options | {
        "topic": "flights",
        "kafka.acks": "all",
    }


def test_kafka_record_ids_are_unique_and_increase_with_offset():
    schema = schemas.build_schema(
        partition=schemas.INT,
        offset=schemas.LONG,
        timestamp=schemas.TIME,
        value=schemas.BINARY,
    )
    partition_offsets = [
        dict(partition=partition, offset=offset)
        for offset in (0, 1, 2**40)
        for partition in (0, 999)
    ]
    messages_df = build.make_df(
        schema, partition_offsets, dict(timestamp=build.NOON, value="é".encode())
    )
    ids, timestamps, values = zip(*collect_rows(kafka_to_records(messages_df)))
    assert list(ids) == sorted(set(ids))
    assert (set(timestamps), set(values)) == ({build.NOON}, {"é"})
