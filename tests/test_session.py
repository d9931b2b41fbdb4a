from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from flightops.session import (
    CHECKPOINT_DIR_KEY,
    build_session,
    checkpoint,
    materialize,
    get_shared_dir,
    short_tasks,
    read_stream_with_small_splits,
)

TASK_SIZE_KEYS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        shared_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def test_cluster_config_takes_precedence_over_recommended_defaults(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert build_session().conf.get("spark.sql.session.timeZone") == time_zone != "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


@pytest.mark.parametrize(
    ("own", "within"),
    [
        ("2k", ["2k", "2k"]),
        ("16MB", ["8m", "16MB"]),
        ("1g", ["8m", "24m"]),
        ("99000000", ["8m", "24m"]),
    ],
)
def test_short_tasks_never_increases_partition_sizes(spark, configure, own, within):
    configure(dict.fromkeys(TASK_SIZE_KEYS, own))
    with short_tasks(spark):
        assert list(map(spark.conf.get, TASK_SIZE_KEYS)) == within
    assert list(map(spark.conf.get, TASK_SIZE_KEYS)) == [own, own]


def test_short_tasks_restores_config_after_last_overlapping_context_exits_even_on_error(
    spark,
):
    original_conf = spark.conf.getAll
    first_context = ExitStack()
    first_context.enter_context(short_tasks(spark))
    with pytest.raises(InterruptedError), short_tasks(spark):
        first_context.close()
        assert list(map(spark.conf.get, TASK_SIZE_KEYS)) == ["8m", "24m"]
        raise InterruptedError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("own", "scanned"), [("2k", "2k"), ("1g", "8m")])
def test_read_stream_with_small_splits_preserves_caller_config_and_session(
    spark, configure, tmp_path, own, scanned
):
    configure(
        {
            TASK_SIZE_KEYS[0]: own,
            "spark.sql.files.ignoreMissingFiles": "true",
            "fs.example.endpoint": "nearby",
        }
    )

    def read_stream(session):
        assert session.conf.getAll == spark.conf.getAll | {TASK_SIZE_KEYS[0]: scanned}
        return session.readStream.text(str(tmp_path))

    query = (
        read_stream_with_small_splits(spark, read_stream)
        .writeStream.format("noop")
        .start()
    )
    try:
        assert query.id in [active_query.id for active_query in spark.streams.active]
    finally:
        query.stop()
    assert spark.conf.get(TASK_SIZE_KEYS[0]) == own
    assert not spark.catalog.listTables("global_temp", "stream_*")
