"""SparkSession defaults and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    # Without this, a duplicated numeric field in an event keeps its first value if the second is an object that
    # itself has duplicate keys. The other settings only affect performance and maintenance, not results.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should fall back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's default, INT96, has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For stages that buffer a task's input. Flight data is about 50x larger in memory than as Parquet,
# so Spark's default of 128 MB per task would expand to gigabytes.
SMALL_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}

# Each limit is about 700,000 flights. Both are needed because Spark cannot split a single map task's shuffle block.
_SMALL_TASK_SETTINGS = SMALL_SCAN_SETTINGS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m"
}

# Shuffle data is compressed, and busy routes fit nearly twice as many flights into the same size. Streaming jobs
# leave headroom for that, since their smaller files are compacted later.
MICRO_BATCH_SETTINGS = SMALL_SCAN_SETTINGS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"
}

# Per session: the number of active ``short_tasks`` scopes and the cleanup to run when the last one exits.
_active_scope_counts: Counter[SparkSession] = Counter()
_cleanup_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)
_scope_lock = threading.Lock()

# These cannot be changed once Spark is running.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "flightops", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and the cluster config override the recommended settings."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session-wide settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def short_tasks(
    spark: SparkSession, sizes: Mapping[str, str] = _SMALL_TASK_SETTINGS
) -> Iterator[None]:
    """Cap the per-task input size of file scans and shuffle reads, preserving any lower session limits.

    Scopes may overlap across threads; the original settings are restored when the last one exits.
    """
    with _scope_lock:
        _cleanup_stacks[spark].enter_context(
            configured(spark, _filter_smaller_sizes(spark, sizes))
        )
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _scope_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _cleanup_stacks.pop(spark).close()


def read_stream_with_small_splits(
    spark: SparkSession, read_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream with ``read_stream``, capping the input split size in every micro-batch.

    Splits are planned before the batch handler runs, using the settings of the session that opened the stream.
    ``read_stream`` therefore gets a separate session, and a global temp view passes the stream back to ``spark``.
    """
    reader_session = spark.newSession()
    settings = spark.conf.getAll | _filter_smaller_sizes(spark, SMALL_SCAN_SETTINGS)
    for key, value in settings.items() - reader_session.conf.getAll.items():
        # Only application-level settings are rejected, and both sessions already share those.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    view_name = f"stream_{uuid.uuid4().hex}"
    read_stream(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _filter_smaller_sizes(
    spark: SparkSession, sizes: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: size
        for key, size in sizes.items()
        if _parse_bytes(size) < _parse_bytes(spark.conf.get(key))
    }


def _parse_bytes(size: str) -> int:
    """Convert a Spark size string such as ``1024``, ``2k`` or ``64MB`` to bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="flightops-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that losing an executor does not recompute its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Use instead of ``checkpoint`` for a DataFrame joined many times.

    Spark has accurate size statistics for a written table, so it broadcasts the table only if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = frame.sparkSession
    work_dir = new_work_dir(spark, prefix)
    frame.write.parquet(work_dir)
    return spark.read.schema(frame.schema).parquet(work_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
