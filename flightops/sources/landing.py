"""Ingest delivered year directories into the raw zone, each at most once."""

from __future__ import annotations

import io
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.session import checkpoint
from flightops.sources.raw_csv import Multiline
from flightops.sources.storage import StoragePath

log = logging.getLogger(__name__)

DEFAULT_PART_BYTES = 128 << 20
_COPY_BUFFER_BYTES = 8 << 20

# Matches a line with no unterminated quoted field. A quote opens a field only as its first character,
# and is escaped by doubling inside the field.
_CSV_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_COMPLETE_CSV_LINE_RE = re.compile(
    _CSV_FIELD_PATTERN + rb"(?:," + _CSV_FIELD_PATTERN + rb")*+"
)


def land_missing_years(
    spark: SparkSession,
    delivery: str,
    raw_zone: str,
    years: Iterable[str] | None = None,
    multiline: Multiline = False,
    part_bytes: int = DEFAULT_PART_BYTES,
) -> list[str]:
    """Copy the year directories missing from ``raw_zone``, preserving each line's bytes, and return their names.

    ``years`` restricts which years are considered and defaults to every directory in ``delivery``.
    Each task copies the records in a byte range of about ``part_bytes``, so a larger CSV file becomes
    a directory of part files, each with a header, which the readers treat as one file. A ``multiline``
    file is split only at line breaks guaranteed to be outside quotes, so it can be read in parallel
    after landing. Non-CSV files are not split.

    Files are written to a hidden staging directory, and each year is renamed into place only once it
    is complete, so an interrupted run never leaves a partial year that later runs would skip.
    """
    source_dir = StoragePath(spark, delivery)
    raw_dir = StoragePath(spark, raw_zone)
    delivered = _list_year_folders(source_dir)
    raw_dir.make_folder()
    missing = [
        year
        for year in sorted(delivered if years is None else set(years))
        if not (raw_dir / year).exists()
    ]
    if undelivered := sorted(set(missing) - delivered):
        raise FileNotFoundError(
            f"{source_dir} has no files for {', '.join(undelivered)}"
        )
    if not missing:
        return []

    staging_dir = raw_dir / f"_landing/{uuid.uuid4().hex}"
    ranges_df = checkpoint(
        _plan_byte_ranges(spark, source_dir, missing, multiline, part_bytes)
    )
    total_bytes = ranges_df.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    num_tasks = total_bytes // part_bytes + 1
    num_parts = (
        ranges_df.repartition(num_tasks)
        .mapInArrow(_make_copy_task(source_dir.uri, staging_dir.uri), ranges_df.schema)
        .count()
    )
    for year in missing:
        (staging_dir / year).make_folder()
        (staging_dir / year).move_to(raw_dir / year)
    log.info("landed %s (%d parts) in %s", ", ".join(missing), num_parts, raw_dir)
    return missing


def _list_year_folders(source_dir: StoragePath) -> set[str]:
    """List the non-empty year directories. Landing an empty one would cause its late-arriving files to be skipped."""
    if not source_dir.is_folder():
        raise FileNotFoundError(f"no delivery folder at {source_dir}")
    return {
        path.relative_to(source_dir).split("/")[0]
        for path in source_dir.glob("[^_.]*/[^_.]*")
    }


def _plan_byte_ranges(
    spark: SparkSession,
    source_dir: StoragePath,
    years: list[str],
    multiline: Multiline,
    part_bytes: int,
) -> DataFrame:
    """Return one row per byte range to copy: ``file``, ``multiline``, ``start``, ``end`` and the ``target`` path."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing_df = reader.load([(source_dir / year).pattern for year in years])
    files_df = listing_df.select(
        F.substr("path", F.lit(len(f"{source_dir}/") + 1)).alias("file"), "length"
    )
    file = F.col("file")
    start = F.col("start")
    length = F.col("length")
    logical_file = F.regexp_replace(file, r"(?<=\.csv)/part-[^/]*$", "")
    is_multiline = (
        F.lit(multiline)
        if isinstance(multiline, bool)
        else logical_file.isin(list(multiline))
    )
    step = F.when(file.endswith(".csv"), part_bytes).otherwise(length + 1)
    part_path = F.format_string(
        "%s%s%020d.csv",
        file,
        F.when(logical_file == file, "/part-").otherwise("-"),
        start,
    )
    ranges_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), step))
    )
    end = F.least(start + step, length)
    target = F.when(length > step, part_path).otherwise(file)
    return ranges_df.select(
        file,
        is_multiline.alias("multiline"),
        start,
        end.alias("end"),
        target.alias("target"),
    )


def _make_copy_task(source_uri: str, target_uri: str) -> Callable[[Iterator], Iterator]:
    """Build a ``mapInArrow`` function that copies byte ranges from the source directory to the target.

    It is a closure so that executors do not need this package installed.
    """
    uris = [uri.replace("s3a://", "s3://", 1) for uri in (source_uri, target_uri)]

    def find_boundary(
        reader: io.BufferedReader, offset: int, multiline: bool, limit: float = math.inf
    ) -> int | None:
        """Return the first unambiguous record boundary at or after ``offset``, skipping the header.

        A line may start inside or outside quotes, so both parser states are tracked until they
        converge, usually at the first quoted field. Return None if they still differ at ``limit``.
        """
        reader.seek(max(offset - 1, 0))
        line, quote_states = reader.readline(), {False}
        if multiline:
            quote_states = (
                {False, True} if offset else {not _COMPLETE_CSV_LINE_RE.fullmatch(line)}
            )
        while any(quote_states):
            if not all(quote_states) and reader.tell() >= limit:
                return None
            line = reader.readline()
            quote_states = {
                not _COMPLETE_CSV_LINE_RE.fullmatch(b'"' * quoted + line)
                for quoted in quote_states
                if line
            }
        return reader.tell()

    def copy_records(
        reader: io.BufferedReader,
        writer: pa.NativeFile,
        start: int,
        end: int,
        multiline: bool,
    ) -> None:
        """Copy the header and the records in a byte range.

        If the range has no unambiguous boundary, only the header is written and the previous range copies its records.
        """
        spans = [(0, find_boundary(reader, 0, multiline))]
        if (first_boundary := find_boundary(reader, start, multiline, end)) is not None:
            spans.append((first_boundary, find_boundary(reader, end, multiline)))
        for span_start, span_end in spans:
            reader.seek(span_start)
            for offset in range(span_start, span_end, _COPY_BUFFER_BYTES):
                writer.write(reader.read(min(_COPY_BUFFER_BYTES, span_end - offset)))

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_dir), (target_fs, target_dir) = map(
            FileSystem.from_uri, uris
        )
        for batch in batches:
            for part in batch.to_pylist():
                # Each attempt writes to its own temp file, so a task retry cannot interleave two copies.
                temp_path = f"{target_dir}/{uuid.uuid4().hex}"
                final_path = f"{target_dir}/{part['target']}"
                target_fs.create_dir(final_path.rsplit("/", 1)[0])
                with (
                    io.BufferedReader(
                        source_fs.open_input_file(f"{source_dir}/{part['file']}")
                    ) as reader,
                    target_fs.open_output_stream(temp_path, compression=None) as writer,
                ):
                    copy_records(
                        reader, writer, part["start"], part["end"], part["multiline"]
                    )
                target_fs.move(temp_path, final_path)
            yield batch

    return copy_partition
