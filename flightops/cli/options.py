"""Shared CLI options and the context that resolves them to a Spark session, warehouses and topics."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightops.jobs.retention import RETENTION
from flightops.plans.catalog import REPORTS
from flightops.session import build_session
from flightops.sources import tables
from flightops.sources.raw_csv import read_csv_tree
from flightops.sources.topics import Topic, WritableTopic, open_topic
from flightops.sources.warehouse import ParquetWarehouse, Warehouse, open_warehouse
from flightops.streaming.runner import StreamSettings

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


class UsageError(Exception):
    """Raised when individually valid options are incompatible."""


def duration(text: str) -> timedelta:
    """Parse a positive duration such as ``5s``, ``10m``, ``36h`` or ``1d``."""
    amount = float(text[:-1])
    unit = _DURATION_UNITS.get(text[-1:])
    if unit is None or amount <= 0:
        raise ValueError(text)
    return timedelta(**{unit: amount})


OPTIONS: dict[str, dict] = {
    "--connections": dict(
        type=Path,
        metavar="FILE",
        help="TOML file with Spark's options under [jdbc] and [kafka]",
    ),
    "--show": dict(
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of a resulting table to print (%(default)s)",
    ),
    # Input and output locations
    "--warehouse": dict(metavar="PLACE", help="folder or jdbc: URL of the tables"),
    "--target": dict(metavar="PLACE", help="folder or jdbc: URL to write to"),
    "--delivery": dict(
        metavar="FOLDER", help="where year folders of CSV files are delivered"
    ),
    "--raw-zone": dict(
        metavar="FOLDER", help="where landed files lie, as <year>/<name>.csv"
    ),
    "--files": dict(metavar="FOLDER", help="CSV files at any depth"),
    "--file": dict(metavar="NAME", help="read only this file below --files"),
    "--topic": dict(
        metavar="ADDRESS",
        help="kafka://host:port/name, archive:<Parquet location> or a folder",
    ),
    "--checkpoint": dict(
        metavar="FOLDER", help="shared folder that belongs to this one stream job"
    ),
    "--models": dict(metavar="FOLDER", help="stored versions of the delay model"),
    "--requests": dict(metavar="PARQUET", help="table of itineraries"),
    "--csv-copy": dict(
        metavar="CSV", help="predictions to use if their table cannot be reached"
    ),
    "--output": dict(
        metavar="FOLDER",
        help="write the result to this new Parquet folder instead of printing it",
    ),
    # Batch jobs
    "--years": dict(nargs="+", metavar="YEAR", help="offer only these year folders"),
    "--multiline": dict(
        action="store_true", help="allow line breaks inside quoted values"
    ),
    "--expected-rows": dict(
        type=int, metavar="N", help="fail unless the fact table then has this many rows"
    ),
    "--table": dict(
        choices=tables.SPECS_BY_NAME, metavar="NAME", help="one of: %(choices)s"
    ),
    "--months": dict(
        type=int,
        nargs="+",
        metavar="YYYYMM",
        help="the months that the files hold in full",
    ),
    "--period": dict(
        type=int, help="number of the period that the files make up, such as 202503"
    ),
    "--now": dict(
        type=datetime.fromisoformat,
        metavar="TIME",
        help="UTC unless it has an offset (the current time)",
    ),
    "--since": dict(
        type=datetime.fromisoformat,
        metavar="TIME",
        help="start of the range (30 minutes before its end)",
    ),
    "--until": dict(
        type=datetime.fromisoformat, metavar="TIME", help="end of the range (--now)"
    ),
    "--retention": dict(
        type=duration,
        default=RETENTION,
        metavar="SPAN",
        help="age at which rows expire (1d)",
    ),
    "--received-since": dict(
        type=datetime.fromisoformat, metavar="TIME", help="leave out earlier records"
    ),
    # Streaming jobs
    "--start": dict(
        choices=("latest", "earliest"),
        default=StreamSettings.start,
        help="first position (%(default)s)",
    ),
    "--trigger": dict(
        type=duration,
        default=StreamSettings.trigger,
        metavar="SPAN",
        help="time between batches (5s)",
    ),
    "--once": dict(
        action="store_true", help="work through what has arrived, then stop"
    ),
    "--max-records": dict(
        type=int,
        default=StreamSettings.max_records,
        metavar="N",
        help="per batch (%(default)s)",
    ),
    "--max-lateness": dict(
        type=duration,
        metavar="SPAN",
        help="drop later events, which bounds the job's state",
    ),
    "--buckets": dict(
        type=int,
        default=tables.ROUTE_STATUS_BUCKETS,
        metavar="N",
        help="parts of a new board (%(default)s)",
    ),
    # Models and lookups
    "--split": dict(
        type=date.fromisoformat,
        metavar="DATE",
        help="first day to score; earlier ones are learned from",
    ),
    "--year": dict(type=int, help="year whose quarters are tested"),
    "--predictions-table": dict(
        default=tables.PREDICTIONS.name, metavar="NAME", help="(%(default)s)"
    ),
    "--stored-levels": dict(
        action="store_true", help="use the groups that outlook-levels has stored"
    ),
    "--origin": dict(metavar="CODE"),
    "--dest": dict(metavar="CODE"),
    "--block": dict(help="scheduled departure hour, such as 1800-1859"),
    "--airline": dict(metavar="CODE", help="(any)"),
    "--weekday": dict(type=int, choices=range(1, 8), help="1 is Monday (any)"),
    "report": dict(
        choices=REPORTS, metavar="REPORT", help="a name that the reports command lists"
    ),
}


class CommandContext:
    """Context for a single command invocation. The Spark session is created lazily."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self._connections = (
            tomllib.loads(options.connections.read_text())
            if options.connections
            else {}
        )

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @property
    def warehouse(self) -> Warehouse:
        return open_warehouse(
            self.spark, self.options.warehouse, self._connections.get("jdbc")
        )

    @property
    def folder_warehouse(self) -> ParquetWarehouse:
        warehouse = self.warehouse
        if not isinstance(warehouse, ParquetWarehouse):
            raise UsageError(
                "this job rewrites parts of a table, so its warehouse must be a folder"
            )
        return warehouse

    @property
    def target(self) -> Warehouse:
        """The output warehouse: ``--target`` if set, otherwise ``--warehouse``."""
        return open_warehouse(
            self.spark,
            self.options.target or self.warehouse,
            self._connections.get("jdbc"),
        )

    @property
    def raw(self) -> DataFrame:
        return read_csv_tree(
            self.spark, self.options.files, self.options.file, self.options.multiline
        )

    @property
    def topic(self) -> Topic:
        return open_topic(self.options.topic, self._connections.get("kafka"))

    @property
    def writable_topic(self) -> WritableTopic:
        topic = self.topic
        if not isinstance(topic, WritableTopic):
            raise UsageError("an archive cannot be published to")
        return topic

    @property
    def stream_settings(self) -> StreamSettings:
        options = self.options
        trigger = None if options.once else options.trigger
        return StreamSettings(
            options.checkpoint,
            getattr(options, "start", "earliest"),
            trigger,
            options.max_records,
        )


class Command(NamedTuple):
    """A CLI subcommand with its required (``needs``) and optional (``takes``) arguments.

    ``action`` returns a DataFrame or message to print, or None. Its docstring is used as the help text.
    """

    name: str
    action: Callable[[CommandContext], object]
    needs: tuple[str, ...] = ()
    takes: tuple[str, ...] = ()
