"""Column expressions shared by the batch and streaming pipelines.

All of them run inside the JVM and give the same result with ANSI mode on or off and in any
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
