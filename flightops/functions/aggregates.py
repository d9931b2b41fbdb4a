"""Helpers for metrics that are stored as additive counters and converted to ratios after aggregation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_counters(counter_cols: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each counter column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in counter_cols]


def row_sum(cols: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as 0."""
    return reduce(add, (F.coalesce(col, F.lit(0)) for col in cols))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def explode_records(records: Iterable[dict[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
