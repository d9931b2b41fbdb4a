"""Parse strings into typed values. Malformed input returns null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flightops import schemas
from flightops.functions import ColumnOrName, as_column

# Spark's casts accept values that are invalid in the feeds ("1d", "0x1p3", a bare year), so each
# cast is guarded by a regex format check.
_NON_NUMERIC_PATTERN = r"[^-+.0-9eE ]"
_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]|\z)"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null."""
    # x - x is NaN unless x is finite. Unlike a comparison, this lets Spark's codegen evaluate ``value`` in a
    # separate method; with all 17 numeric flight columns inlined, the JVM would not compile the generated code.
    value = as_column(value)
    return F.nanvl(value - (value - value), F.lit(None))


def to_text(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    text = as_column(text)
    return finite_or_null(
        F.when(~text.rlike(_NON_NUMERIC_PATTERN), text.try_cast("double"))
    )


def to_integer(text: ColumnOrName) -> Column:
    """Parse a number and truncate it toward zero, since flags arrive as ``1.00``. Return null on 32-bit overflow."""
    return to_number(text).try_cast("int")


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid year-month-day date, ignoring anything after a following space or ``T``."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_utc_time(text: ColumnOrName) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


_PARSERS = {
    schemas.STRING: to_text,
    schemas.DOUBLE: to_number,
    schemas.INT: to_integer,
    schemas.DATE: to_date,
    schemas.TIME: to_utc_time,
}


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse ``text`` with the parser for ``data_type``."""
    return _PARSERS[data_type](text)
