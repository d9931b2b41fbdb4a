"""Small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ta ri po de fa an el is or un é ß".split()

# Names that collide with the operators' internal columns, including case variants.
CONFLICTING_COLUMNS = (
    "_work _WORK_ _hash _bucket _doc _variant _bytes _spans _evidence anchor bucket carried count doc fit item key "
    "n node root row slot start variant words known log10_p log_odds sketch text_hash first junk"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Covers null and duplicate IDs, duplicate rows, and null, empty, whitespace-only, non-ASCII and very long texts.
EDGE_CASE_ROWS = [
    (None, generate_text(1, 40)),
    (None, generate_text(2, 40)),
    (None, None),
    (-5, ""),
    (901, None),
    (902, " \t\n\x0b\x0c\r "),
    (903, generate_text(3, 40)),
    (903, generate_text(3, 40)),
    (904, generate_text(4, 40)),
    (904, generate_text(5, 40)),
    (905, "ÉCOLE École\u00a0x \x00 🛫 東京 A\x1cB"),
    (906, generate_text(6, 30_000)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, split into three partitions by the test session's default parallelism."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
