"""Pipeline stages from raw documents to token ids. Each takes a session, its input documents and the table folder.

All stages except ``tokenize`` preserve the input columns, including extra ones. Empty input gives empty output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.classifier import fit_classifier
from flightops.llm.decontamination import drop_contaminated
from flightops.llm.frames import unique_column_name
from flightops.llm.markov import RandomnessModel
from flightops.llm.near_duplicates import drop_near_duplicates
from flightops.llm.quality import filter_by_quality
from flightops.llm.secrets import SecretScanner, labelled_samples
from flightops.llm.tokenization import Tokenizer

MODEL_NAME = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def site_columns() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and first path directory, since documents have no URL."""
    return F.col("source"), F.col("lang")


def fit_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Build a secret scanner whose model of ordinary tokens is fitted on ``docs``."""
    return SecretScanner(RandomnessModel.fit(labelled_samples(docs)))


def default_model_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {MODEL_NAME}")
    return Path(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are junk, toxic, or have null or blank text. Duplicate rows are kept or dropped together."""
    return filter_by_quality(
        docs, fit_classifier(docs, read_table(spark, folder, "labels")), *site_columns()
    )


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows that contain a match for a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for changed rows. No rows are dropped, and null texts stay null."""
    original_col = unique_column_name(docs)
    redacted = fit_secret_scanner(docs).redact(
        docs.withColumn(original_col, F.col("text"))
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(
    spark: SparkSession, docs: DataFrame, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens, tokens, round_trip`` for every row. Null or empty text produces no tokens."""
    encoded = Tokenizer.load(model_file or default_model_file()).encode(
        docs, check=True
    )
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        "tokens",
        "round_trip",
    )
