"""Exact substring deduplication using prefix-free parsing.

A passage is repeated where suffixes of the corpus share their first ``min_bytes`` bytes, so suffixes only need
sorting to that depth. Rolling-hash triggers split the texts into phrases that overlap by one byte less than a
window (see ``phrases``). A suffix is then ranked by the remainder of its phrase in the dictionary, with ties broken
by the phrase's position in the parse:

1. Sort the parse by phrase and position. Every occurrence of a phrase after the first is a full repeat.
2. Sort the dictionary's suffixes, bucketed by anchor, since only suffixes with the same anchor can be equal.
   Phrases with a unique anchor are skipped. A bucket holds variants of one passage, so it is parsed again with
   short triggers and ordered using the suffix arrays of that dictionary and parse (see ``suffix_arrays``). Among
   equal suffixes, all but the earliest are repeats.

The more repetitive the text, the more is resolved by the first step, which compares phrases by anchor and 64-bit
digest and shuffles no text. The second step compares bytes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm import phrases
from flightops.llm.frames import unique_column_name, text_or_empty, expand_struct
from flightops.session import materialize

MIN_REPEAT_BYTES = 100
MAX_PHRASES_PER_BUCKET = 4096
_MAX_WINDOW_BYTES = 1000
_MAX_ID = 2**63 - 1
_REMOVAL_RESULT_TYPE = (
    "struct<removed: array<struct<start: int, end: int>>, kept: binary>"
)


def _document_key(docs: DataFrame) -> tuple[Column, Column]:
    """Return a two-column document sort key. If ids are unique, the tiebreaker is a constant to avoid hashing."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    if (
        docs.select(doc_id.alias("doc"))
        .groupBy("doc")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return doc_id, F.lit(0).cast("long")
    return doc_id, F.xxhash64("doc_id", text_or_empty())


def _deduplicate_phrases(parsed: DataFrame) -> DataFrame:
    """Return repeated spans (null ``anchor``) and the first occurrences of phrases that share an anchor.

    For a frequent anchor, a task sends only one phrase to the anchor's window partition, enough to mark the anchor
    as shared. Its other phrases are salted with their own digest, so boilerplate does not cause skew.
    """
    role = F.col("role")
    position = F.struct("doc", "variant", "start")
    salt = F.when(role == phrases.ONE_OF_MANY, F.col("phrase")).otherwise(0)
    ordered_window = Window.partitionBy("anchor", "lane").orderBy(
        "phrase", "doc", "variant", "start"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_multiple_phrases = F.first("phrase").over(full_window) != F.last("phrase").over(
        full_window
    )
    flagged = parsed.select(salt.alias("lane"), "*").withColumns(
        {
            "seen": F.lag("phrase").over(ordered_window).eqNullSafe(F.col("phrase")),
            "moved": ~F.lag(position).over(ordered_window).eqNullSafe(position),
            "shared": has_multiple_phrases
            | (F.max("role").over(full_window) != phrases.SOLE),
        }
    )
    is_repeat = (role == phrases.REPEAT) | (F.col("seen") & F.col("moved"))
    candidates = flagged.filter(is_repeat | (F.col("shared") & ~F.col("seen")))
    return candidates.select(
        "doc",
        "variant",
        "start",
        "size",
        F.when(~is_repeat, F.col("anchor")).alias("anchor"),
    )


def _find_dictionary_repeats(
    texts: DataFrame, candidates: DataFrame, min_bytes: int, bucket_phrases: int
) -> DataFrame:
    """Find repeated spans among distinct phrases. Suffixes in oversized buckets are hash-partitioned by content."""
    partition_counts = candidates.groupBy("anchor").agg(
        F.ceil(F.count("*") / bucket_phrases).alias("parts")
    )
    skewed_anchors = materialize(partition_counts.filter(F.col("parts") > 1), "crowded")
    with_counts = candidates.join(skewed_anchors, "anchor", "left").fillna(1, "parts")
    phrase_spans = F.collect_list(F.struct("anchor", "parts", "start", "size")).alias(
        "wanted"
    )
    sources = texts.join(
        with_counts.groupBy("doc", "variant").agg(phrase_spans), ["doc", "variant"]
    )
    entries = sources.mapInArrow(
        partial(phrases.dictionary_entries, window=min_bytes), phrases.ENTRY_SCHEMA
    )
    buckets = entries.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(phrases.repeated_suffixes, window=min_bytes), phrases.SPAN_SCHEMA
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_phrases: int = MAX_PHRASES_PER_BUCKET,
) -> DataFrame:
    """Add ``removed``, the maximal ``start, end`` byte ranges that repeat earlier text, and ``kept``, the other bytes.

    A byte is removed if it lies in a substring of length ``min_bytes`` that also starts earlier: in a document with
    a smaller id, or at a lower offset in the same one. Substrings may overlap but never span documents, and are
    matched against the original input. A range can split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with the same id and text
    count as one document and all get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last.

    ``docs`` should be a stored table: it is scanned three times, and a retried task must receive its rows in the
    same order.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {_MAX_WINDOW_BYTES}")
    temp_cols = [
        unique_column_name(docs, name) for name in ("_doc", "_variant", "_bytes")
    ]
    keyed = docs.withColumns(
        dict(zip(temp_cols, [*_document_key(docs), text_or_empty().cast("binary")]))
    )
    # Including doc_id matches the columns the final join needs, so both joins reuse one shuffle of the texts.
    texts = keyed.select("doc_id", *temp_cols).toDF("doc_id", "doc", "variant", "text")

    parsed = texts.mapInArrow(
        partial(phrases.parse, window=min_bytes), phrases.PARSE_SCHEMA
    )
    candidates = materialize(_deduplicate_phrases(parsed), "phrases")
    full_repeats = candidates.filter(F.col("anchor").isNull()).drop("anchor")
    partial_repeats = _find_dictionary_repeats(
        texts, candidates.filter(F.col("anchor").isNotNull()), min_bytes, bucket_phrases
    )

    spans_col = unique_column_name(docs, "_spans")
    doc_spans = (
        full_repeats.union(partial_repeats)
        .groupBy("doc", "variant")
        .agg(F.sort_array(F.collect_list(F.struct("start", "size"))))
    )
    joined = keyed.join(
        doc_spans.toDF(*temp_cols[:2], spans_col), temp_cols[:2], "left"
    )
    return expand_struct(
        joined,
        F.arrow_udf(phrases.cut_spans, _REMOVAL_RESULT_TYPE)(temp_cols[2], spans_col),
    ).drop(*temp_cols, spans_col)
