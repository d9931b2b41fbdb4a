"""Score texts with language models trained on the corpus: context-tree weighting and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm import arrays, context_tree
from flightops.llm.counts import (
    MAX_FREQUENT_ITEMS,
    ItemTable,
    count_items,
    sum_per_document,
)
from flightops.llm.frames import unique_column_name, expand_struct
from flightops.session import materialize


def score_texts(
    docs: DataFrame,
    is_training: Column,
    columns: Sequence[str] = ("doc_id",),
    depth: int = context_tree.DEFAULT_DEPTH,
    frequent_items: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row. Returns ``columns`` and:

    ``score``          log10 probability of the text's bytes and end marker, given contexts of up to ``depth`` bytes
    ``bits_per_byte``  ``score`` as a code length per byte, counting the end marker as one byte
    ``base_score``     log10 probability of the text's tokens under a unigram model with add-one smoothing
    ``n_tokens``       number of words split on ASCII whitespace, plus one end marker
    ``n_known``        number of those tokens seen in training
    ``train_tokens``   total number of tokens in the training rows

    Both models lowercase A-Z. Null texts are treated as empty, and an empty text has only the end marker. Ids are
    ignored: duplicate rows are each counted and scored. With no training rows, every bit has probability 0.5.
    """
    if depth not in context_tree.SUPPORTED_DEPTHS:
        raise ValueError(f"depth must be in {context_tree.SUPPORTED_DEPTHS}")
    is_training = F.coalesce(is_training, F.lit(False))
    is_known = (F.col("count") > 0).alias("known")

    extract_ngrams = partial(context_tree.byte_grams, depth=depth)
    ngrams = materialize(
        count_items(docs, is_training, extract_ngrams, "long"), "grams"
    )
    ngrams = materialize(
        context_tree.compute_ngram_probabilities(ngrams, depth), "context-tree"
    )

    words = materialize(
        count_items(docs, is_training, arrays.spaced_words, "string"), "words"
    )
    num_end_tokens = docs.filter(is_training).count()
    num_words, num_distinct_words = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(is_known)
    ).first()
    num_tokens = num_words + num_end_tokens
    vocab_size = num_distinct_words + bool(num_end_tokens)
    smoothed_total = num_tokens + vocab_size + 1
    words = words.withColumn("log10_p", F.log10((F.col("count") + 1) / smoothed_total))

    tables = {
        "bytes": ItemTable(extract_ngrams, ngrams.select("*", is_known)),
        "words": ItemTable(arrays.spaced_words, words.select("*", is_known)),
    }
    scores = F.struct(
        (F.col("words.items") + 1).alias("n_tokens"),
        (F.col("words.known") + int(num_end_tokens > 0)).alias("n_known"),
        F.lit(num_tokens).cast("long").alias("train_tokens"),
        (
            F.col("words.log10_p") + math.log10((num_end_tokens + 1) / smoothed_total)
        ).alias("base_score"),
        F.col("bytes.log10_p").alias("score"),
        (-F.col("bytes.log10_p") / math.log10(2) / F.col("bytes.items")).alias(
            "bits_per_byte"
        ),
    )
    tmp_col = unique_column_name(docs)
    sums = sum_per_document(docs, F.struct(*columns), tables, frequent_items).select(
        "carried.*", scores.alias(tmp_col)
    )
    return expand_struct(sums, F.col(tmp_col)).drop(tmp_col)
