"""Classify text as junk or toxic with two logistic regression models trained on labelled documents.

The junk model uses style features: character class distribution and word repetition. The toxicity model uses
marker words, which are also learned from the labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm import arrays
from flightops.llm.frames import (
    broadcast_if_small,
    map_texts,
    sample_by_hash,
    text_or_empty,
)
from flightops.llm.minhash import iter_shingle_sets
from flightops.session import materialize

MAX_EXAMPLES = 20_000
MAX_MARKERS = 50_000
DEFECT_TYPES = ("junk", "toxic")

# A marker word needs this toxic rate among its documents, and this log-likelihood ratio (nats) over the base rate.
_MIN_MARKER_TOXIC_RATE = 0.7
_MIN_MARKER_EVIDENCE = 12.0
_L2_PENALTY = 0.3

# Character classes whose relative frequencies are features. All other ASCII characters form one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "|",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (index for index, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(128)
    ]
    + [0] * 128
)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model. ``prior`` is the log-odds of the positive class in the training set."""

    weights: np.ndarray
    intercept: float
    prior: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Fit an L2-regularised model on standardised features using Newton's method.

        If the labels contain only one class, return a constant model that never predicts the defect.
        """
        if labels.all() or not labels.any():
            fallback_log_odds = -np.log(len(labels) + 100.0)
            return cls(
                np.zeros(features.shape[1]), fallback_log_odds, fallback_log_odds
            )
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        weights, step = np.zeros(design.shape[1]), np.inf

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
                + _L2_PENALTY * weights @ weights / 2
            )

        while np.abs(step).max() > 1e-7:
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + _L2_PENALTY * weights
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights = weights - step
        coefficients = weights[:-1] / scale
        return cls(
            coefficients,
            weights[-1] - coefficients @ mean,
            np.log(labels.mean() / (1 - labels.mean())),
        )


def _count_words_per_text(
    word_ids: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row ID, word ID and term frequency of each distinct word in each text."""
    keys = np.sort(row_ids << 32 | word_ids)
    starts = np.flatnonzero(arrays.change_mask(keys))
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(np.append(starts, len(keys))),
    )


def _extract_features(texts: pa.Array, markers: pa.Array) -> dict[str, np.ndarray]:
    """Return a feature matrix for each defect type, with one row per text."""
    num_texts = len(texts)
    num_classes = len(_CHAR_CLASSES) + 1
    data, offsets = arrays.to_bytes(texts)
    char_freqs = np.bincount(
        arrays.offsets_to_segment_ids(offsets) * num_classes
        + _BYTE_TO_CHAR_CLASS[data],
        minlength=num_texts * num_classes,
    )
    char_freqs = (
        char_freqs.reshape(num_texts, num_classes)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words, offsets = arrays.tokenize_words(texts)
    encoded = words.dictionary_encode()
    num_words = np.diff(offsets)
    row_ids, word_ids, term_freqs = _count_words_per_text(
        encoded.indices.to_numpy(), arrays.offsets_to_segment_ids(offsets)
    )
    repeat_rate = np.bincount(row_ids, term_freqs - 1, num_texts) / np.maximum(
        num_words, 1
    )
    collision_prob = np.bincount(
        row_ids, term_freqs * (term_freqs - 1), num_texts
    ) / np.maximum(num_words * num_words, 1)
    num_markers = np.bincount(
        row_ids,
        (arrays.lookup_indices(encoded.dictionary, markers) < len(markers))[word_ids],
        num_texts,
    )
    log_length = np.log1p(num_words)
    return {
        "junk": np.column_stack(
            [
                char_freqs,
                np.sqrt(char_freqs),
                repeat_rate,
                np.sqrt(collision_prob),
                log_length,
            ]
        ),
        "toxic": np.column_stack(
            [
                num_markers > 0,
                np.log1p(num_markers),
                num_markers / np.sqrt(num_words + 1),
                log_length,
            ]
        ),
    }


@dataclass(frozen=True)
class DocumentClassifier:
    markers: pa.Array
    models: dict[str, LogisticModel]

    def _log_odds(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, self.markers)
        return arrays.to_struct_array(
            **{
                defect: model.log_odds(features[defect])
                for defect, model in self.models.items()
            }
        )

    def log_odds(self) -> Column:
        """Return a struct column with the log-odds of each defect type, computed from the ``text`` column."""
        return map_texts(self._log_odds, "struct<junk: double, toxic: double>")


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Compute a single MinHash value per text. Near-duplicates usually share the same value."""
    return pa.array(
        [
            shingles[0] if len(shingles) else None
            for shingles in iter_shingle_sets(texts, width=3)
        ],
        pa.int64(),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled texts. If a document has conflicting labels, it is treated as having the defect.

    Near-duplicates collapse to one example. Otherwise, every rare word in a heavily duplicated toxic text
    would become a marker.
    """
    label_aggs = [F.max(defect).alias(defect) for defect in DEFECT_TYPES]
    defects = labels.select(
        "doc_id",
        (F.col("quality") == 0).alias("junk"),
        (F.col("toxic") == 1).alias("toxic"),
    )
    sampled_labels = materialize(
        sample_by_hash(defects, max_examples, "doc_id")
        .groupBy("doc_id")
        .agg(*label_aggs),
        "labels",
    )
    texts = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", text_or_empty().alias("text")
    )
    sample = texts.join(broadcast_if_small(sampled_labels), "doc_id").withColumn(
        "family", map_texts(_min_shingle_hash, "long")
    )
    return materialize(
        sample.groupBy("family", *DEFECT_TYPES).agg(F.min("text").alias("text")),
        "examples",
    )


def _select_marker_words(examples: DataFrame, max_markers: int) -> pa.Array:
    """Select words whose documents are toxic significantly more often than the base rate."""
    labelled = examples.filter(F.col("toxic").isNotNull()).withColumn(
        "toxic", F.col("toxic").cast("double")
    )
    base_rate = labelled.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.string())
    words = map_texts(
        lambda texts: arrays.to_list_array(*arrays.tokenize_words(texts)),
        "array<string>",
    )
    doc_words = labelled.withColumn("words", words).select(
        "toxic", F.explode(F.array_distinct("words")).alias("word")
    )
    word_stats = doc_words.groupBy("word").agg(
        F.count("*").alias("documents"), F.avg("toxic").alias("share")
    )
    rate = F.least(F.col("share"), F.lit(1 - 1e-9))
    evidence = F.col("documents") * (
        rate * F.log(rate / base_rate)
        + (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    markers = word_stats.filter(
        (rate >= max(_MIN_MARKER_TOXIC_RATE, base_rate))
        & (evidence >= _MIN_MARKER_EVIDENCE)
    )
    return (
        markers.orderBy(evidence.desc(), "word")
        .limit(max_markers)
        .toArrow()["word"]
        .combine_chunks()
    )


def _extract_feature_arrays(texts: pa.Array, markers: pa.Array) -> pa.Array:
    return arrays.to_struct_array(
        **{
            defect: pa.array(matrix.tolist())
            for defect, matrix in _extract_features(texts, markers).items()
        }
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_markers: int = MAX_MARKERS,
) -> DocumentClassifier:
    """Fit on at most ``max_examples`` documents with ``labels`` (``doc_id`` plus binary ``quality`` and ``toxic``).

    The model is shipped to every task, so it keeps only the ``max_markers`` marker words with the strongest evidence.
    Null labels, IDs and texts are skipped. A defect type without both positive and negative examples is
    never predicted.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    markers = _select_marker_words(examples, max_markers)
    features = map_texts(
        partial(_extract_feature_arrays, markers=markers),
        "struct<junk: array<double>, toxic: array<double>>",
    )
    features_df = examples.select(
        *DEFECT_TYPES, features.alias("features"), F.xxhash64("text").alias("order")
    )
    table = features_df.orderBy("order").limit(max_examples).toArrow().flatten()
    models = {}
    for defect, dummy_features in _extract_features(pa.array([""]), markers).items():
        labelled = table.filter(table[defect].is_valid())
        matrix = np.array(labelled[f"features.{defect}"].to_pylist()).reshape(
            -1, dummy_features.shape[1]
        )
        models[defect] = LogisticModel.fit(
            matrix, labelled[defect].to_numpy().astype(float)
        )
    return DocumentClassifier(markers, models)
