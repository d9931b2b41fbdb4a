import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightops.llm.classifier import DEFECT_TYPES, LogisticModel, fit_classifier
from flightops.llm.quality import filter_by_quality, score_quality, parse_url_site
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def single_site_columns():
    return F.lit("host"), F.lit(None)


def labelled_text(number):
    """Return a synthetic (text, quality, toxic) example. Every fifth text is corrupted and every seventh has a mock insult."""
    words = generate_text(number, 30 + number % 90).split()
    is_junk = number % 5 == 0
    is_toxic = number % 7 == 0
    if is_junk:
        corrupted_variants = [
            [f"{word}$$$" for word in words],
            [*map(str.upper, words)],
            words[:2] * 40,
        ]
        words = random.Random(number).choice(corrupted_variants)
    if is_toxic:
        words.insert(9, ["Blockhead,", "nitwit"][number % 2])
    return " ".join(words), int(not is_junk), int(is_toxic)


class StubClassifier:
    """Classifier stub that parses each document's text as its junk log-odds."""

    models = dict.fromkeys(DEFECT_TYPES, LogisticModel(np.zeros(0), 0.0, 0.0))

    def log_odds(self):
        return F.struct(
            F.col("text").cast("double").alias("junk"), F.lit(-30.0).alias("toxic")
        )


def test_classifies_held_out_documents_correctly(spark):
    texts, quality, toxic = zip(*map(labelled_text, range(700)))
    docs_df = documents(spark, enumerate(texts))
    labels = [
        *zip(range(400), quality, toxic),
        (1, None, None),
        (None, 0, 1),
        (2, 1, 0),
        (10**6, 0, 1),
    ]
    classifier = fit_classifier(
        docs_df, table(spark, LABELS_SCHEMA, labels), max_examples=300
    )
    assert sorted(classifier.markers.to_pylist()) == ["blockhead", "nitwit"]
    held_out_df = score_quality(docs_df, classifier, *single_site_columns()).filter(
        "doc_id >= 400"
    )
    predictions = [
        (row.doc_id, row.junk_risk <= 0.5, row.toxic_risk > 0.5, row.keep)
        for row in held_out_df.collect()
    ]
    assert sorted(predictions) == [
        (n, quality[n], toxic[n], quality[n] and not toxic[n]) for n in range(400, 700)
    ]


def test_ambiguous_documents_use_site_prior_and_sparse_sites_shrink_to_parent(spark):
    bad, good, ambiguous = "12", "-12", "0"
    texts_by_site = {
        ("spam", "a"): [bad] * 95 + [good] * 5,
        ("spam", "b"): [bad] * 80 + [good] * 20,
        ("news", "a"): [good] * 300,
        ("news", "forum"): [bad] * 35 + [good] * 15,
        ("wiki", None): [good] * 200,
        ("spam", "new"): [],
        ("news", "new"): [],
        (None, None): [],
        ("tiny", "a"): [bad],
    }
    rows = [
        (*site, text)
        for site, texts in texts_by_site.items()
        for text in [*texts, ambiguous]
    ]
    docs_df = table(spark, "host string, path string, text string", rows)
    scored_rows = score_quality(
        docs_df, StubClassifier(), F.col("host"), F.col("path")
    ).collect()
    risk = {
        (row.host, row.path): row.junk_risk
        for row in scored_rows
        if row.text == ambiguous
    }
    assert risk[None, None] == pytest.approx((211 + 4.5) / len(rows), abs=1e-3)
    assert (
        risk["spam", "a"] == pytest.approx(0.95, abs=0.01) and risk["news", "a"] < 0.02
    )
    assert (
        risk["news", "new"]
        < risk[None, None]
        < risk["tiny", "a"]
        < risk["spam", "new"]
        < risk["spam", "a"]
    )
    assert risk["news", "forum"] > 0.6
    assert all(
        row.keep == (row.text == good) for row in scored_rows if row.text != ambiguous
    )


def test_parse_url_site_returns_host_and_first_directory(spark):
    expected = [
        ("https://News.Example.org/forum/a/1?x=/y/", "news.example.org", "forum"),
        ("http://example.org/about#/top/", "example.org", ""),
        ("no address", "", ""),
        (None, None, None),
    ]
    urls_df = table(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(urls_df.select("url", *parse_url_site(F.col("url"))), expected)


def test_drops_only_blank_texts_without_labels(spark):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "keep", F.lit("mine")
    )
    filtered_df = filter_by_quality(
        docs_df,
        fit_classifier(docs_df, table(spark, LABELS_SCHEMA, [])),
        *single_site_columns(),
    )
    rows = filtered_df.collect()
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        [(row.doc_id, row.text) for row in rows],
        [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()],
    )
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df,
            fit_classifier(docs_df, table(spark, LABELS_SCHEMA, [(1, 1, 0)])),
            *single_site_columns(),
        ).collect()
        == []
    )
