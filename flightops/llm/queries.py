"""Queries that run each corpus operator with its production settings, given a session and a folder of tables.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import stages
from flightops.llm.classifier import fit_classifier
from flightops.llm.decontamination import find_benchmark_matches
from flightops.llm.lm_scoring import score_texts
from flightops.llm.minhash import SimilarityConfig
from flightops.llm.near_duplicates import find_near_duplicate_groups
from flightops.llm.neighbours import PermutationIndex
from flightops.llm.quality import score_quality
from flightops.llm.repeats import remove_repeats
from flightops.llm.sharding import write_shards
from flightops.llm.stages import read_table
from flightops.llm.url_filter import apply_url_rules
from flightops.session import new_work_dir

# Each rule is (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
FOLDS, HELD_OUT_FOLD = 7, 2
NEAR_DUPLICATE_CONFIG = SimilarityConfig(words=3, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to the shared work directory in shards of at most 64 MiB and return their assignments."""
    written = write_shards(
        read_table(spark, folder, "documents"), new_work_dir(spark, "shards")
    )
    return written.select("doc_id", "shard", "depth", "n_bytes")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), rules.toDF("host", "path", "verdict")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's junk and toxicity risk from its text and site, and flag whether to keep it."""
    docs = read_table(spark, folder, "documents")
    classifier = fit_classifier(docs, read_table(spark, folder, "labels"))
    scores = score_quality(docs, classifier, *stages.site_columns(), columns=["doc_id"])
    return scores.select(
        "doc_id", "keep", "junk_risk", "toxic_risk", "junk_prior", "toxic_prior"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds. Null ids go in the training set."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    return score_texts(docs, ~F.col("held_out"), columns=["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's repeats of earlier text (100 bytes or longer) and hash the remaining bytes."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return stages.tokenize(spark, read_table(spark, folder, "documents"), folder)


def benchmark_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    matches = find_benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        (F.size("quotes") > 0).alias("contaminated"),
        F.size("quotes").cast("long").alias("n_items"),
        F.col("quotes.item_id").alias("item_ids"),
        F.array_min("quotes.edits").alias("fewest_edits"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
