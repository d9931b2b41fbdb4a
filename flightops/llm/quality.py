"""Document quality scoring with hierarchical empirical Bayes.

Defects cluster by site. Each host's defect rate is shrunk towards the corpus rate, and each path's rate towards
its host's, with pseudo-counts estimated from the between-site variance in this corpus. Small sites therefore stay
close to their parent's rate and large sites to their observed rate. The path's leave-one-out rate is the prior
that is combined with the classifier's evidence for each document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.classifier import DEFECT_TYPES, DocumentClassifier
from flightops.llm.frames import (
    broadcast_if_small,
    join_as_struct,
    unique_column_name,
    text_or_empty,
)
from flightops.llm.url_filter import url_host, url_path
from flightops.session import materialize

# Bounds on a prior's pseudo-count, and the cap on a site's contribution to a document's log-odds.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9
_MAX_SITE_EFFECT = 4.0
_EPSILON = 1e-9


@dataclass(frozen=True)
class ShrinkagePrior:
    """The corpus-wide rate of a defect and the pseudo-counts of the host-level and path-level priors."""

    rate: float
    host_strength: float
    path_strength: float


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and first path directory, which is empty for a top-level page."""
    return url_host(url), F.regexp_extract(url_path(url), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return F.log(
        F.greatest(probability, F.lit(_EPSILON))
        / F.greatest(1 - probability, F.lit(_EPSILON))
    )


def _estimate_prior_strength(
    ss_within: float,
    dof_within: int,
    ss_between: float,
    dof_between: int,
    effective_n: float,
) -> float:
    """Estimate the ratio of within-group to between-group variance from one-way ANOVA sums of squares."""
    if not dof_within or not dof_between:
        return _STRONGEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_n
    return (
        min(max(var_within / var_between, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if var_between > 0
        else _STRONGEST_PRIOR
    )


def _aggregate_site_stats(evidence: DataFrame) -> DataFrame:
    """Aggregate document counts and defect probability sums per path, joined with the totals for its host."""
    aggregations = [F.count("*").alias("n")]
    for defect in DEFECT_TYPES:
        probability = _sigmoid(F.col("log_odds")[defect])
        aggregations += [
            F.sum(probability).alias(defect),
            F.sum(probability * probability).alias(f"{defect}_squares"),
        ]
    paths = evidence.groupBy("host", "path").agg(*aggregations)
    hosts = paths.groupBy("host").agg(
        *(F.sum(name).alias(f"host_{name}") for name in ("n", *DEFECT_TYPES))
    )
    return paths.join(hosts, "host")


def _estimate_shrinkage(site_stats: DataFrame, defect: str) -> ShrinkagePrior:
    """Estimate the shrinkage prior from per-site aggregates using the method of moments."""
    n = F.col("n").cast("double")
    host_n = F.col("host_n")
    total = F.col(defect)
    sums = site_stats.agg(
        F.sum("n").alias("documents"),
        F.count("*").alias("paths"),
        F.count_distinct("host").alias("hosts"),
        F.sum(total).alias("total"),
        F.sum(f"{defect}_squares").alias("by_document"),
        F.sum(total * total / n).alias("by_path"),
        F.sum(total * F.col(f"host_{defect}") / host_n).alias("by_host"),
        F.sum(n * n / host_n).alias("path_weights"),
        F.sum(n * host_n).alias("host_weights"),
    ).first()
    if not sums.paths:
        return ShrinkagePrior(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)
    num_docs = sums.documents
    rate = sums.total / sums.documents
    between_hosts = (
        sums.by_host - rate * sums.total,
        sums.hosts - 1,
        num_docs - sums.host_weights / num_docs,
    )
    between_paths = (
        sums.by_path - sums.by_host,
        sums.paths - sums.hosts,
        num_docs - sums.path_weights,
    )
    return ShrinkagePrior(
        rate,
        _estimate_prior_strength(
            sums.by_document - sums.by_host, num_docs - sums.hosts, *between_hosts
        ),
        _estimate_prior_strength(
            sums.by_document - sums.by_path, num_docs - sums.paths, *between_paths
        ),
    )


def _site_prior(
    site: Column, doc_probability: Column, defect: str, shrinkage: ShrinkagePrior
) -> Column:
    """Return the leave-one-out posterior rate of the document's path, excluding ``doc_probability``."""
    rate = F.lit(shrinkage.rate)
    for prefix, strength in (
        ("host_", shrinkage.host_strength),
        ("", shrinkage.path_strength),
    ):
        rate = (site[prefix + defect] - doc_probability + strength * rate) / (
            site[prefix + "n"] - 1 + strength
        )
    return rate


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    columns: Sequence[str] = ("*",),
    max_risk: float = 0.5,
) -> DataFrame:
    """Return ``columns`` plus ``junk_prior``, ``junk_risk``, ``toxic_prior``, ``toxic_risk`` and ``keep`` per row.

    ``host`` and ``path`` identify a document's site, as returned by ``parse_url_site`` for a crawled page. A
    document is kept unless a risk exceeds ``max_risk`` or its text is null or blank. A null host or path is treated
    as a regular site. Ids are ignored; duplicate rows are each counted and get the same result.

    Texts are classified once. Only per-site aggregates are shuffled, so a dominant host does not cause skew.
    """
    scored, quality_cols = _build_quality_columns(
        docs, classifier, host, path, columns, max_risk
    )
    return scored.withColumns(quality_cols).drop(*scored.columns[-2:])


def filter_by_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    max_risk: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``keep``, preserving the input schema."""
    scored, quality_cols = _build_quality_columns(
        docs, classifier, host, path, ["*"], max_risk
    )
    return scored.filter(quality_cols["keep"]).drop(*scored.columns[-2:])


def _build_quality_columns(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    columns: Sequence[str],
    max_risk: float,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a DataFrame of ``columns`` followed by two temporary columns, and the quality expressions over them."""
    evidence_col = unique_column_name(docs, "_evidence")
    evidence = F.struct(
        F.xxhash64(host).alias("host"),
        F.xxhash64(path).alias("path"),
        text_or_empty().rlike(r"\S").alias("has_text"),
        classifier.log_odds().alias("log_odds"),
    )
    classified = materialize(
        docs.select(*columns, evidence.alias(evidence_col)), "evidence"
    )
    site_stats = materialize(
        _aggregate_site_stats(classified.select(f"{evidence_col}.*")), "sites"
    )
    doc = F.col(evidence_col)
    scored, site_col = join_as_struct(
        classified,
        broadcast_if_small(site_stats),
        {"host": doc["host"], "path": doc["path"]},
        "left",
    )

    quality_cols, keep = {}, doc["has_text"]
    for defect in DEFECT_TYPES:
        log_odds = doc["log_odds"][defect]
        model_prior = float(classifier.models[defect].prior)
        prior = _site_prior(
            F.col(site_col),
            _sigmoid(log_odds),
            defect,
            _estimate_shrinkage(site_stats, defect),
        )
        max_effect = F.lit(_MAX_SITE_EFFECT)
        risk = _sigmoid(
            log_odds
            + F.greatest(
                F.least(_log_odds(prior) - model_prior, max_effect), -max_effect
            )
        )
        quality_cols |= {f"{defect}_prior": prior, f"{defect}_risk": risk}
        keep &= risk <= max_risk
    return scored, quality_cols | {"keep": keep}
