"""Allow and block rules for URLs, matched by a sort-merge range join.

Reversing the host turns a rule such as ``example.org/en/`` into the key ``org.example#/en/``, which matches the
interval of keys with that prefix. Any two such intervals are nested or disjoint. Each URL gets one probe key for
its host and one per parent domain. Probes and rules are sorted together, and a single sweep with a stack of open
intervals finds each probe's innermost rule. Neither side is broadcast, so there can be as many rules as URLs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.frames import join_as_struct, sample_by_hash, text_or_empty
from flightops.session import materialize

VERDICTS = ("allow", "block")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 40
# Greater than any valid UTF-8 byte, so appending it to a key gives the upper bound of that key's interval.
_INTERVAL_END = b"\xff"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, including any port, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def _reversed_host_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _build_sort_key(labels: Column, *suffix_cols: str) -> Column:
    return (
        F.concat_ws("#", F.array_join(labels, "."), *suffix_cols)
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rule = F.concat("host", "path")
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS) & ~rule.contains("#")
    )
    deduplicated_rules = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    match_struct = F.struct(
        F.length(rule).alias("length"),
        F.size(_reversed_host_labels()).alias("labels"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated_rules.select(
        _build_sort_key(_reversed_host_labels(), "path"), match_struct.alias("fit")
    )


def _build_probe_keys(urls: DataFrame, max_labels: int) -> DataFrame:
    """Build a key per URL and domain suffix. Keys end with the host so that ``com#/`` can span several partitions."""
    depths = F.sequence(
        F.lit(1), F.least(F.size(_reversed_host_labels()), F.lit(max_labels))
    )
    domains = urls.withColumn("labels", F.explode(depths))
    return domains.select(
        _build_sort_key(
            F.slice(_reversed_host_labels(), 1, F.col("labels")), "path", "host"
        ),
        "host",
        "path",
    )


def _range_partition_id(key: Column, boundaries: list[bytes]) -> Column:
    def find_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return F.arrow_udf(find_partition_ids, "int")(key)


def _sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan a partition in key order and match each probe to the innermost rule interval containing it."""
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        row_indices, matched_rules = [], []
        for row_index, (key, rule) in enumerate(
            zip(batch["key"].to_pylist(), batch["fit"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule))
            elif stack:
                row_indices.append(row_index)
                matched_rules.append(stack[-1][1])
        matched_urls = batch.select(["host", "path"]).take(
            pa.array(row_indices, pa.int64())
        )
        yield matched_urls.append_column(
            "fit", pa.array(matched_rules, batch["fit"].type)
        )


def _find_longest_matches(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Range-partition the keys evenly, replicate each rule to the partitions it overlaps, and sweep each partition."""
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_labels = intervals.agg(F.max("fit.labels")).first()[0] or 1
    sample = _build_probe_keys(
        sample_by_hash(urls, _SAMPLES_PER_RANGE * num_partitions, "host", "path"),
        max_labels,
    )
    keys = sorted(row.key for row in sample.select("key").collect())
    boundaries = (
        [keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)]
        if keys
        else []
    )

    key = F.col("key")
    partition_ids = F.sequence(
        _range_partition_id(key, boundaries),
        _range_partition_id(F.concat(key, F.lit(_INTERVAL_END)), boundaries),
    )
    replicated_rules = intervals.withColumn("range", partition_ids).withColumn(
        "range", F.explode("range")
    )
    probes = _build_probe_keys(urls, max_labels).withColumn(
        "range", _range_partition_id(key, boundaries)
    )
    merged = probes.unionByName(
        replicated_rules, allowMissingColumns=True
    ).repartitionById(num_partitions, "range")
    matches = merged.sortWithinPartitions("key").mapInArrow(
        _sweep_partition, merged.select("host", "path", "fit").schema
    )
    return matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host.
    A rule listed with both verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Duplicate rows are
    preserved. A null rule path is treated as empty; rules without a host or a valid verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    parsed_pages = pages.withColumns(
        {"host": url_host(text_or_empty("url")), "path": url_path(text_or_empty("url"))}
    )
    distinct_urls = materialize(
        parsed_pages.select("host", "path").distinct(), "addresses"
    )
    matches = materialize(
        _find_longest_matches(distinct_urls, _build_rule_intervals(rules)), "url-rules"
    )
    joined, struct_col = join_as_struct(
        parsed_pages, matches, {"host": F.col("host"), "path": F.col("path")}, "left"
    )
    best_match = F.col(struct_col)["fit"]
    return joined.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    ).drop(struct_col)
