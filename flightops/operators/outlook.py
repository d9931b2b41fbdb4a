"""Estimate the delay risk of itineraries from similar scored flights.

In this module, ``n`` is the number of scored flights, ``p`` their mean predicted probability of
arriving late and ``a`` their actual late rate. Scored flights are aggregated before being joined
to requests, and itineraries are deduplicated before lookup, so join sizes scale with the route
network rather than with traffic.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_of, all_not_null, explode_records
from flightops.functions.clock import iso_weekday
from flightops.functions.labels import block_range_label, risk_band, weekday_name
from flightops.session import materialize

MIN_SAMPLE_SIZE = 30
CURVE_MIN_SAMPLE_SIZE = 10
CURVE_MIN_BLOCKS = 3

ITINERARY_KEYS = ("airline", "origin", "dest", "block", "dow")


class LookupLevel(NamedTuple):
    number: int
    keys: tuple[str, ...]
    label: str


# Lookup levels in fallback order. Levels 3 and 4 are not nested, so precedence follows this order
# rather than group size. A requested weekday applies at every level.
LOOKUP_LEVELS = (
    LookupLevel(
        1,
        ("airline", "origin", "dest", "block"),
        "this airline on this route at this time",
    ),
    LookupLevel(2, ("origin", "dest", "block"), "this route at this time"),
    LookupLevel(3, ("origin", "dest"), "this route"),
    LookupLevel(4, ("origin", "block"), "this airport at this time"),
    LookupLevel(5, ("origin",), "this airport"),
)
AIRLINE_ROUTE_BLOCK, ROUTE_BLOCK, ROUTE, AIRPORT_BLOCK, AIRPORT = LOOKUP_LEVELS
CURVE_LEVELS = (ROUTE_BLOCK, AIRPORT_BLOCK)


class OutlookStats(NamedTuple):
    """Prediction aggregates for lookups: per-group stats as in ``compute_level_stats``, and one row with ``average_p``."""

    groups: DataFrame
    average: DataFrame


def with_itinerary_keys(predictions: DataFrame) -> DataFrame:
    """Add the join key columns used to match scored flights to requests."""
    return predictions.withColumns(
        {
            "airline": F.col("reporting_airline"),
            "block": F.col("deptimeblk"),
            "dow": iso_weekday("flightdate"),
        }
    )


def score_counter_exprs() -> list[Column]:
    """Return additive aggregate expressions over scored flights, for ``score_mean_exprs`` to roll up."""
    return [
        F.count("*").alias("flights"),
        F.sum("delay_probability").alias("expected_late"),
        F.count("delay_probability").alias("scored"),
        F.sum("actual_delayed").alias("late"),
        F.count("actual_delayed").alias("observed"),
    ]


def aggregate_score_counters(predictions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the score counters by the given itinerary keys."""
    return with_itinerary_keys(predictions).groupBy(*keys).agg(*score_counter_exprs())


def score_mean_exprs() -> list[Column]:
    """Return the aggregate expressions that compute ``n``, ``p`` and ``a`` from ``aggregate_score_counters`` output."""
    return [
        F.sum("flights").alias("n"),
        F.try_divide(F.sum("expected_late"), F.sum("scored")).alias("p"),
        F.try_divide(F.sum("late"), F.sum("observed")).alias("a"),
    ]


def compute_level_stats(
    predictions: DataFrame,
    levels: Sequence[LookupLevel] = LOOKUP_LEVELS,
    weekdays: bool = True,
) -> DataFrame:
    """Compute the stats for every group at each lookup level, across all days and, if ``weekdays`` is set, per weekday.

    A flight with a null key is excluded from the groups that use that key, so a null key in the
    output is always a wildcard.
    """
    grouping_sets = _build_grouping_sets(levels, all_days=True, weekdays=weekdays)
    return _aggregate_grouping_sets(
        aggregate_score_counters(predictions, *_get_grouping_keys(grouping_sets)),
        levels,
        grouping_sets,
    )


def _build_grouping_sets(
    levels: Sequence[LookupLevel], all_days: bool, weekdays: bool
) -> list[tuple[str, ...]]:
    day_key_sets = [()] * all_days + [("dow",)] * weekdays
    return [(*level.keys, *day_keys) for day_keys in day_key_sets for level in levels]


def _get_grouping_keys(grouping_sets: Sequence[tuple[str, ...]]) -> list[str]:
    return [key for key in ITINERARY_KEYS if any(key in keys for keys in grouping_sets)]


def _aggregate_grouping_sets(
    counters: DataFrame,
    levels: Sequence[LookupLevel],
    grouping_sets: Sequence[tuple[str, ...]],
) -> DataFrame:
    keys = _get_grouping_keys(grouping_sets)
    has_complete_keys = all_of(
        (F.grouping(key) == 1) | F.col(key).isNotNull() for key in keys
    )
    level = F.coalesce(
        *(F.when(all_not_null(*level.keys), level.number) for level in sorted(levels))
    )
    unused_key_cols = {
        key: F.lit(None).cast("int" if key == "dow" else "string")
        for key in ITINERARY_KEYS
        if key not in keys
    }
    return (
        counters.groupingSets(grouping_sets, *keys)
        .agg(has_complete_keys.alias("complete"), *score_mean_exprs())
        .filter("complete")
        .withColumns({"level": level, **unused_key_cols})
        .select("level", *ITINERARY_KEYS, "n", "p", "a")
    )


def compute_outlook_stats(
    predictions: DataFrame, requests: DataFrame | None = None, weekdays: bool = True
) -> OutlookStats:
    """Compute the outlook stats in a single scan. If ``requests`` is given, groups are limited to its origin airports."""
    grouping_sets = _build_grouping_sets(
        LOOKUP_LEVELS, all_days=True, weekdays=weekdays
    )
    counters = materialize(
        aggregate_score_counters(predictions, *_get_grouping_keys(grouping_sets)),
        "score-sums",
    )
    filtered_counters = (
        counters
        if requests is None
        else counters.join(requests.select("origin").distinct(), "origin", "semi")
    )
    return OutlookStats(
        _aggregate_grouping_sets(filtered_counters, LOOKUP_LEVELS, grouping_sets),
        counters.agg(*score_mean_exprs()).select(F.col("p").alias("average_p")),
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: dict[str, str], how: str
) -> DataFrame:
    """Join with null-safe equality and drop the right key columns. ``join_keys`` maps right columns to left columns."""
    right_aliases = {right_key: f"right_{right_key}" for right_key in join_keys}
    join_condition = all_of(
        F.col(right_aliases[right_key]).eqNullSafe(F.col(left_key))
        for right_key, left_key in join_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _build_candidate_groups(
    itineraries: DataFrame, levels: Sequence[LookupLevel], keys: Sequence[str]
) -> DataFrame:
    """Explode each itinerary into one row per level, with ``group_<key>`` null for keys the level does not use."""
    groups = explode_records(
        {"level": F.lit(level.number)}
        | {f"group_{key}": F.when(F.lit(key in level.keys), F.col(key)) for key in keys}
        for level in levels
    )
    return itineraries.select("*", groups)


def select_best_groups(
    itineraries: DataFrame, stats: DataFrame, min_sample_size: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Add ``level``, ``n``, ``p`` and ``a`` to distinct itineraries; all are null for an unknown airport.

    Uses the first level with at least ``min_sample_size`` flights, falling back to the airport
    level regardless of its sample size.
    """
    optional_keys = ("airline", "dest", "block")
    eligible_stats = stats.filter(
        (F.col("n") >= min_sample_size) | (F.col("level") == AIRPORT.number)
    )
    join_keys = _identity_mapping("level", "origin", "dow") | {
        key: f"group_{key}" for key in optional_keys
    }
    matched_level = F.when(F.col("n").isNotNull(), F.col("level"))
    return (
        _null_safe_join(
            _build_candidate_groups(itineraries, LOOKUP_LEVELS, optional_keys),
            eligible_stats,
            join_keys,
            "left",
        )
        .groupBy(*itineraries.columns)
        .agg(
            F.min(matched_level).alias("level"),
            *(F.min_by(name, matched_level).alias(name) for name in ("n", "p", "a")),
        )
    )


def lookup_outlook(
    df: DataFrame, stats: DataFrame, min_sample_size: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Join the ``select_best_groups`` estimate onto any rows with itinerary keys, such as requests or live events."""
    estimates = select_best_groups(
        df.select(*ITINERARY_KEYS).distinct(), stats, min_sample_size
    )
    return _null_safe_join(df, estimates, _identity_mapping(*ITINERARY_KEYS), "left")


def add_risk_comparison(estimates: DataFrame, average_df: DataFrame) -> DataFrame:
    """Derive from ``p`` the risk band, the percentage-point difference from the average, and late arrivals per 100 flights."""
    points_vs_average = F.col("points_vs_average")
    return (
        estimates.withColumns(
            {"risk": risk_band("p"), "average_p": average_df.scalar()}
        )
        .withColumn("points_vs_average", (F.col("p") - F.col("average_p")) * 100)
        .withColumn(
            "direction",
            F.when(points_vs_average >= 0, "above").when(
                points_vs_average < 0, "below"
            ),
        )
        .withColumn("late_per_100", F.rint(F.col("p") * 100).try_cast("int"))
    )


def itinerary_outlook(
    outlook_stats: OutlookStats,
    requests: DataFrame,
    min_sample_size: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Return each request with its risk estimate. ``exact`` is true if no fallback to a broader level was needed."""
    estimates = lookup_outlook(requests, outlook_stats.groups, min_sample_size)
    level = F.col("level")
    most_specific_level = F.when(
        F.col("airline").isNull(), ROUTE_BLOCK.number
    ).otherwise(AIRLINE_ROUTE_BLOCK.number)
    labeled_df = estimates.withColumns(
        {
            "label": F.coalesce(
                *(
                    F.when(level == lookup_level.number, lookup_level.label)
                    for lookup_level in LOOKUP_LEVELS
                )
            ),
            "exact": level == most_specific_level,
        }
    )
    return add_risk_comparison(labeled_df, outlook_stats.average)


def format_outlook_cards(outlook: DataFrame) -> DataFrame:
    """Format ``itinerary_outlook`` output as display text: the trip, the risk verdict and the sample it is based on."""
    trip = F.concat_ws(
        ", ",
        F.concat("origin", F.lit(" to "), "dest"),
        block_range_label("block"),
        weekday_name("dow"),
    )
    verdict = F.format_string(
        "%s: about %d in 100 arrive late, %s points %s average",
        "risk",
        "late_per_100",
        F.format_number(F.abs("points_vs_average"), 1),
        "direction",
    )
    group_label = F.concat(
        "label", F.when(F.col("dow").isNull(), "").otherwise(" on the same weekday")
    )
    fallback_note = F.when(F.col("exact"), "").otherwise("; too few match every filter")
    unit = F.when(F.col("n") == 1, " flight for ").otherwise(" flights for ")
    basis = F.concat(F.format_number("n", 0), unit, group_label, fallback_note)
    return outlook.select(
        "request_id",
        trip.alias("trip"),
        F.when(F.col("p").isNotNull(), verdict).alias("verdict"),
        F.coalesce(basis, F.concat(F.lit("No flights from "), "origin")).alias("basis"),
    )


def segment_stats(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, compute the stats of the flights matching all its filters, with no fallback."""
    segments = compute_level_stats(predictions, (AIRLINE_ROUTE_BLOCK, ROUTE_BLOCK))
    joined_df = _null_safe_join(
        requests, segments, _identity_mapping(*ITINERARY_KEYS), "left"
    )
    return joined_df.select("request_id", "n", "p", "a").fillna({"n": 0})


def day_curve(
    stats: DataFrame,
    requests: DataFrame,
    min_sample_size: int = CURVE_MIN_SAMPLE_SIZE,
    min_blocks: int = CURVE_MIN_BLOCKS,
) -> DataFrame:
    """For each request, return the risk of each time block with at least ``min_sample_size`` flights across all airlines.

    Uses the route's curve if it has at least ``min_blocks`` such blocks, otherwise the origin airport's.
    ``stats`` must be ``compute_level_stats`` output that includes ``CURVE_LEVELS``.
    """
    trip_keys = ("origin", "dest", "dow")
    is_curve_level = F.col("level").isin([level.number for level in CURVE_LEVELS])
    curve_points = stats.filter(is_curve_level & (F.col("n") >= min_sample_size)).drop(
        "airline", "a"
    )
    candidates = _build_candidate_groups(
        requests.select(*trip_keys).distinct(), CURVE_LEVELS, ["dest"]
    )
    is_route_level = F.col("level") == ROUTE_BLOCK.number
    has_enough_route_blocks = (
        F.count_if(is_route_level).over(Window.partitionBy(*trip_keys)) >= min_blocks
    )
    curves = (
        _null_safe_join(
            candidates,
            curve_points,
            _identity_mapping("level", "origin", "dow") | {"dest": "group_dest"},
            "inner",
        )
        .withColumn("chosen", is_route_level == has_enough_route_blocks)
        .filter("chosen")
        .select(
            *trip_keys,
            F.when(is_route_level, "route").otherwise("origin").alias("scope"),
            "block",
            "n",
            "p",
        )
    )
    requested_trips = requests.select(
        "request_id", *trip_keys, F.col("block").alias("asked_block")
    )
    return _null_safe_join(
        requested_trips, curves, _identity_mapping(*trip_keys), "inner"
    ).select(
        "request_id",
        "scope",
        "block",
        "n",
        "p",
        (F.col("block") == F.col("asked_block")).alias("selected"),
    )


def build_outlook_with_curve(
    outlook_stats: OutlookStats, requests: DataFrame
) -> DataFrame:
    """Join each request's estimate to its daily risk curve. A request with no curve gets one row with a null block."""
    estimates = itinerary_outlook(outlook_stats, requests).select(
        "request_id",
        "label",
        "exact",
        "n",
        "p",
        "a",
        "risk",
        "points_vs_average",
        "average_p",
    )
    curves = day_curve(outlook_stats.groups, requests).withColumnsRenamed(
        {"n": "block_n", "p": "block_p"}
    )
    return estimates.join(curves, "request_id", "left")


def evaluate_lookup_errors(
    history_df: DataFrame, test_df: DataFrame, min_sample_size: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Estimate the flights in ``test_df`` from ``history_df`` and measure the error at each lookup level.

    Level 0 holds the unmatched flights. Test flights are pre-aggregated by itinerary and outcome,
    so a high-volume itinerary is looked up only once per outcome.
    """
    outcome_counts = (
        with_itinerary_keys(
            test_df.filter(all_not_null("flightdate", "actual_delayed"))
        )
        .groupBy(*ITINERARY_KEYS, "actual_delayed")
        .agg(F.count("*").alias("copies"))
    )
    weight = F.col("copies")
    estimate = F.col("p")
    outcome = F.col("actual_delayed")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight))
        )

    # Skip the all-days groups: every test flight has a weekday, so they would never match.
    stats = _aggregate_grouping_sets(
        aggregate_score_counters(history_df, *ITINERARY_KEYS),
        LOOKUP_LEVELS,
        _build_grouping_sets(LOOKUP_LEVELS, all_days=False, weekdays=True),
    )
    return (
        select_best_groups(outcome_counts, stats, min_sample_size)
        .fillna({"level": 0})
        .groupBy("level")
        .agg(
            F.sum(weight).alias("tests"),
            weighted_mean(estimate).alias("p"),
            weighted_mean(outcome).alias("a"),
            weighted_mean((estimate - outcome) ** 2).alias("brier"),
        )
    )
