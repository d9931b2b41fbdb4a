"""The high-delay alert: point-in-time evaluation, state history, episodes and threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from flightops.functions.aggregates import sum_counters, percent, explode_records, total
from flightops.functions.clock import (
    DAY,
    MINUTE,
    bucket_start,
    format_interval,
    last_tick,
    to_microseconds,
    shift_timestamp,
    in_trailing_window,
    resolve_timestamp,
)
from flightops.operators.live import live_counter_exprs, compute_delay_rate
from flightops.operators.runs import merge_intervals

# Generate the tick grid in chunks of this size so that no single row or task holds the whole time range.
_TICKS_PER_CHUNK = 10_000

PENDING, ALERTING = "Pending", "Alerting"
SWEEP_THRESHOLDS = (25.0, 30.0, 35.0, 40.0, 45.0, 50.0)


@dataclass(frozen=True)
class AlertRule:
    """A delay-rate alert rule, evaluated at ticks spaced ``every`` apart.

    The rule is breached if the delay rate over the trailing ``span``, rounded to one decimal,
    exceeds ``threshold`` percent. It fires once a breach has lasted for ``hold``.
    """

    threshold: float = 35.0
    span: timedelta = 5 * MINUTE
    every: timedelta = MINUTE
    hold: timedelta = MINUTE

    def __post_init__(self) -> None:
        if min(self.span, self.every) <= timedelta(0) or self.hold < timedelta(0):
            raise ValueError(
                "span and every must be positive, and hold must not be negative"
            )
        if self.span % self.every or self.hold % self.every:
            raise ValueError("span and hold must be whole multiples of every")

    def breached(self) -> Column:
        return (F.col("delay_rate") > self.threshold).eqNullSafe(True)

    def state(self, hold_elapsed: Column) -> Column:
        """Return NoData, Normal, Pending or Alerting. A breach is Alerting where ``hold_elapsed`` is true."""
        return (
            F.when(F.col("delay_rate").isNull(), "NoData")
            .when(~self.breached(), "Normal")
            .when(hold_elapsed, ALERTING)
            .otherwise(PENDING)
        )


HIGH_DELAY_RULE = AlertRule()


def delay_alert(
    live: DataFrame, now: datetime | None = None, rule: AlertRule = HIGH_DELAY_RULE
) -> DataFrame:
    """Evaluate the rule once at ``now``. An empty window does not count as a breach."""
    now = resolve_timestamp(now)
    rate = compute_delay_rate(live, in_trailing_window(rule.span, now))
    return rate.select(
        F.lit(now).alias("time"), "delay_rate", rule.breached().alias("breached")
    )


def slot_counts(live: DataFrame, rule: AlertRule = HIGH_DELAY_RULE) -> DataFrame:
    """Count flights and delayed flights per slot, the tumbling window between ticks. Accepts a batch or a stream."""
    counters = live_counter_exprs()
    return (
        live.groupBy(F.window("event_time", format_interval(rule.every)))
        .agg(
            counters["not_cancelled"].alias("flights"),
            counters["not_on_time"].alias("delayed"),
        )
        .select(F.col("window.start").alias("slot"), "flights", "delayed")
    )


def tick_rates(slots: DataFrame, rule: AlertRule = HIGH_DELAY_RULE) -> DataFrame:
    """Compute the delay rate at each tick whose window, ``[tick - span, tick)``, contains at least one slot."""
    return (
        slots.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(rule.span // rule.every)))
        )
        .groupBy(shift_timestamp("slot", rule.every, F.col("ahead")).alias("time"))
        .agg(*sum_counters(["flights", "delayed"]))
        .select(
            "time",
            "flights",
            F.bround(percent("delayed", "flights"), 1).alias("delay_rate"),
        )
    )


def tick_grid(bounds: DataFrame, interval: timedelta) -> DataFrame:
    """Generate one ``time`` row per tick between the two timestamps in the single-row ``bounds``, inclusive."""
    step = to_microseconds(interval)
    chunk_micros = step * _TICKS_PER_CHUNK
    first, last = map(F.unix_micros, bounds.columns)
    chunks = bounds.select(
        F.explode(F.sequence(first, last, F.lit(chunk_micros))).alias("start"),
        last.alias("last"),
    )
    ticks = F.sequence(
        "start", F.least(F.col("start") + (chunk_micros - step), "last"), F.lit(step)
    )
    exploded = chunks.repartition("start").select(F.explode(ticks).alias("tick"))
    return exploded.select(F.timestamp_micros("tick").alias("time"))


def _group_recent_rates(live: DataFrame, rule: AlertRule, lookback: int) -> GroupedData:
    """Group each tick's rate with those of the previous ``lookback`` ticks, using ``age`` as the lag.

    Each rate is exploded onto the following ticks, which avoids sorting the whole series in one task.
    """
    return (
        tick_rates(slot_counts(live, rule), rule)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
        .groupBy(shift_timestamp("time", rule.every, F.col("age")).alias("time"))
    )


def alert_states(live: DataFrame, rule: AlertRule = HIGH_DELAY_RULE) -> DataFrame:
    """Return the state (NoData, Normal, Pending or Alerting) at every tick, including gaps with no events."""
    hold_ticks = rule.hold // rule.every
    is_current = F.col("age") == 0
    tick_stats = _group_recent_rates(live, rule, hold_ticks).agg(
        F.max(F.when(is_current, F.col("flights"))).alias("flights"),
        F.max(F.when(is_current, F.col("delay_rate"))).alias("delay_rate"),
        F.count_if(rule.breached()).alias("breaches"),
    )
    first, last = (
        shift_timestamp(bucket_start(agg_fn("event_time"), rule.every), rule.every)
        for agg_fn in (F.min, F.max)
    )
    ticks = tick_grid(live.agg(first.alias("first"), last.alias("last")), rule.every)
    series = ticks.join(tick_stats, "time", "left").fillna({"flights": 0})
    return series.select(
        "time",
        "flights",
        "delay_rate",
        rule.state(F.col("breaches") > hold_ticks).alias("state"),
    )


def alert_state_at(
    live: DataFrame, now: datetime | None = None, rule: AlertRule = HIGH_DELAY_RULE
) -> DataFrame:
    """Return the ``alert_states`` row for the latest tick at or before ``now``, even if the events ended earlier."""
    tick = last_tick(now, rule.every)
    hold_ticks = rule.hold // rule.every
    recent_flights = live.filter(in_trailing_window(rule.span + rule.hold, tick))
    is_current = F.col("time") == tick
    rates = tick_rates(slot_counts(recent_flights, rule), rule).filter(
        F.col("time").between(tick - rule.hold, tick)
    )
    tick_stats = rates.agg(
        total(F.when(is_current, F.col("flights"))).alias("flights"),
        F.max(F.when(is_current, F.col("delay_rate"))).alias("delay_rate"),
        F.count_if(rule.breached()).alias("breaches"),
    )
    state = rule.state(F.col("breaches") > hold_ticks)
    return tick_stats.select(
        F.lit(tick).alias("time"), "flights", "delay_rate", state.alias("state")
    )


def alert_episodes(
    slots: DataFrame, rule: AlertRule = HIGH_DELAY_RULE, since: datetime | None = None
) -> DataFrame:
    """Return the firing time, resolution time and peak rate of each alert episode, from ``slot_counts`` output.

    Ticks before ``since`` are not evaluated.
    Consecutive breaching ticks are first merged into runs within each day. Only runs that touch
    midnight, at most two per day, then go to a single group to be merged across days.
    """
    bounds = ("first_tick", "last_tick")
    peak_rate = F.max("peak_rate").alias("peak_rate")
    breaches = (
        tick_rates(slots, rule)
        .filter(
            rule.breached() & (F.lit(True) if since is None else F.col("time") >= since)
        )
        .withColumns(
            {"day": bucket_start("time", DAY), "peak_rate": F.col("delay_rate")}
        )
        .withColumns(dict.fromkeys(bounds, F.col("time")))
    )
    previous_tick = shift_timestamp("first_tick", rule.every, -1)
    next_tick = shift_timestamp("last_tick", rule.every)
    is_intraday = bucket_start(previous_tick, DAY) == bucket_start(next_tick, DAY)
    daily_runs = merge_intervals(breaches, ["day"], bounds, rule.every, peak_rate)
    regrouped = daily_runs.withColumn("day", F.when(is_intraday, F.col("day")))
    runs = merge_intervals(regrouped, ["day"], bounds, rule.every, peak_rate)
    fired_at = shift_timestamp("first_tick", rule.hold)
    return runs.filter(fired_at <= F.col("last_tick")).select(
        fired_at.alias("fired_at"), next_tick.alias("resolved_at"), "peak_rate"
    )


def alert_threshold_sweep(
    live: DataFrame,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
    rule: AlertRule = HIGH_DELAY_RULE,
) -> DataFrame:
    """Backtest the rule at each threshold, counting breaching ticks, alerting ticks and episodes."""
    hold_ticks = rule.hold // rule.every

    def rolling_min_rate(lookback: int) -> Column:
        """Return the minimum rate over this tick and the previous ``lookback`` ticks, or null if any is missing.

        All of these ticks breach a threshold below this value.
        """
        rate = F.when(F.col("age") <= lookback, F.col("delay_rate"))
        return F.when(F.count(rate) > lookback, F.min(rate))

    def count_ticks_above(col_name: str, threshold: float) -> Column:
        return F.count_if(F.col(col_name) > threshold)

    ticks = _group_recent_rates(live, rule, hold_ticks + 1).agg(
        rolling_min_rate(0).alias("now"),
        rolling_min_rate(hold_ticks).alias("held"),
        rolling_min_rate(hold_ticks + 1).alias("held_longer"),
    )
    return ticks.select(
        explode_records(
            {
                "threshold": F.lit(float(threshold)),
                "breaching_ticks": count_ticks_above("now", threshold),
                "alerting_ticks": count_ticks_above("held", threshold),
                "episodes": count_ticks_above("held", threshold)
                - count_ticks_above("held_longer", threshold),
            }
            for threshold in thresholds
        )
    )
