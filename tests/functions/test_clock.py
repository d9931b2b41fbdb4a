from datetime import datetime, timedelta, timezone

from flightops.functions.clock import (
    DAY,
    bucket_start,
    in_range,
    iso_weekday,
    shift_timestamp,
    in_trailing_window,
    resolve_timestamp,
    format_utc,
)
from flightops.schemas import DATE, TIME
from tests.build import NOON, at, make_date, evaluate_expression


def test_buckets_are_epoch_aligned_and_start_inclusive():
    timestamps = [at(seconds=9.999), at(seconds=10), datetime(1969, 12, 31, 23, 59, 59)]
    expected_starts = [NOON, at(seconds=10), datetime(1969, 12, 31, 23, 59, 50)]
    assert (
        evaluate_expression(
            bucket_start("value", timedelta(seconds=10)), TIME, timestamps
        )
        == expected_starts
    )


def test_one_day_shift_is_24_hours_across_dst_transition():
    assert evaluate_expression(
        shift_timestamp("value", DAY), TIME, [datetime(2026, 3, 7, 12)]
    ) == [datetime(2026, 3, 8, 12)]


def test_timestamps_are_formatted_in_utc():
    assert evaluate_expression(format_utc("value"), TIME, [NOON]) == [
        "2026-01-16 12:00:00"
    ]


def test_iso_weekday_starts_on_monday():
    assert evaluate_expression(
        iso_weekday("value"), DATE, [make_date(0), make_date(6), None]
    ) == [1, 7, None]


def test_trailing_window_includes_start_and_has_no_upper_bound():
    condition = in_trailing_window(timedelta(minutes=5), NOON, "value")
    assert evaluate_expression(condition, TIME, [at(-5, -1), at(-5), at(60)]) == [
        False,
        True,
        True,
    ]


def test_in_range_includes_both_bounds():
    condition = in_range(at(-30), NOON, "value")
    assert evaluate_expression(
        condition, TIME, [at(-30, -1), at(-30), NOON, at(0, 1)]
    ) == [False, True, True, False]


def test_resolve_timestamp_treats_naive_as_utc_and_defaults_to_now():
    paris_tz = timezone(timedelta(hours=1))
    assert resolve_timestamp(NOON) == resolve_timestamp(at(60).replace(tzinfo=paris_tz))
    assert abs(resolve_timestamp() - datetime.now(timezone.utc)) < timedelta(minutes=1)
