import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightops.functions.parsing import (
    finite_or_null,
    to_date,
    to_integer,
    to_number,
    to_text,
    to_utc_time,
)
from flightops.schemas import DOUBLE, STRING
from tests.build import evaluate_expression

# The malformed inputs in this file are synthetic.
PARSER_CASES = {
    to_text: ({" a ": " a ", " ": " "}, [""]),
    to_number: (
        {"-3.00": -3.0, " 12.00 ": 12.0, "1.200e+01": 12.0, "+.5": 0.5, "7.": 7.0},
        [
            "",
            " ",
            "NA",
            "NaN",
            "inf",
            "-Infinity",
            "1,204.00",
            "1e999",
            "1d",
            "0x1p3",
            "1 2",
            "\t1",
            "٣",
        ],
    ),
    to_integer: (
        {"1.00": 1, "1.9": 1, "-1.9": -1, "2147483647.5": 2**31 - 1},
        ["2147483648", "-1e10", "x"],
    ),
    to_date: (
        dict.fromkeys(
            [
                "2024-01-05",
                "2024-1-5",
                " 2024-01-05 ",
                "2024-01-05T00:00",
                "2024-1-05 x",
            ],
            date(2024, 1, 5),
        ),
        [
            "",
            "2024",
            "2024-01",
            "2024-02-30",
            "2023-02-29",
            "1/5/2024",
            "12024-01-05",
            "2024-01-05x",
            "FlightDate",
        ],
    ),
    to_utc_time: (
        {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)},
        [
            "2026-01-16T12:00:00",
            "2026-01-16 12:00:00.5",
            "2026-1-16 12:00:00",
            "2026-01-16 24:00:00",
            "2026-01-16",
        ],
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parses_valid_input_and_returns_null_for_invalid(configure, parse, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases, invalid_inputs = PARSER_CASES[parse]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert (
        dict(zip(expected, evaluate_expression(parse("value"), STRING, expected)))
        == expected
    )


def test_non_finite_doubles_become_null():
    assert evaluate_expression(
        finite_or_null("value"), DOUBLE, [1.5, math.nan, math.inf, -math.inf, None]
    ) == [1.5, *[None] * 4]


def plain_number(text):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def plain_date(text):
    match = re.match(r" *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(\Z|[ T])", text)
    try:
        return match and date(*map(int, match.groups()[:3]))
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789.+-eE dfx", max_size=6), min_size=100))
def test_to_number_matches_python_reference(texts):
    assert evaluate_expression(to_number("value"), STRING, texts) == list(
        map(plain_number, texts)
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[0-9]{3,5}-[01]?[0-9]-[0-3]?[0-9][ Tx]?[0-9]?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_to_date_matches_python_reference(texts):
    assert evaluate_expression(to_date("value"), STRING, texts) == list(
        map(plain_date, texts)
    )
