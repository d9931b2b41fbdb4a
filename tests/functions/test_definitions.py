import pytest
from pyspark.sql import functions as F

from flightops.functions import flights, labels
from flightops.schemas import DOUBLE, INT, STRING
from tests import build
from tests.compare import collect_rows


def delay_band(value):
    return labels.threshold_band(value, labels.DELAY_RATE_THRESHOLDS)


def cancellation_band(value):
    return labels.threshold_band(value, labels.CANCELLATION_RATE_THRESHOLDS)


def status_if_flown(delay):
    return flights.delay_category(F.lit(0), delay)


def status_if_cancelled(delay):
    return flights.delay_category(F.lit(1), delay)


FUNCTION_CASES = {
    flights.departure_hour: (
        STRING,
        {"0001-0559": 0, "1800-1859": 18, "xx": None, "": None, None: None},
    ),
    flights.season: (
        INT,
        {
            12: "Winter",
            2: "Winter",
            3: "Spring",
            8: "Summer",
            9: "Fall",
            13: "Fall",
            None: "Fall",
        },
    ),
    flights.airline_code: (
        STRING,
        {" aa ": "aa", "\tAA": "\tAA", "  ": "UNKNOWN", None: "UNKNOWN"},
    ),
    flights.left_late: (DOUBLE, {14.9: False, 15: True}),
    flights.arrived_late: (DOUBLE, {15: False, 15.1: True}),
    status_if_flown: (
        DOUBLE,
        {
            None: "On time",
            14: "On time",
            15: "Delayed",
            59: "Delayed",
            60: "Severe delay",
        },
    ),
    status_if_cancelled: (DOUBLE, {None: "Cancelled", 90: "Cancelled"}),
    labels.risk_band: (
        DOUBLE,
        {
            0: "Low risk",
            0.199: "Low risk",
            0.2: "Moderate risk",
            0.349: "Moderate risk",
            0.35: "High risk",
            None: None,
        },
    ),
    delay_band: (DOUBLE, {19.9: 0, 20: 20, 39.9: 30, 40: 40, 100: 40, None: None}),
    cancellation_band: (DOUBLE, {9.99: 0, 10: 10, 30: 30, 50: 50}),
    labels.weekday_name: (
        INT,
        {1: "Monday", 7: "Sunday", 0: None, 9: None, None: None},
    ),
    labels.block_hour_label: (STRING, {"1800-1859": "18:00", None: None}),
    labels.block_range_label: (
        STRING,
        {"1800-1859": "18:00 to 18:59", "xx": "xx: to :", None: None},
    ),
}


@pytest.mark.parametrize("define", FUNCTION_CASES)
def test_column_function_boundary_values(define):
    data_type, expected = FUNCTION_CASES[define]
    assert (
        dict(
            zip(
                expected,
                build.evaluate_expression(define("value"), data_type, expected),
            )
        )
        == expected
    )


def test_route_omits_null_airports():
    df = build.flights({}, dict(origin=None), dict(origin=None, dest=None))
    assert collect_rows(df.select(flights.route())) == [("AAA-BBB",), ("BBB",), ("",)]


def test_flight_can_be_delayed_without_being_operated():
    df = build.flights(
        dict(depdel15=None), dict(depdel15=1, cancelled=1), dict(depdel15=1, diverted=1)
    )
    flags = df.select(flights.is_delayed(), flights.is_operated())
    assert collect_rows(flags) == [(False, True), (True, False), (True, False)]
