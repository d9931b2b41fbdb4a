from flightops.operators.rebooking import rebook_cancelled_flights
from flightops.sources.tables import TIMED_FLIGHTS
from tests import build
from tests.build import at
from tests.compare import assert_same_rows


def make_flight(flight_id, dep_minute, arr_minute, **overrides):
    return (
        dict(flight_id=flight_id, sched_dep=at(dep_minute), sched_arr=at(arr_minute))
        | overrides
    )


def test_rebooks_onto_earliest_arrival_departing_at_or_after_cancelled_flight():
    flights = [
        make_flight(1, 0, 120, cancelled=1),
        make_flight(10, -1, 60),
        make_flight(11, 0, 100, arrdelay=90.0),
        make_flight(13, 30, 150, arrdelay=None),
        make_flight(12, 40, 160, arrdelay=-10.0),
        make_flight(14, 5, 50, diverted=1),
        make_flight(15, 5, 50, dest="bbb"),
        make_flight(16, 5, 5),
        make_flight(2, 41, 100, cancelled=1),
        make_flight(17, 50, 110, arrdelay=9_000.0),
        make_flight(18, 5_000, 5_100, arrdelay=0.5),
        make_flight(3, 5_001, 5_100, cancelled=1),
        make_flight(4, 0, 0, cancelled=1),
        make_flight(5, 0, 120, cancelled=1, origin=None),
    ]
    flights_df = build.make_df(
        TIMED_FLIGHTS.schema,
        flights,
        dict(origin="AAA", dest="BBB", cancelled=0, diverted=0),
    )
    expected = [
        (1, 12, 30.0),
        (2, 18, 5_000.5),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ]
    assert_same_rows(rebook_cancelled_flights(flights_df), expected)
