import json

from flightops import schemas
from flightops.operators import events
from tests import build
from tests.build import DEFAULT_EVENT, MONDAY, NOON, at, make_event_json
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

# Synthetic malformed payloads.
MALFORMED_EVENTS = (
    None,
    "",
    "null",
    "12",
    '"text"',
    "[]",
    f"[{make_event_json()}]",
    make_event_json()[:-20],
    make_event_json()[:-1],
    make_event_json() + " trailing",
    make_event_json() + make_event_json(),
    f"{make_event_json()},{make_event_json()}",
    make_event_json().replace('"', "'"),
    make_event_json() + ",{}] junk",
    make_event_json() + ',{"end_of_record":"' + " " * 400 + '"}]',
    make_event_json() + "]",
)


def collect_parsed_events(*payloads):
    return [
        row.asDict()
        for row in events.parse_events(build.make_records_df(*payloads))
        .select(*schemas.EVENT_SCHEMA.names)
        .collect()
    ]


def test_malformed_payload_parses_to_all_null_fields():
    assert collect_parsed_events(*MALFORMED_EVENTS) == [
        dict.fromkeys(DEFAULT_EVENT)
    ] * len(MALFORMED_EVENTS)


def test_numeric_type_mismatch_nulls_only_affected_field():
    invalid_fields = [
        ("dep_delay", "12.0"),
        ("dep_delay", "NaN"),
        ("arr_delay", [1]),
        ("distance", {"miles": 1}),
    ]
    invalid_fields += [
        ("cancelled", 1.0),
        ("cancelled", True),
        ("cancelled", 2**31),
        ("dep_delay", {"airline": "XX"}),
    ]
    assert collect_parsed_events(
        *(make_event_json(**{name: value}) for name, value in invalid_fields)
    ) == [DEFAULT_EVENT | {name: None} for name, _ in invalid_fields]


def test_keys_are_case_sensitive_and_duplicates_use_last_value():
    payload = '{"extra": [1], "dest": 7, "Origin": "X", "airline": "A", "airline": "\\u00e9 ", "distance": 3}'
    assert collect_parsed_events(payload) == [
        dict.fromkeys(DEFAULT_EVENT) | dict(dest="7", airline="é ", distance=3.0)
    ]


def test_duplicate_numeric_key_uses_last_value_regardless_of_type():
    values = [
        "7",
        "-0.1",
        "1.0",
        "1e2",
        str(2**100),
        '"7"',
        "true",
        "null",
        "[7]",
        '{"a":1,"a":2}',
    ]
    payloads = [
        f'{{"{name}":{first},"origin":"A","{name}":{last},"dest":"B"}}'
        for name in ("dep_delay", "cancelled")
        for first in values
        for last in values
    ]
    assert not [
        payload
        for payload, fields in zip(payloads, collect_parsed_events(*payloads))
        if fields != reference_parse_event(payload)
    ]


def reference_parse_event(payload):
    try:
        parsed = json.loads(payload)
    except ValueError:
        parsed = None
    allowed_types = {
        schemas.STRING: (str,),
        schemas.DOUBLE: (int, float),
        schemas.INT: (int,),
    }
    values = {
        field: parsed.get(field.name) if isinstance(parsed, dict) else None
        for field in schemas.EVENT_SCHEMA
    }
    typed_values = {
        field.name: value if type(value) in allowed_types[field.dataType] else None
        for field, value in values.items()
    }
    return (
        typed_values
        if -(2**31) <= (typed_values["cancelled"] or 0) < 2**31
        else typed_values | dict(cancelled=None)
    )


def make_corrupted_events():
    """Return variants of a synthetic event with a truncation, deletion or insertion at every position."""
    payload = make_event_json(dep_delay=-12.5, extra={"list": [1, "}"]})
    splits = [(payload[:index], payload[index:]) for index in range(len(payload) + 1)]
    return [
        head + tail
        for head, rest in splits
        for tail in ("", rest[1:], *(c + rest for c in '"{}[],:\\ 0e\n'))
    ]


def test_parsing_corrupted_events_matches_python_reference():
    payloads = make_corrupted_events()
    assert not [
        payload
        for payload, fields in zip(payloads, collect_parsed_events(*payloads))
        if fields != reference_parse_event(payload)
    ]


def test_column_pruning_does_not_change_valid_events():
    records_df = build.make_records_df(
        *make_corrupted_events(),
        make_event_json(dep_delay=20),
        make_event_json(cancelled=1),
    )
    pruned_df = events.get_valid_events(records_df, ["delay_category"])
    assert pruned_df.columns == [
        *records_df.columns,
        "event_time",
        "flight_date",
        "delay_category",
    ]
    assert_same_rows(
        pruned_df, events.get_valid_events(records_df).select(*pruned_df.columns)
    )


def test_valid_event_gets_defaults_route_and_delay_category():
    records_df = build.make_records_df(
        make_event_json(
            airline="  ",
            origin=None,
            cancelled=None,
            dep_delay=60,
            flight_date="2024-1-1",
        )
    )
    expected = dict(
        airline="UNKNOWN",
        origin=None,
        route="BBB",
        dep_delay=60,
        delay_category="Severe delay",
    )
    assert_same_rows(
        events.get_valid_events(records_df).select(*schemas.LIVE_FLIGHT_SCHEMA.names),
        build.live(expected),
    )


def test_each_record_is_accepted_or_rejected_with_first_failure_reason():
    expected_reasons = dict.fromkeys(MALFORMED_EVENTS, "malformed") | {
        "{}": "bad_event_time",
        make_event_json(
            event_time="2026-01-16T12:00:00", flight_date=None
        ): "bad_event_time",
        make_event_json(flight_date="2025-02-30"): "bad_flight_date",
    }
    valid_payloads = [make_event_json(), make_event_json(dep_delay="late")]
    records_df = build.make_records_df(*expected_reasons, *valid_payloads)
    assert (
        dict(
            collect_rows(
                events.get_rejected_records(records_df).select("value", "reason")
            )
        )
        == expected_reasons
    )
    assert collect_rows(events.get_valid_events(records_df).select("value")) == [
        (payload,) for payload in valid_payloads
    ]


def test_repairs_only_unambiguous_timestamps_and_dates():
    records_df = build.make_records_df(
        make_event_json(
            event_time="2026-01-16T12:00:00.75Z", flight_date="12/1/2025 12:00:00 AM"
        ),
        make_event_json(event_time="2026-01-16T12:00:00+02:00"),
        make_event_json(event_time="soon"),
        make_event_json(flight_date="13/1/2025"),
        "{",
    )
    repaired_df = events.repair_rejected_events(records_df).select(
        "record_id", "event_time", "flight_date"
    )
    assert collect_rows(repaired_df) == [(0, str(NOON), "2025-12-1")]


def test_json_is_parsed_once_with_multiple_filters():
    filtered_df = events.get_valid_events(
        build.make_records_df(make_event_json())
    ).filter("airline <> 'UNKNOWN' AND dep_delay > 0")
    assert get_physical_plan(filtered_df, "formatted").count("from_json(") == 1


def test_raw_row_is_serialized_without_validation_and_with_explicit_nulls():
    raw_df = build.raw(
        dict(
            flightdate="x",
            reporting_airline=" é",
            depdelay="inf",
            cancelled="",
            dest="",
        )
    )
    ((payload,),) = collect_rows(
        events.encode_events(events.flights_to_events(raw_df, NOON))
    )
    assert json.loads(payload) == DEFAULT_EVENT | dict(
        flight_date="x", airline=" é", dep_delay=None, dest=None
    )


def test_encoded_flight_round_trips_to_live_flight():
    encoded_df = events.encode_events(
        events.flights_to_events(build.raw(dict(cancelled="1.9")), NOON)
    )
    valid_df = events.get_valid_events(encoded_df).select(
        "event_time", "flight_date", "delay_category"
    )
    assert collect_rows(valid_df) == [(NOON, MONDAY, "Cancelled")]


MULTI_BATCH_EVENTS = (
    make_event_json(arr_delay=15, dep_delay=-2),
    dict(
        value=make_event_json(arr_delay=16, dep_delay=10), received_at=at(seconds=4.999)
    ),
    make_event_json(airline=None),
    "{",
    dict(
        value=make_event_json(arr_delay=None, dep_delay=None, cancelled=1),
        received_at=at(seconds=5),
    ),
    dict(value=None, received_at=at(seconds=10)),
)


def test_batch_stats_exclude_unknown_airlines_and_are_never_null():
    stats_df = events.compute_airline_batch_stats(
        events.get_valid_events(build.make_records_df(*MULTI_BATCH_EVENTS))
    )
    assert_same_rows(
        stats_df,
        [
            (at(seconds=5), "AA", 2, 1, 2, 0, 8.0),
            (at(seconds=10), "AA", 1, 0, 0, 1, 0.0),
        ],
    )


def test_batch_audit_includes_malformed_records():
    expected = [
        (at(seconds=5), 4, 3, 1),
        (at(seconds=10), 1, 1, 1),
        (at(seconds=15), 1, 0, 0),
    ]
    assert_same_rows(
        events.audit_batches(build.make_records_df(*MULTI_BATCH_EVENTS)), expected
    )


def test_minute_rollup_uses_ratio_of_sums_and_is_idempotent():
    stats_df = build.make_counters_df(
        dict(flights=1, delayed_flights=1), dict(flights=15, batch_time=at(seconds=59))
    )
    rollup_df = events.roll_up_counters_by_minute(stats_df)
    assert collect_rows(rollup_df) == [(NOON, "AA", 16, 1, 0, 0, 0.0, 6.2)]
    assert_same_rows(
        events.roll_up_counters_by_minute(rollup_df, "minute_start"), rollup_df
    )
