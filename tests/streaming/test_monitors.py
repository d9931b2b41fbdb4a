from flightops.operators.runs import build_feed_sessions
from flightops.sources import tables
from flightops.sources.parquet import ParquetTable
from flightops.streaming import monitors
from tests.build import NOON, at, make_event_json
from tests.compare import assert_same_rows, list_data_files, collect_rows
from tests.faults import stopped_after


def make_events_at(*event_times, **fields):
    return [
        make_event_json(event_time=event_time, **fields) for event_time in event_times
    ]


def test_late_event_updates_its_bucket_across_batch_replay(feed, warehouse):
    feed.run(
        monitors.start_volume, *make_events_at(at(0, 9), at(0, 10), at(5_000)), None
    )
    with stopped_after(ParquetTable, "upsert"):
        feed.run(monitors.start_volume, *make_events_at(NOON, NOON))
    feed.run(monitors.start_volume, *make_events_at(NOON))
    assert_same_rows(
        warehouse.read(tables.VOLUME), [(NOON, 4), (at(0, 10), 1), (at(5_000), 1)]
    )


def test_closed_bucket_is_written_once_and_evicted_from_state(feed, warehouse):
    feed.run(monitors.start_closed_volume, *make_events_at(NOON, at(9)))
    assert warehouse.read(tables.CLOSED_VOLUME).isEmpty()
    with stopped_after(
        ParquetTable, "append_batch", lambda table, *_: not table.read().isEmpty()
    ):
        feed.run(monitors.start_closed_volume, *make_events_at(NOON, at(11)))
    query = feed.run(monitors.start_closed_volume, *make_events_at(NOON, at(9), at(60)))
    assert_same_rows(
        warehouse.read(tables.CLOSED_VOLUME), [(NOON, 2), (at(9), 2), (at(11), 1)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_event_is_counted_in_five_sliding_windows_for_its_airline(feed, warehouse):
    feed.run(
        monitors.start_airline_delay_rate,
        make_event_json(event_time=at(1), dep_delay=15),
        make_event_json(cancelled=1),
    )
    feed.run(
        monitors.start_airline_delay_rate,
        make_event_json(dep_delay="99", cancelled=None),
    )
    expected = [
        (at(1), 1, 0, 0.0),
        *((at(window_end), 2, 1, 50.0) for window_end in range(2, 6)),
        (at(6), 1, 1, 100.0),
    ]
    assert_same_rows(
        warehouse.read(tables.AIRLINE_DELAY_WINDOWS).drop("airline"), expected
    )


def test_late_events_shorten_and_retract_alert_episode(feed, warehouse):
    def run_and_collect_episodes(*records):
        feed.run(monitors.start_alert_episodes, *records)
        return collect_rows(warehouse.read(tables.ALERT_EPISODES))

    assert run_and_collect_episodes(make_event_json(dep_delay=15)) == [
        (at(2), at(6), 100.0)
    ]
    with stopped_after(ParquetTable, "upsert"):
        run_and_collect_episodes(*make_events_at(at(3), at(3)))
    assert run_and_collect_episodes() == [(at(2), at(4), 100.0)]
    assert run_and_collect_episodes(*make_events_at(NOON, NOON)) == []


def test_episode_extends_across_midnight_without_rewriting_earlier_partitions(
    feed, warehouse
):
    midnight = 720
    table_dir = warehouse.table(tables.ALERT_EPISODES).folder
    feed.run(monitors.start_alert_episodes, *make_events_at(at(-5_000), dep_delay=15))
    initial_files = list_data_files(table_dir)
    for minutes in (midnight - 7, midnight + 3, midnight - 2, midnight + 8):
        feed.run(
            monitors.start_alert_episodes, *make_events_at(at(minutes), dep_delay=15)
        )
    expected = [
        (at(-4_998), at(-4_994), 100.0),
        (at(midnight - 5), at(midnight + 14), 100.0),
    ]
    assert_same_rows(warehouse.read(tables.ALERT_EPISODES), expected)
    assert initial_files < list_data_files(table_dir)


def test_late_event_merges_two_sessions(feed, warehouse):
    def run_and_build_sessions(*event_times):
        feed.run(monitors.start_feed_spans, *make_events_at(*event_times))
        return build_feed_sessions(warehouse.read(tables.FEED_SPANS))

    assert run_and_build_sessions(NOON, at(10)).count() == 2
    assert collect_rows(run_and_build_sessions(at(5), NOON)) == [
        ("AAA", NOON, at(10), 4)
    ]


def test_route_status_keeps_latest_event_and_breaks_ties_by_record_id(feed, warehouse):
    feed.run(
        monitors.start_route_status,
        make_event_json(dep_delay=90),
        make_event_json(dep_delay=20),
        make_event_json(dest=None),
    )
    with stopped_after(ParquetTable, "upsert"):
        feed.run(
            monitors.start_route_status,
            make_event_json(event_time=at(-1), cancelled=1),
            make_event_json(airline=" "),
        )
    files = list_data_files(warehouse.root)
    feed.run(monitors.start_route_status, make_event_json(event_time=at(-2)))
    assert list_data_files(warehouse.root) == files
    route_status_df = warehouse.read(tables.ROUTE_STATUS).select(
        "airline", "record_id", "delay_category"
    )
    assert_same_rows(route_status_df, [("AA", 1, "Delayed"), ("UNKNOWN", 4, "On time")])
