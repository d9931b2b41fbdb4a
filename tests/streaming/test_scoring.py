from flightops.jobs.outlook import refresh_outlook_levels
from flightops.sources import tables
from flightops.sources.parquet import ParquetTable
from flightops.streaming import scoring
from tests import build
from tests.build import make_event_json
from tests.compare import assert_same_rows
from tests.faults import stopped_after


def test_scores_each_event_once_using_most_specific_group_with_enough_samples(
    feed, warehouse
):
    refresh_outlook_levels(
        build.make_predictions_df(
            *(dict(flightdate=build.make_date(n)) for n in range(30))
        ),
        warehouse,
    )
    with stopped_after(ParquetTable, "append_batch"):
        feed.run(
            scoring.start_event_outlook,
            make_event_json(),
            make_event_json(airline=None),
        )
    feed.run(
        scoring.start_event_outlook,
        make_event_json(dest=None),
        make_event_json(origin=None),
        None,
    )
    matched_stats = (30, 0.25, "Moderate risk")
    expected = [
        (0, 1, *matched_stats),
        (1, 2, *matched_stats),
        (2, 4, *matched_stats),
        (3, None, None, None, None),
    ]
    assert_same_rows(warehouse.read(tables.EVENT_OUTLOOK).drop("event_time"), expected)
