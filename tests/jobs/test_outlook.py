import re

from flightops.jobs.outlook import answer_requests, refresh_outlook_levels
from flightops.sources import tables
from flightops.sources.predictions import write_csv_copy
from tests import build
from tests.compare import assert_same_rows, get_physical_plan, collect_rows


def test_csv_copy_table_and_precomputed_levels_return_same_results(warehouse, tmp_path):
    scored_df = build.make_predictions_df(
        *[{}] * 30, dict(origin="CCC", delay_probability=0.9), dict(origin=None)
    )
    requests_df = build.requests(
        {}, dict(airline="BB", dow=1), dict(origin="CCC"), dict(dow=2)
    )
    write_csv_copy(scored_df, str(tmp_path / "copy"))
    expected = collect_rows(
        answer_requests(requests_df, warehouse, str(tmp_path / "copy")).orderBy(
            "request_id"
        )
    )
    assert [row[1] for row in expected] == [30, 30, 1, None]

    warehouse.table(tables.PREDICTIONS).replace(scored_df)
    assert_same_rows(answer_requests(requests_df, warehouse), expected)

    for predictions_df in (
        build.make_predictions_df(dict(flightdate=build.make_date(1))),
        scored_df,
    ):
        refresh_outlook_levels(predictions_df, warehouse)
    result_df = answer_requests(requests_df, warehouse, stored_levels=True)
    assert not re.search("Expand|delay_probability", get_physical_plan(result_df))
    assert_same_rows(result_df, expected)
