import pytest

from flightops import schemas
from flightops.sources import tables
from flightops.sources.airlines import US_CARRIERS, read_airlines
from flightops.sources.predictions import read_predictions, write_csv_copy
from flightops.sources.warehouse import open_warehouse
from tests import build
from tests.compare import assert_same_rows, collect_rows

SAMPLE_PREDICTIONS = (
    {},
    dict(delay_probability=1e-17, origin=' a,"b '),
    dict(delay_probability=0.1 + 0.2),
    dict.fromkeys(schemas.PREDICTION_SCHEMA.names),
)


def test_prefers_table_over_csv_and_both_return_same_rows(warehouse):
    predictions_df = build.make_predictions_df(*SAMPLE_PREDICTIONS)
    write_csv_copy(predictions_df, str(warehouse.root / "predictions.csv"))
    from_csv = read_predictions(warehouse)
    warehouse.table(tables.PREDICTIONS).replace(predictions_df)
    from_table = read_predictions(warehouse)

    assert (from_csv.source, from_table.source) == ("csv", "table")
    for _, df in (from_csv, from_table):
        assert df.dtypes == predictions_df.dtypes
        assert_same_rows(df, predictions_df)


def test_unreachable_database_falls_back_to_csv_with_any_column_order(spark, tmp_path):
    csv_path = tmp_path / "copy.csv"
    csv_path.write_text(
        "actual_delayed,delay_probability,Model,DepTimeBlk,Dest,Origin,Reporting_Airline,FlightDate\n"
        "0.0,0.25,second,0800-0859,BBB,AAA,AA,2024-01-01\n"
    )
    source, df = read_predictions(
        open_warehouse(spark, "jdbc:derby:memory:absent"), str(csv_path)
    )
    assert source == "csv"
    assert_same_rows(df, build.make_predictions_df({}))


def test_raises_when_table_and_csv_are_both_missing(warehouse):
    with pytest.raises(FileNotFoundError, match="second_predictions"):
        read_predictions(warehouse, table_name="second_predictions")


def test_stored_airline_names_replace_defaults(spark, warehouse):
    assert dict(collect_rows(read_airlines(spark, warehouse))) == US_CARRIERS
    warehouse.table(tables.AIRLINES).replace(build.make_airlines_df(AA="Alpha Air"))
    assert collect_rows(read_airlines(spark, warehouse)) == [("AA", "Alpha Air")]
