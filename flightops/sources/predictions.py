"""Read flight predictions from their table, falling back to a CSV export when the table is unavailable."""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flightops.functions.parsing import parse_as
from flightops.schemas import STRING
from flightops.sources import tables
from flightops.sources.raw_csv import csv_options
from flightops.sources.storage import StoragePath
from flightops.sources.warehouse import ParquetWarehouse, Warehouse

log = logging.getLogger(__name__)


class LoadedPredictions(NamedTuple):
    source: str
    rows: DataFrame


def read_predictions(
    warehouse: Warehouse,
    csv_location: str | None = None,
    table_name: str = tables.PREDICTIONS.name,
    multiline: bool = False,
) -> LoadedPredictions:
    """Read the predictions table if it exists (source ``table``), otherwise the CSV export (source ``csv``).

    Both sources return the same column types. CSV columns are matched by header name.
    ``csv_location`` defaults to ``predictions.csv`` in the warehouse directory.
    """
    spec = replace(tables.PREDICTIONS, name=table_name)
    if warehouse.has(spec):
        return LoadedPredictions("table", warehouse.read(spec))

    if csv_location is None and isinstance(warehouse, ParquetWarehouse):
        csv_location = str(warehouse.root / "predictions.csv")
    csv_path = StoragePath(warehouse.spark, csv_location) if csv_location else None
    if csv_path is None or not csv_path.exists():
        raise FileNotFoundError(
            f"table {table_name} cannot be reached and there is no CSV copy of it"
        )
    log.warning("table %s cannot be reached; reading %s instead", table_name, csv_path)
    raw_df = warehouse.spark.read.options(**csv_options(multiline)).csv(
        csv_path.pattern
    )
    typed_cols = [
        parse_as(field.name, field.dataType).alias(field.name) for field in spec.schema
    ]
    return LoadedPredictions("csv", raw_df.select(*typed_cols))


def write_csv_copy(predictions_df: DataFrame, location: str) -> bool:
    """Export predictions to a new ``location`` as CSV with headers; return whether they must be read as multiline."""
    columns = tables.PREDICTIONS.columns
    observation = Observation()
    string_cols = [
        field.name for field in tables.PREDICTIONS.schema if field.dataType == STRING
    ]
    multiline_count = F.count_if(F.concat_ws("", *string_cols).rlike("[\r\n]")).alias(
        "line_breaks"
    )
    predictions_df.select(*columns).observe(observation, multiline_count).write.options(
        **csv_options()
    ).csv(location)
    return observation.get["line_breaks"] > 0
