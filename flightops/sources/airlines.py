"""Airline name lookup, read from the warehouse with a built-in fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.functions.aggregates import explode_records
from flightops.sources import tables
from flightops.sources.warehouse import WarehouseSource, open_warehouse

# Codes and short names of the US carriers in the on-time reports.
US_CARRIERS = {
    "AA": "American",
    "DL": "Delta",
    "UA": "United",
    "WN": "Southwest",
    "B6": "JetBlue",
    "AS": "Alaska",
    "NK": "Spirit",
    "F9": "Frontier",
    "G4": "Allegiant",
    "HA": "Hawaiian",
    "YX": "Republic",
    "OO": "SkyWest",
    "9E": "Endeavor",
    "MQ": "Envoy",
    "OH": "PSA",
    "YV": "Mesa",
    "QX": "Horizon",
    "C5": "CommuteAir",
    "ZW": "Air Wisconsin",
    "G7": "GoJet",
}


def read_airlines(spark: SparkSession, location: WarehouseSource) -> DataFrame:
    """Read the warehouse's ``airlines`` table, falling back to ``US_CARRIERS`` if it does not exist."""
    warehouse = open_warehouse(spark, location)
    if warehouse.has(tables.AIRLINES):
        return warehouse.read(tables.AIRLINES)
    carriers = (
        {"airline": F.lit(code), "airline_name": F.lit(name)}
        for code, name in US_CARRIERS.items()
    )
    return spark.range(1, numPartitions=1).select(explode_records(carriers))
