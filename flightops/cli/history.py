"""CLI commands for the historical batch pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightops.cli.options import Command, CommandContext
from flightops.jobs import history, incremental
from flightops.operators.cleaning import clean_flights
from flightops.sources import tables
from flightops.sources.landing import land_missing_years


def run_history(run: CommandContext) -> None:
    """Land new years, load the fact table, check its row count and rebuild the marts."""
    options = run.options
    history.run_history(
        run.spark,
        options.delivery,
        options.raw_zone,
        run.warehouse,
        options.expected_rows,
        options.years,
        options.multiline,
    )


def monthly(run: CommandContext) -> str:
    """Merge new files, including late-arriving and corrected reports, into the fact table and update the marts."""
    months = incremental.run_monthly_update(
        run.options.files, run.folder_warehouse, run.options.multiline
    )
    return f"updated {len(months)} months: {', '.join(map(str, sorted(months)))}"


def land(run: CommandContext) -> None:
    """Copy the delivered year folders that are missing from the raw zone."""
    land_missing_years(
        run.spark,
        run.options.delivery,
        run.options.raw_zone,
        run.options.years,
        run.options.multiline,
    )


def profile(run: CommandContext) -> DataFrame:
    """Count the landed files, fields and rows, and show five rows."""
    return history.profile_raw_files(
        run.spark, run.options.raw_zone, run.options.multiline
    )


def load(run: CommandContext) -> None:
    """Overwrite the fact table with the cleaned rows of all landed files."""
    history.load_flights(
        run.spark, run.options.raw_zone, run.warehouse, run.options.multiline
    )


def check_count(run: CommandContext) -> None:
    """Fail unless the fact table has the expected number of rows."""
    history.require_row_count(
        run.warehouse.table(tables.FLIGHTS), run.options.expected_rows
    )


def marts(run: CommandContext) -> None:
    """Rebuild the seven marts from a single scan of the fact table."""
    history.refresh_marts(run.spark, run.warehouse, run.target)


def store_raw(run: CommandContext) -> str:
    """Store the landed files as a table of raw strings, for audits and aircraft reports."""
    row_count = history.store_raw_flights(
        run.spark, run.options.raw_zone, run.warehouse, run.options.multiline
    )
    return f"stored {row_count} rows"


def reload_months(run: CommandContext) -> DataFrame:
    """Overwrite the given month partitions of the fact table with their flights from the input files."""
    return incremental.reload_months(
        run.raw, run.folder_warehouse, run.options.months
    ).orderBy("month_start")


def upsert_reports(run: CommandContext) -> None:
    """Upsert the input files into the table that holds the latest report for each flight."""
    incremental.upsert_flight_reports(run.raw, run.folder_warehouse)


def merge_routes(run: CommandContext) -> None:
    """Merge one period's files into the route mart, without reading earlier flights."""
    incremental.merge_route_period(
        clean_flights(run.raw), run.options.period, run.folder_warehouse
    )


def sketch_aircraft(run: CommandContext) -> None:
    """Store a sketch of the aircraft seen per file and airport."""
    incremental.update_aircraft_sketches(run.raw, run.folder_warehouse)


def copy(run: CommandContext) -> str:
    """Copy a table from the warehouse to the target, overwriting the target table."""
    return f"copied {history.copy_table(run.spark, tables.SPECS_BY_NAME[run.options.table], run.warehouse, run.target)} rows"


_FILE_OPTIONS = ("--file", "--multiline")

COMMANDS = (
    Command(
        "history",
        run_history,
        ("--delivery", "--raw-zone", "--warehouse", "--expected-rows"),
        ("--years", "--multiline"),
    ),
    Command("monthly", monthly, ("--files", "--warehouse"), ("--multiline",)),
    Command("land", land, ("--delivery", "--raw-zone"), ("--years", "--multiline")),
    Command("profile", profile, ("--raw-zone",), ("--multiline",)),
    Command("load", load, ("--raw-zone", "--warehouse"), ("--multiline",)),
    Command("check-count", check_count, ("--warehouse", "--expected-rows")),
    Command("marts", marts, ("--warehouse",), ("--target",)),
    Command("store-raw", store_raw, ("--raw-zone", "--warehouse"), ("--multiline",)),
    Command(
        "reload-months",
        reload_months,
        ("--files", "--months", "--warehouse"),
        _FILE_OPTIONS,
    ),
    Command(
        "upsert-reports", upsert_reports, ("--files", "--warehouse"), _FILE_OPTIONS
    ),
    Command(
        "merge-routes",
        merge_routes,
        ("--files", "--period", "--warehouse"),
        _FILE_OPTIONS,
    ),
    Command(
        "sketch-aircraft", sketch_aircraft, ("--files", "--warehouse"), _FILE_OPTIONS
    ),
    Command("copy", copy, ("--table", "--warehouse", "--target")),
)
