"""CLI commands for listing and running the named reports."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame

from flightops.cli.options import Command, CommandContext, UsageError
from flightops.functions.clock import resolve_timestamp
from flightops.plans.catalog import REPORTS

_REPORT_PARAMETERS = ("now", "since", "split", "year", "target")


def reports(_: CommandContext) -> str:
    """List the available reports."""
    width = max(map(len, REPORTS))
    return "\n".join(
        f"{name:{width}}  {inspect.getdoc(report_fn).replace('``', '')}"
        for name, report_fn in REPORTS.items()
    )


def report(run: CommandContext) -> DataFrame | None:
    """Run a report against a warehouse without modifying its tables."""
    name = run.options.report
    accepted_params = inspect.signature(REPORTS[name]).parameters
    kwargs = {
        key: value
        for key in _REPORT_PARAMETERS
        if (value := getattr(run.options, key)) is not None
    }
    if unsupported_params := sorted(kwargs.keys() - accepted_params):
        raise UsageError(f"{name} takes no --{unsupported_params[0]}")
    if "now" in accepted_params:
        kwargs["now"] = resolve_timestamp(run.options.now)
    result_df = REPORTS[name](run.spark, run.warehouse, **kwargs)
    if run.options.output is None:
        return result_df
    result_df.write.parquet(run.options.output)
    return None


COMMANDS = (
    Command("reports", reports),
    Command(
        "report",
        report,
        ("report", "--warehouse"),
        ("--output", *(f"--{key}" for key in _REPORT_PARAMETERS)),
    ),
)
