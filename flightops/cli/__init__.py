"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightops import __version__
from flightops.cli import history, live, outlook, reports
from flightops.cli.options import OPTIONS, CommandContext, UsageError

log = logging.getLogger("flightops")

COMMANDS = (*history.COMMANDS, *live.COMMANDS, *outlook.COMMANDS, *reports.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightops", description="Flight delay and cancellation analytics."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        help_text = inspect.getdoc(command.action)
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(action=command.action)
        for name in command.needs:
            subparser.add_argument(
                name,
                **OPTIONS[name],
                **({"required": True} if name.startswith("--") else {}),
            )
        for name in (*command.takes, "--connections", "--show"):
            subparser.add_argument(name, **OPTIONS[name])
    return parser
