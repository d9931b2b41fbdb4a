"""Run a corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from flightops.llm import queries
from flightops.session import build_session

JOBS = dict(
    inspect.getmembers(
        queries,
        lambda obj: inspect.isfunction(obj) and obj.__module__ == queries.__name__,
    )
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m flightops.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            metavar="FOLDER",
            help="holds documents.parquet and the rest",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
