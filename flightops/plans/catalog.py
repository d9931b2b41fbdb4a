"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightops.plans import (
    events,
    live,
    marts,
    models,
    outlook,
    quality,
    streams,
    trends,
)

Report = Callable[..., DataFrame]

REPORTS: dict[str, Report] = {
    name: report
    for module in (quality, marts, trends, events, streams, live, outlook, models)
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and report.__module__ == module.__name__
    and not name.startswith("_")
}
