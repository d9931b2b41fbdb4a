"""Fault injection helpers that make a job fail at a specific point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_after(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch ``method`` to raise after completing a call that matches ``when``, and assert that the block fails."""
    original_method = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        monkeypatch.setattr(owner, method, call_then_raise)
        yield


def make_failing_df(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that every task evaluating its rows fails."""
    return df.repartition(2).filter(
        F.assert_true(F.spark_partition_id() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


def make_fail_once_df(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that the first attempt of each task fails after emitting all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on the first attempt")

    return df.mapInArrow(fail_first_attempt, df.schema)
