"""Helpers for verifying store contents and injecting failures into jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession

from cohortlens.sources.store import Store
from cohortlens.sources.tables import open_trial
from tests.support.compare import assert_same_rows
from tests.support.row_by_row import RowByRowStore


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(
    owner: type, method: str, at_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` before call number ``at_call``, or after it if ``after`` is true."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(owner, method, wrapper):
        yield


def assert_store_matches(
    spark: SparkSession, store_path: str, expected: RowByRowStore
) -> None:
    for table, df in open_trial(spark, store_path).frames().items():
        assert_same_rows(df, expected.tables()[table])
    assert_same_rows(
        Store(spark, store_path).read("rejected_rows").select("row_idx", "reason"),
        expected.rejected,
    )
