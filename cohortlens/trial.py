"""Source-independent access to the six tables of a trial."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from cohortlens.operators.joins import find_hot_key_hashes
from cohortlens.schema import TRIAL_SCHEMAS


class TrialTables:
    """The six trial tables as attributes, each opened lazily and memoized.

    ``hot_subjects()`` returns ``find_hot_key_hashes`` for ``samples`` by subject, and is also memoized.
    """

    projects: DataFrame
    conditions: DataFrame
    treatments: DataFrame
    subjects: DataFrame
    samples: DataFrame
    cell_counts: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = cache(open_table)
        self.hot_subjects = cache(
            lambda: find_hot_key_hashes(self.samples, ["subject_id"])
        )

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> "TrialTables":
        """Wrap DataFrames from any source, such as a catalog."""
        return cls(dataframes.__getitem__)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TRIAL_SCHEMAS:
            raise AttributeError(table)
        return self._open(table)

    def frames(self) -> dict[str, DataFrame]:
        """Return all six tables keyed by name, with parent tables first."""
        return {table: self._open(table) for table in TRIAL_SCHEMAS}
