"""The result type returned by all jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortlens.runtime import logger


class Outcome(NamedTuple):
    """A job's main DataFrame, derived from its written output, and its report lines."""

    result: DataFrame
    report: Sequence[str] = ()

    def logged(self) -> DataFrame:
        """Log the report to the ``cohortlens`` logger and return the result."""
        for line in self.report:
            logger.info(line)
        return self.result
