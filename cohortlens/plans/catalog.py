"""Registry for looking up and running built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.outcome import Outcome
from cohortlens.plans import (
    assumptions,
    cohort,
    frequencies,
    ingestion,
    profiles,
    responders,
    streams,
)
from cohortlens.sources.tables import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingestion,
        frequencies,
        cohort,
        responders,
        assumptions,
        profiles,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


class UnknownOption(ValueError):
    """Raised when a query is given an option that it does not support."""


def get_query_options(name: str) -> list[str]:
    """Return the names of a query's parameters, excluding ``spark`` and ``data_dir``."""
    return list(inspect.signature(QUERIES[name]).parameters)[2:]


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None, **options
) -> Outcome:
    """Run a built-in query and write its result to the ``output`` directory, if one is given."""
    if unknown_options := sorted(set(options) - set(get_query_options(name))):
        raise UnknownOption(
            f"{name} has no option {unknown_options[0]}; it takes {', '.join(get_query_options(name)) or 'none'}"
        )
    result = QUERIES[name](spark, data_dir, **options)
    return Outcome(write_table(result, output, name) if output else result)
