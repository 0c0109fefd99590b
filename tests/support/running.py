"""Run a test module's queries concurrently, since running small queries serially leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession


def run_selected(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Callable[[Callable], pa.Table]:
    """Run the ``query`` parameter of each selected test that uses the requesting fixture.

    Return a function that looks up a query's result. A failed query raises on lookup, in its own test.
    """
    module_tests = [item for item in request.session.items if item.path == request.path]
    queries = {
        item.callspec.params["query"]
        for item in module_tests
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()
