"""Test predefined queries with exact results against their reference SQL or a dense estimator."""

import pyarrow.parquet as pq
import pytest

from cohortlens.plans import (
    assumptions,
    profiles,
    responders,
)
from cohortlens.schema import TRIAL_SCHEMAS
from tests.support import made_up
from tests.support.compare import assert_same_rows, create_duckdb_connection
from tests.support.expected_models import ExpectedModels
from tests.support.row_by_row import RowByRowStore
from tests.support.running import run_selected

MODEL_QUERIES = [
    query
    for module in (responders, assumptions)
    for name, query in vars(module).items()
    if not name.startswith("_") and hasattr(ExpectedModels, name)
]


@pytest.fixture(scope="module", params=["odd_trial", "shared_trial"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    return run_selected(request, spark, data_dir)


@pytest.fixture(scope="module")
def expected(data_dir) -> ExpectedModels:
    return ExpectedModels(data_dir)


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_query_matches_dense_estimator(result_of, expected, query):
    assert_same_rows(
        result_of(query), getattr(expected, query.__name__)(), tolerance=1e-7
    )


@pytest.mark.parametrize(
    ("query", "on_top_of_store"), [(responders.delivery_to_findings, False)]
)
def test_findings_match_row_by_row_reference_load(
    result_of, data_dir, tmp_path, query, on_top_of_store
):
    existing_tables = {
        table: create_duckdb_connection(data_dir).table(table).fetchall()
        for table in TRIAL_SCHEMAS
        if on_top_of_store
    }
    reference_store = RowByRowStore(existing_tables).load(
        pq.read_table(f"{data_dir}/intake_rows.parquet").to_pylist()
    )
    expected_findings = ExpectedModels(
        made_up.write_data_dir(tmp_path, reference_store.tables())
    ).compare_responders()
    assert_same_rows(result_of(query), expected_findings)
