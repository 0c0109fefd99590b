"""Test ingestion rules and store consistency after interrupted or repeated loads."""

import pytest

from cohortlens.jobs import ingest
from cohortlens.operators.validation import broken_rules
from cohortlens.plans import ingestion_sql, inputs
from cohortlens.schema import DELIVERY_FIELDS, TIME
from cohortlens.sources.store import Store
from cohortlens.sources.tables import open_trial
from tests.support import made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)
from tests.support.made_up import make_delivery_row
from tests.support.row_by_row import RowByRowStore
from tests.support.stores import SimulatedCrash, assert_store_matches, stopping


def test_validation_rules_at_boundary_values(spark):
    failing_cases = [
        ("sample_type", "BLOOD"),
        ("response", "maybe"),
        ("age", "200"),
        ("age", "0"),
        (TIME, "-1"),
        (TIME, ""),
    ]
    passing_cases = [
        ("response", None),
        ("age", "1"),
        ("age", "149"),
        ("age", "old"),
        ("sex", "O"),
        ("b_cell", "-1"),
    ]
    rows = [
        make_delivery_row(row_idx, **{field: value})
        for row_idx, (field, value) in enumerate(failing_cases + passing_cases)
    ]
    violations_df = broken_rules(
        spark.createDataFrame(made_up.to_arrow_table("intake_rows", rows))
    )
    assert_same_rows(violations_df.select("field", "value"), failing_cases)


def test_rebuild_fully_overwrites_existing_store(
    spark, odd_trial, tmp_path, many_partitions
):
    store_path = str(tmp_path / "store")
    rows = made_up.make_faulty_delivery(seed=3)
    ingest.copy_store(spark, odd_trial, store_path)
    Store(spark, store_path).append(
        {"projects": spark.sql("SELECT 'stale' AS project_id")}
    )

    outcome = ingest.rebuild_store(
        spark,
        made_up.write_delivery(tmp_path / "rows.parquet", rows),
        store_path,
        "parquet",
    )

    expected = RowByRowStore().load(rows)
    assert_store_matches(spark, store_path, expected)
    projects_df = spark.read.parquet(Store(spark, store_path).folder("projects"))
    assert_same_rows(projects_df.drop("load"), expected.tables()["projects"])
    assert f"samples: {len(expected.tables()['samples'])} rows" in outcome.report
    assert f"skipped: {len(expected.rejected)} rows" in outcome.report


def test_uncommitted_append_is_invisible_and_can_be_retried(spark, odd_trial, tmp_path):
    store_path = str(tmp_path)
    trial = made_up.odd_trial()
    ingest.copy_store(spark, odd_trial, store_path)
    with stopping(Store, "commit"), pytest.raises(SimulatedCrash):
        ingest.append_delivery(spark, inputs.delivery_path(odd_trial), store_path)
    assert_same_rows(open_trial(spark, store_path).samples, trial["samples"])

    ingest.append_delivery(spark, inputs.delivery_path(odd_trial), store_path)
    assert_store_matches(
        spark, store_path, RowByRowStore(trial).load(trial["intake_rows"])
    )


def test_append_is_idempotent_after_post_commit_crash(spark, tiny_trial, tmp_path):
    # A duplicate load is detectable: it would insert the sample's cell counts from the first row.
    rows = [
        make_delivery_row(1, sample="x", sample_type="BLOOD"),
        make_delivery_row(2, sample="x", b_cell="?"),
    ]
    store_path = str(tmp_path / "store")
    delivery_path = made_up.write_delivery(tmp_path / "rows.parquet", rows)
    ingest.copy_store(spark, tiny_trial, store_path)
    with stopping(Store, "commit", after=True), pytest.raises(SimulatedCrash):
        ingest.append_delivery(spark, delivery_path, store_path)

    outcome = ingest.append_delivery(spark, delivery_path, store_path)
    assert ("samples", 10, 1, 11) in outcome.result.collect() and outcome.report == [
        "skipped: 2 rows"
    ]
    assert_store_matches(
        spark, store_path, RowByRowStore(made_up.TINY_TRIAL).load(rows)
    )

    assert ("cell_counts", 10, 1, 11) in ingest.append_delivery(
        spark, delivery_path, store_path, again=True
    ).result.collect()
    made_up.write_delivery(
        tmp_path / "rows.parquet", [make_delivery_row(3, sample="y")]
    )
    assert ("samples", 11, 1, 12) in ingest.append_delivery(
        spark, delivery_path, store_path
    ).result.collect()


def test_quarantine_preserves_all_raw_fields(spark, tmp_path):
    rows = [make_delivery_row(1), make_delivery_row(2, b_cell=" n/a ", response="")]
    ingest.quarantine_delivery(
        spark, made_up.write_delivery(tmp_path / "rows.parquet", rows), str(tmp_path)
    )
    expected = [(2, *(rows[1][field] for field in DELIVERY_FIELDS), "bad_count")]
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejected_rows")), expected)


def test_orphans_are_quarantined_with_violated_foreign_key(spark, tmp_path):
    feed = [(1, "smp01", "treg", 3), (2, "lost", "treg", 4), (3, None, "treg", 5)]
    data_dir = made_up.write_data_dir(
        tmp_path, {**made_up.TINY_TRIAL, "panel_counts": feed}
    )
    ingest.quarantine_orphans(
        spark, data_dir, data_dir, inputs.panel_feed_path(data_dir)
    )
    orphans_df = spark.read.parquet(f"{data_dir}/orphans").selectExpr(
        "relation", "key", "get_json_object(row, '$.row_idx')"
    )
    assert_same_rows(
        orphans_df,
        [
            ("panel_counts.sample_id", "lost", "2"),
            ("panel_counts.sample_id", None, "3"),
        ],
    )


def test_panel_merge_is_idempotent_across_crashes_and_reruns(
    spark, odd_trial, tmp_path
):
    merge_args = (spark, odd_trial, inputs.panel_feed_path(odd_trial), str(tmp_path))
    with stopping(Store, "commit", at_call=2), pytest.raises(SimulatedCrash):
        ingest.merge_panel_feed(*merge_args)
    for _ in range(2):
        merged_df = ingest.merge_panel_feed(*merge_args).result
        assert_matches_sql(
            merged_df.toArrow(),
            create_duckdb_connection(odd_trial),
            ingestion_sql.LONG_STORE_MERGE,
        )
    reasons_df = (
        spark.read.parquet(str(tmp_path / "quarantine")).select("reason").distinct()
    )
    assert_same_rows(reasons_df, [("no_sample",), ("no_cell_type",), ("no_count",)])


def test_missing_input_raises_before_store_is_modified(spark, tiny_trial, tmp_path):
    store_path = str(tmp_path / "store")
    ingest.copy_store(spark, tiny_trial, store_path)
    (tmp_path / "empty").mkdir()
    for dir_name in ("absent", "empty"):
        with pytest.raises(
            FileNotFoundError, match=f"no (CSV input|delivered rows) at .*{dir_name}"
        ):
            ingest.rebuild_store(spark, str(tmp_path / dir_name), store_path)
    assert_same_rows(
        open_trial(spark, store_path).samples, made_up.TINY_TRIAL["samples"]
    )
