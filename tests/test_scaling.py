"""Tests for physical plan properties that cannot be verified from small query results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from cohortlens import runtime
from cohortlens.jobs import ingest
from cohortlens.operators import joins, validation
from cohortlens.operators.joins import skew_join, filter_by_keys
from cohortlens.plans import cohort, cohort_sql, ingestion, ingestion_sql, inputs
from tests.support import made_up
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)
from tests.support.row_by_row import RowByRowStore
from tests.support.stores import assert_store_matches

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    skew_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "advisoryPartitionSizeInBytes": "10k",
    }
    configure(
        NO_BROADCAST_CONF
        | {f"spark.sql.adaptive.{name}": value for name, value in skew_conf.items()}
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, 0, id) AS subject", "rand(1) AS value"
    )
    min_df = df.groupBy("subject").min("value").toDF("subject", "lowest")

    def count_above_min(joined_df: DataFrame) -> DataFrame:
        return joined_df.where("value > lowest").groupBy("subject").count()

    assert "skew=true" not in plan_of(count_above_min(df.join(min_df, "subject")))
    assert "skew=true" in plan_of(count_above_min(skew_join(df, min_df, ["subject"])))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_and_preserves_result(
    spark, configure, many_partitions, how
):
    configure(NO_BROADCAST_CONF)
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS subject"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS subject", "-id AS value")

    joined_df = skew_join(df, lookup_df, ["subject"], how, spread_by="id")

    assert_same_rows(joined_df, df.join(lookup_df, "subject", how))
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_hot_key_detection_returns_only_frequent_keys(spark):
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, 0, id) AS subject"
    )
    assert (
        joins.find_hot_key_hashes(df, ["id"])
        == joins.find_hot_key_hashes(df.limit(9), ["id"])
        == []
    )
    assert joins.find_hot_key_hashes(df, ["subject"]) == list(
        spark.sql("SELECT xxhash64(0L)").first()
    )


def test_deduplicate_hot_keys_keeps_first_row_per_group(spark):
    df = spark.range(1000).selectExpr(
        "id", "if(id < 900, 0, id div 4) AS sample", "id % 2 AS kind"
    )
    assert_same_rows(
        joins.deduplicate_hot_keys(df, ["sample"], ["kind"], "id"),
        df.where("id < 2 OR id >= 900"),
    )


def test_join_prefilter_applies_only_to_much_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    prefilter = joins.make_join_prefilter(spark.range(100))
    similar_size_df = spark.range(300)
    assert prefilter(similar_size_df) is similar_size_df
    assert_same_rows(prefilter(spark.range(10_000)), spark.range(100))


@pytest.mark.parametrize(
    "broadcast_bytes", [0, runtime.BROADCAST_BYTES], ids=["large", "small"]
)
def test_append_does_not_shuffle_stored_tables(
    spark, odd_trial, configure, monkeypatch, capsys, broadcast_bytes
):
    store = inputs.create_writable_store(spark, odd_trial)
    original_checkpoint = type(spark.range(0)).checkpoint
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )

    ingest.append_delivery(spark, inputs.delivery_path(odd_trial), store)

    ancestors, scan_consumers = {}, []
    for indent, node in re.findall(r"(?m)^([ :+]*)- (.*)", capsys.readouterr().out):
        ancestors = {
            depth: parent for depth, parent in ancestors.items() if depth < len(indent)
        } | {len(indent): node}
        if node.startswith("FileScan parquet spark_catalog"):
            scan_consumers.append(
                re.findall(r"(?m)^(?:Exchange|\w+Join)", "\n".join(ancestors.values()))[
                    -1
                ]
            )
    assert len(scan_consumers) >= 3 and "Exchange" not in scan_consumers
    trial = made_up.odd_trial()
    assert_store_matches(spark, store, RowByRowStore(trial).load(trial["intake_rows"]))


def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, plan_of
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    for text_length, is_broadcast in [(1, True), (500, False)]:
        lookup_df = runtime.materialize_lookup(
            spark.range(5).selectExpr("id", f"repeat('x', {text_length}) AS text")
        )
        assert (
            "BroadcastHashJoin" in plan_of(spark.range(100).join(lookup_df, "id"))
        ) == is_broadcast


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingestion.rebuild_store_from_csv, ingestion_sql.REBUILD_STORE_FROM_CSV),
        (ingestion.subject_conflicts, ingestion_sql.SUBJECT_CONFLICTS),
        (ingestion.resent_sample_changes, ingestion_sql.RESENT_SAMPLE_CHANGES),
        (cohort.box_summary, cohort_sql.BOX_SUMMARY),
    ],
    ids=["rebuild", "conflicts", "resent", "box_summary"],
)
@pytest.mark.usefixtures("many_partitions")
def test_results_match_sql_with_broadcast_disabled(
    spark, odd_trial, configure, monkeypatch, query, sql
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        query(spark, odd_trial).toArrow(), create_duckdb_connection(odd_trial), sql
    )


@pytest.mark.parametrize(
    ("keys", "step"),
    [(3, "Filter"), (100, "BroadcastHashJoin"), (500, "ShuffledHashJoin")],
)
def test_filter_by_keys_filters_large_table_for_any_key_count(
    spark, configure, monkeypatch, plan_of, keys, step
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 10)
    large_df = spark.range(1000)
    small_df = spark.range(10)
    filtered_df = filter_by_keys(large_df, spark.range(keys).union(spark.range(keys)))
    assert_same_rows(filtered_df, spark.range(keys))
    assert step in plan_of(filtered_df)
    assert filter_by_keys(small_df, spark.range(3)) is small_df


def test_baseline_cohort_pushes_down_filters_and_prunes_columns(
    spark, odd_trial, plan_of
):
    plan = plan_of(cohort.baseline_cohort(spark, odd_trial))
    for predicate in (
        "sample_type,PBMC",
        "time_from_treatment_start,0",
        "condition_name,melanoma",
    ):
        assert f"EqualTo({predicate})" in plan
    assert "age:bigint" not in plan


@pytest.mark.parametrize(
    "operator",
    [validation.parse_rows, validation.broken_rules, validation.measurements],
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, odd_trial, capsys, operator
):
    operator(inputs.load_delivery(spark, odd_trial)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "setting"), [("yarn", "hdfs:///shared"), ("local[2]", None)]
)
def test_shared_dir_falls_back_to_temp_dir_only_when_unconfigured(
    monkeypatch, master, setting
):
    monkeypatch.setattr(runtime.tempfile, "mkdtemp", lambda prefix: "temporary")
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    assert runtime.get_shared_dir(session) == (setting or "temporary")
