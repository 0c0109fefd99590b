import pytest

from cohortlens.jobs import ingest
from cohortlens.plans import inputs
from cohortlens.sources.store import Store
from cohortlens.sources.tables import open_trial
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import TINY_TRIAL
from tests.support.stores import SimulatedCrash, stopping


def test_reader_has_snapshot_isolation(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.commit(writer.stage({"numbers": spark.range(2)}), {"feed": 7})
    reader = Store(spark, str(tmp_path))
    writer.append({"numbers": spark.range(2, 3)})

    assert_same_rows(reader.read("numbers"), [(0, 0), (1, 0)])
    new_reader = Store(spark, str(tmp_path))
    assert (new_reader.id, new_reader.loads, new_reader.progress) == (
        reader.id,
        2,
        {"feed": 7},
    )
    assert_same_rows(new_reader.read("numbers", since=1), [(2, 1)])
    assert_same_rows(new_reader.read_latest("numbers"), [(2,)])


def test_uncommitted_rows_are_never_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append({"kept": spark.range(1), "other": spark.range(1)})
    store.stage({"kept": spark.range(5), "other": spark.range(5)})
    store.append({"kept": spark.range(1, 2)})
    store.append({"other": spark.range(2, 3)})
    assert_same_rows(store.read("kept"), [(0, 0), (1, 1)])
    assert_same_rows(store.read("other"), [(0, 0), (2, 2)])


def test_latest_manifest_is_used_and_manifests_are_immutable(spark, tmp_path):
    previous_manifests = {}
    tables = {"numbers": spark.range(1)}
    for committed_loads in range(20):
        store = Store(spark, str(tmp_path))
        assert store.loads == committed_loads
        store.commit(tables)
        manifests = {path: path.read_text() for path in tmp_path.glob("_loads/*.json")}
        assert previous_manifests.items() < manifests.items()
        previous_manifests = manifests
    assert (
        max(map(len, previous_manifests.values()))
        < min(map(len, previous_manifests.values())) + 5
    )


def test_stale_writer_cannot_overwrite_committed_load(spark, tmp_path):
    stale_writer = Store(spark, str(tmp_path))
    concurrent_writer = Store(spark, str(tmp_path))
    concurrent_writer.append({"numbers": spark.range(1)})
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.append({"numbers": spark.range(5, 9)})
    assert_same_rows(concurrent_writer.read("numbers"), [(0, 0)])


def test_failed_rebuild_leaves_existing_store_readable(
    spark, tiny_trial, odd_trial, tmp_path
):
    store_path = str(tmp_path)
    ingest.copy_store(spark, tiny_trial, store_path)
    with stopping(Store, "commit"), pytest.raises(SimulatedCrash):
        ingest.rebuild_store(
            spark, inputs.delivery_path(odd_trial), store_path, "parquet"
        )
    reader = open_trial(spark, store_path)
    for table, df in reader.frames().items():
        assert_same_rows(df, TINY_TRIAL[table])

    ingest.copy_store(spark, odd_trial, store_path)
    assert_same_rows(
        open_trial(spark, store_path).samples, made_up.odd_trial()["samples"]
    )
    assert_same_rows(reader.samples, TINY_TRIAL["samples"])


def test_incremental_read_prunes_earlier_load_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for load_number in range(3):
        store.append({"numbers": spark.range(load_number, load_number + 1)})
    assert {
        path.split("/")[-2] for path in store.read_latest("numbers").inputFiles()
    } == {"load=2"}
    assert store.read("numbers", since=3).isEmpty()


def test_table_keeps_initial_bucket_count(spark, tmp_path):
    store_path = str(tmp_path / "a 50% odd störe")
    for num_buckets, df in [(3, spark.range(50)), (5, spark.range(50, 100))]:
        Store(spark, store_path, num_buckets).append(
            {"samples": df.selectExpr("string(id) AS sample_id"), "plain": df}
        )
    store = Store(spark, store_path)
    assert len(list(tmp_path.glob("*/samples/load=1/*.parquet"))) == 3
    assert_same_rows(
        store.read("samples").where("sample_id IN ('7', '77')"), [("7", 0), ("77", 1)]
    )
    assert store.read("plain").count() == 100


def test_copy_store_rejects_same_source_and_target(spark, tiny_trial, tmp_path):
    store_path = str(tmp_path / "a store")
    ingest.copy_store(spark, tiny_trial, store_path)
    with pytest.raises(ValueError, match="rows read from it"):
        ingest.copy_store(spark, store_path, store_path)
    assert_same_rows(open_trial(spark, store_path).subjects, TINY_TRIAL["subjects"])
