import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortlens.llm import queries
from cohortlens.llm.sharding import assign_shards, permute_index, write_shards
from tests.support.compare import assert_same_rows, to_sorted_rows


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 101, 10_001])
def test_permutation_is_bijective(spark, count):
    assert to_sorted_rows(permute_index(spark.range(count), "id", count, seed=3)) == [
        (i,) for i in range(count)
    ]


def test_permutation_is_uncorrelated_and_seed_dependent(spark):
    first, second = (
        permute_index(spark.range(5000), "id", 5000, seed).toPandas().id
        for seed in (0, 1)
    )
    correlations = np.corrcoef([np.arange(5000), first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_permutation_supports_very_large_row_counts(spark):
    count = 10**12 + 1
    positions = (
        permute_index(spark.range(count - 2000, count), "id", count, seed=0)
        .toPandas()
        .id
    )
    assert positions.is_unique and positions.between(0, count - 1).all()


def test_document_shards_query_is_balanced_and_contiguous_without_python_udfs(
    spark, shared_corpus, capsys
):
    result = queries.document_shards(spark, shared_corpus)
    texts = (
        pq.read_table(f"{shared_corpus}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text.str.encode("utf-8")
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert_same_rows(
        result.select("slot", "shard"), [divmod(i, 24) for i in range(len(texts))]
    )
    result.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_sharding_preserves_columns_and_is_deterministic(
    odd_docs, odd_rows, no_docs
):
    sharded_df = assign_shards(odd_docs.selectExpr("*", "'old' AS shard"), 4)
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs)
    assert_same_rows(
        sharded_df.select("slot", "shard"), [divmod(i, 4) for i in range(len(odd_rows))]
    )
    assert_same_rows(assign_shards(odd_docs.repartition(5), 4), sharded_df)
    assert assign_shards(no_docs, 4).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_written_shard_is_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(900).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(300))
