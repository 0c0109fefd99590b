import re

import pandas as pd
import pytest

from cohortlens import runtime
from cohortlens.llm import queries, recipe
from cohortlens.llm.frames import with_exclusive_prefix_sum
from cohortlens.llm.mixing import MixConfig, mix_documents, named_weights, plan_mix
from tests.support.compare import assert_same_rows


def size_of(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * rate > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: pd.DataFrame, slack: float = 0.5) -> None:
    rows_by_source = {
        rows.source.iloc[0]: rows for _, rows in plan.groupby("source", dropna=False)
    }
    targets = reference_targets(
        {source: rows["size"].sum() for source, rows in rows_by_source.items()}
    )
    for source, rows in rows_by_source.items():
        assert set(rows.source_size) == {rows["size"].sum()}
        assert list(rows.target) == pytest.approx([targets[source]] * len(rows))
        assert (
            abs(rows["size"] @ rows.copies - targets[source])
            <= slack * rows["size"].max()
        )
        copy_counts = set(rows.copies[rows["size"] > 0]) or {0}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_source_mix_query_meets_all_targets(spark, shared_corpus):
    plan = queries.source_mix(spark, shared_corpus).toPandas()
    documents = pd.read_parquet(f"{shared_corpus}/documents.parquet")
    assert_same_rows(
        zip(plan.doc_id, plan["size"]),
        zip(documents.doc_id, map(size_of, documents.text)),
    )
    assert (plan.taken == plan["size"] * plan.copies).all()
    assert_meets_targets(plan)


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_mix_is_independent_of_physical_plan(
    odd_docs, odd_rows, no_docs, monkeypatch
):
    plan = plan_mix(odd_docs, recipe.MIX_CONFIG).toArrow()
    assert_same_rows(
        plan.select(["doc_id", "size"]),
        [(doc_id, size_of(text)) for doc_id, text, _ in odd_rows],
    )
    # The duplicate row counts as one document of twice the size.
    assert_meets_targets(plan.to_pandas(), slack=1)
    assert mix_documents(no_docs, recipe.MIX_CONFIG).isEmpty()

    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    mixed_df = mix_documents(odd_docs.repartition(5), recipe.MIX_CONFIG)
    assert mixed_df.columns == odd_docs.columns
    expected = [
        (row["doc_id"],) for row in plan.to_pylist() for _ in range(row["copies"])
    ]
    assert_same_rows(mixed_df.select("doc_id"), expected)


def test_higher_quality_increases_sampling_probability(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "'web' AS source",
        "array(4D, 1D, double('nan'), NULL)[id % 4] AS worth",
    )
    config = MixConfig(named_weights({"web": 1}), budget=1.05, quality="worth")
    counts = (
        mix_documents(docs, config)
        .selectExpr("doc_id % 4 AS kind")
        .groupBy("kind")
        .count()
        .collect()
    )
    high, low, *unknown = (count - 2000 for _, count in sorted(counts))
    assert high + low + sum(unknown) == 400
    assert 3 < high / low < 5 and 0 <= min(unknown) <= max(unknown) < 10


def test_prefers_prose_and_excludes_unweighted_sources(spark):
    # The second text is synthetic low-quality content.
    docs = spark.range(900).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'Plain words, twice.', '## $$ ||') AS text",
        "if(id < 600, NULL, 'spam') AS source",
    )
    sampled = mix_documents(
        docs, MixConfig(named_weights({None: 1}), budget=0.2)
    ).toPandas()
    assert (
        len(sampled) == 180
        and sampled.source.isna().all()
        and (sampled.doc_id % 2 == 0).mean() > 0.9
    )


def test_upsampling_is_capped_at_three_copies(spark):
    docs = spark.range(20).selectExpr(
        "id AS doc_id", "'a b' AS text", "string(id % 3) AS source"
    )
    assert (
        mix_documents(
            docs, MixConfig(named_weights({"0": 9}, others=1), budget=10)
        ).count()
        == 60
    )


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sum_spans_range_partitions_of_skewed_group(spark):
    df = spark.range(4000).selectExpr(
        "CASE id % 4 WHEN 0 THEN id % 40 WHEN 1 THEN NULL ELSE 20 END AS source", "id"
    )
    expected = df.selectExpr("*", "sum(id) OVER (PARTITION BY source ORDER BY id) - id")
    assert_same_rows(with_exclusive_prefix_sum(df, "source", "id", "id"), expected)
