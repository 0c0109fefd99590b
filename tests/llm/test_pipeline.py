"""End-to-end pipeline tests on a synthetic corpus seeded with low-quality, toxic and duplicate documents."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from cohortlens.llm import mixing, recipe
from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tests.support.stores import SimulatedCrash

TEXT_GENERATORS = [corpus.prose] * 6 + [corpus.junk, corpus.insulting]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(9)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        corpus.prose(rng, 5000),
        *(TEXT_GENERATORS[n % 8](rng, rng.randint(20, 300)) for n in range(1, 800)),
    ]
    texts += [texts[1], texts[1], texts[2].replace(" ", "\n"), f"{texts[0]} end"]
    rows = [
        (doc_id, text, f"source{min(doc_id % 5, 3)}")
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id % 8 != 6), int(doc_id % 8 == 7)) for doc_id in range(640)
    ]
    corpus.frame(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    corpus.frame(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_packs_exactly_the_mix_of_clean_deduplicated_documents(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    clean_df = recipe.read_table(spark, data_dir, "documents").where(
        "doc_id < 800 AND doc_id % 8 < 6"
    )
    expected = (
        mixing.mix_documents(clean_df, recipe.MIX_CONFIG).select("doc_id").toArrow()
    )
    assert len(expected["doc_id"].unique()) < min(len(expected), 600)
    assert_same_rows(packed_df.where("piece = 0").select("doc_id"), expected)


def test_interrupted_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "tables")
    work_dir = str(tmp_path / "work")
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise SimulatedCrash
            return docs.where(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def append_input_rows(*doc_ids: int) -> None:
        for table in ("documents", "labels"):
            df = corpus.frame(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")
            df.write.parquet(f"{data_dir}/{table}.parquet", mode="append")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    append_input_rows(0, 1)
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert corpus_pipeline.run(spark, data_dir, work_dir).isEmpty()
    assert started_stages == [0, 1, 1]

    append_input_rows(2)
    assert_same_rows(corpus_pipeline.run(spark, data_dir, work_dir), [(2,)])
    assert started_stages == [0, 1, 1, 0, 1]


def test_written_shards_contain_tokens_of_planned_pieces(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    corpus_pipeline.main(
        [data_dir, f"{tmp_path}/pieces", f"--work-dir={tmp_path}/work"]
    )
    corpus_pipeline.main(
        [data_dir, f"{tmp_path}/shards", f"--work-dir={tmp_path}/work", "--shards=3"]
    )

    sequences = spark.read.parquet(f"{tmp_path}/shards").collect()
    pieces = [
        (
            row.sequence_id,
            end - length,
            length,
            zlib.crc32(np.array(row.ids[end - length : end], "<u4")),
        )
        for row in sequences
        for length, end in zip(row.lengths, accumulate(row.lengths))
    ]
    planned_df = spark.read.parquet(f"{tmp_path}/pieces")
    assert_same_rows(
        planned_df.select("sequence_id", "offset", "length", "ids_crc32"), pieces
    )
    assert sorted(3 * row.slot + row.shard for row in sequences) == list(
        range(len(sequences))
    )
    with pytest.raises(SystemExit, match="2"):
        corpus_pipeline.main([data_dir, f"{tmp_path}/pieces"])


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, odd_docs, odd_rows, no_docs, name
):
    result = STAGES[name](spark, odd_docs, data_dir).toArrow()
    assert (
        {doc_id for doc_id, *_ in odd_rows}
        >= set(result["doc_id"].to_pylist())
        != set()
    )
    assert name == "packing" or result.column_names == odd_docs.columns
    assert STAGES[name](spark, no_docs, data_dir).isEmpty()
