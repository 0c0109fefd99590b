"""Tests for the quality and toxicity classifiers, using held-out shared corpus rows and synthetic documents."""

import random
import string
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortlens.llm import quality, queries, toxicity
from cohortlens.llm.saved_models import load_model, save_model
from tests.llm import corpus
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
TEXT_GENERATORS = [corpus.prose] * 6 + [corpus.junk, corpus.insulting]
TRAINERS = [quality.train_quality_model, toxicity.train_toxicity_model]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    return corpus.frame(
        spark,
        [
            (n, TEXT_GENERATORS[n % 8](rng, rng.randint(10, 300)), None)
            for n in range(1200)
        ],
    ).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return corpus.frame(
        spark, [(n, int(n % 8 != 6), int(n % 8 == 7)) for n in range(480)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def quality_model(docs, labels):
    return quality.train_quality_model(docs, labels)


@pytest.fixture(scope="module")
def toxicity_model(docs, labels):
    return toxicity.train_toxicity_model(
        docs.where("doc_id < 800"), labels.where("toxic = 1"), prior=1 / 8
    )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.98),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.93),
    ],
)
def test_held_out_accuracy(
    spark,
    shared_corpus,
    tmp_path,
    query,
    label,
    modulus,
    remainder,
    threshold,
    accuracy,
):
    scored = query(spark, shared_corpus).toPandas()
    true_labels, documents = (
        pd.read_parquet(f"{shared_corpus}/{table}.parquet")
        for table in ("labels", "documents")
    )
    assert sorted(scored.doc_id) == sorted(documents.doc_id)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % modulus == remainder for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    held_out = scored[scored.held_out].merge(true_labels)
    assert (held_out.predicted == held_out[label]).mean() >= accuracy

    true_labels.loc[true_labels.doc_id.isin(held_out.doc_id), label] ^= 1
    true_labels.to_parquet(tmp_path / "labels.parquet")
    documents.assign(lang="", source="")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scored.itertuples(index=False))


def test_quality_filter_drops_only_low_quality_documents(docs, quality_model):
    assert_same_rows(
        quality.filter_by_quality(docs, quality_model, 0.3),
        docs.where("doc_id % 8 != 6"),
    )


def test_quality_score_is_softmax_of_mean_embedding(docs, quality_model):
    scored = (
        docs.select("text", quality_model.score("text").alias("score"))
        .limit(40)
        .toPandas()
    )
    for (buckets, weights), score in zip(
        quality.HashedFeatures(pa.array(scored.text)).bags(), scored.score, strict=True
    ):
        exp_logits = np.exp(
            weights @ quality_model.embeddings[buckets] @ quality_model.output
            + quality_model.bias
        )
        assert weights.sum() == pytest.approx(1) and score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-5
        )


def test_training_sample_respects_size_limits(docs, labels, monkeypatch):
    monkeypatch.setattr(quality, "_descend", lambda bags, *_: len(bags))
    assert quality.train_quality_model(docs, labels, max_examples=50) == 50
    assert 0 < quality.train_quality_model(docs, labels, max_bytes=10_000) < 50


def test_toxicity_model_learns_without_negative_labels(docs, toxicity_model):
    held_out_df = docs.where("doc_id >= 800")
    assert_same_rows(
        toxicity.filter_out_toxic(held_out_df, toxicity_model, 0.7),
        held_out_df.where("doc_id % 8 != 7"),
    )


def random_rare_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words from random letters, so that they rarely share a stem."""
    return ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(count)]


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact copies", "near copies"])
def test_duplicated_toxic_text_does_not_dominate_training(spark, docs, labels, ending):
    rng = random.Random(6)
    duplicate_text = " ".join(
        [corpus.insulting(rng, 1500), *random_rare_words(rng, 600)]
    )
    duplicates_df = corpus.frame(
        spark, [(n, duplicate_text + ending.format(n), None) for n in range(2000, 2400)]
    )
    labels_df = labels.union(duplicates_df.selectExpr("doc_id", "1", "1"))
    model = toxicity.train_toxicity_model(
        docs.where("doc_id < 800").union(duplicates_df), labels_df
    )
    held_out_df = docs.where("doc_id >= 800")
    assert_same_rows(
        toxicity.filter_out_toxic(held_out_df, model, 0.7),
        held_out_df.where("doc_id % 8 != 7"),
    )

    baseline = toxicity.train_toxicity_model(
        docs.where("doc_id < 800").union(duplicates_df.where("doc_id = 2000")),
        labels_df,
    )
    assert list(model.cues) == list(baseline.cues) and model.bias == pytest.approx(
        baseline.bias, abs=0.05
    )


def test_toxicity_model_learns_all_cues_in_large_vocabulary(spark):
    rng = random.Random(7)
    insults = random_rare_words(rng, 400)
    texts = [f"{corpus.prose(rng, 20)} {insult} {insult}" for insult in insults * 8]
    texts += [corpus.prose(rng, 20) for _ in range(16_000)]
    rows = [(f"text-{i}", text, int(i < 3200)) for i, text in enumerate(texts)]
    labeled_df = corpus.frame(spark, rows, "doc_id string, text string, toxic int")
    model = toxicity.train_toxicity_model(labeled_df, labeled_df)
    # Each insult contributes the full word and six stems; only the shortest stem may be shared.
    assert len(model.cues) >= 6 * len(insults)
    toxic_rows = [
        (1, f"{corpus.prose(rng, 20)} {insult} {insult}", None) for insult in insults
    ]
    clean_rows = [(0, corpus.prose(rng, 20), None) for _ in range(100)]
    assert_same_rows(
        toxicity.filter_out_toxic(
            corpus.frame(spark, toxic_rows + clean_rows), model, 0.7
        ),
        clean_rows,
    )


def test_scoring_does_not_truncate_long_texts(spark, quality_model, toxicity_model):
    rng = random.Random(5)
    prefix = corpus.prose(rng, 3000)
    texts = [
        prefix,
        prefix + " Groxle, ZARGMI!" * 10,
        f"{prefix} {' | '.join(corpus.random_words(rng, 30_000))}",
    ]
    df = corpus.frame(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    predictions = df.select(
        "doc_id",
        toxicity_model.score("text") >= 0.7,
        quality_model.score("text") >= 0.3,
    )
    assert_same_rows(
        predictions, [(0, False, True), (1, True, True), (2, False, False)]
    )


def test_toxic_passage_score_is_independent_of_text_length(spark, toxicity_model):
    # The insults are synthetic test data.
    clean = corpus.random_words(random.Random(8), 100_000)
    passage = "groxle zargmi blechno groxba zargti".split()
    texts = [
        clean,
        passage,
        *(
            clean[:offset] + passage + clean[offset:]
            for offset in (0, 198, 54_321, len(clean))
        ),
    ]
    df = corpus.frame(
        spark, [(doc_id, " ".join(text), None) for doc_id, text in enumerate(texts)]
    )
    clean_score, passage_score, *combined_scores = (
        row[1]
        for row in sorted(df.select("doc_id", toxicity_model.score("text")).collect())
    )
    assert clean_score < 0.7 <= passage_score and combined_scores == pytest.approx(
        [passage_score] * 4, abs=1e-3
    )


def test_worst_window_has_maximum_logit():
    rng = np.random.default_rng(9)
    weights = rng.normal(size=6)
    lengths = np.array([0, 1, 199, 200, 201, 0, *rng.integers(1, 900, 30)])
    texts = [rng.integers(0, rng.choice([6, 60, 600]), length) for length in lengths]
    occurrences = [
        (row, cue, position)
        for row, text in enumerate(texts)
        for position, cue in enumerate(text)
        if cue < 6
    ]
    matrix = toxicity.SlidingWindows(
        toxicity.Occurrences(*np.array(occurrences).T, lengths)
    ).worst(weights)
    for text, logit in zip(texts, matrix.times(weights), strict=True):
        counts = [
            np.bincount(text[start : start + 200], minlength=6)[:6]
            for start in range(max(len(text) - 199, 1))
        ]
        assert logit == pytest.approx(
            max(2 * np.minimum(np.array(counts) / 3, 1) @ weights)
        )


def test_save_load_round_trip_preserves_scores(
    spark, docs, quality_model, toxicity_model, tmp_path
):
    for name, model in {"quality": quality_model, "toxicity": toxicity_model}.items():
        save_model(spark, model, f"{tmp_path}/{name}")
        loaded = load_model(spark, type(model), f"{tmp_path}/{name}")
        assert (
            docs.where(model.score("text") == loaded.score("text")).count()
            == docs.count()
        )
    with pytest.raises(ValueError, match="holds no QualityModel"):
        load_model(spark, quality.QualityModel, f"{tmp_path}/toxicity")


def test_risk_estimate_corrects_for_prior_and_is_non_negative():
    is_positive = np.array([True, True, False, False, False, False])
    risk, gradients = toxicity.non_negative_risk(
        np.array([0.8, 0.6, 0.7, 0.1, 0.2, 0.2]), is_positive, prior=0.25
    )
    assert risk == pytest.approx(0.25 * 0.3 + 0.3 - 0.25 * 0.7)
    assert gradients == pytest.approx([-0.25] * 2 + [0.25] * 4)
    # Overfitting the positive examples must not push the risk below zero.
    risk, gradients = toxicity.non_negative_risk(
        1.0 * is_positive, is_positive, prior=0.25
    )
    assert risk == 0 and gradients == pytest.approx([-0.125] * 2 + [0] * 4)


@pytest.mark.parametrize("train", TRAINERS)
def test_handles_edge_case_rows_and_labels(spark, odd_docs, odd_rows, train):
    label_rows = [
        (doc_id, *[[0, 1, None, 1, 7][i % 5]] * 2)
        for i, (doc_id, *_) in enumerate(odd_rows)
    ]
    model = train(
        odd_docs,
        corpus.with_clashing_columns(
            corpus.frame(spark, [*label_rows, (999, 1, 1)], LABEL_SCHEMA)
        ),
    )
    scored = (
        odd_docs.select("text", model.score("text").alias("score"))
        .toPandas()
        .fillna({"text": ""})
    )
    assert len(scored) == len(odd_rows) and scored.score.between(0, 1).all()
    assert (scored.groupby(scored.text.str.strip()).score.agg(np.ptp) < 1e-12).all()


@pytest.mark.parametrize(("train", "score"), list(zip(TRAINERS, [0.5, 0.0])))
def test_empty_training_data_gives_constant_score(docs, labels, no_docs, train, score):
    for model in (train(no_docs, labels), train(docs, labels.where("false"))):
        assert_same_rows(docs.select(model.score("text")).distinct(), [(score,)])
        assert no_docs.select(model.score("text")).isEmpty()
