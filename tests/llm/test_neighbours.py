import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import queries, queries_sql
from cohortlens.llm.neighbours import PrefixForest, nearest_neighbours
from tests.llm import corpus
from tests.support.compare import (
    assert_same_rows,
    create_duckdb_connection,
    to_sorted_rows,
)

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_recall_and_scores_on_random_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 32)).astype(np.float32)
    vectors_df = corpus.frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), shard_rows=2500, block_rows=70
    ).toPandas()

    similarities = (
        l2_normalize(vectors.astype(float))[::50]
        @ l2_normalize(vectors.astype(float)).T
    )
    expected = {
        (50 * query, vec_id)
        for query, ranking in enumerate(np.argsort(-similarities))
        for vec_id in ranking[1:6]
    }
    assert len(actual) == len(expected)
    assert len(expected & set(zip(actual.query_id, actual.vec_id))) >= 0.95 * len(
        expected
    )
    np.testing.assert_allclose(
        actual.score, similarities[actual.query_id // 50, actual.vec_id], rtol=1e-12
    )
    assert (
        actual.sort_values("rank")
        .groupby("query_id")
        .score.is_monotonic_decreasing.all()
    )


def test_similar_embeddings_query_recall_against_exact_search(spark, shared_corpus):
    exact = to_sorted_rows(
        pa.table(
            create_duckdb_connection(shared_corpus).sql(
                queries_sql.EXACT_SIMILAR_EMBEDDINGS_SQL
            )
        )
    )
    actual = to_sorted_rows(queries.similar_embeddings(spark, shared_corpus))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_finds_close_neighbours_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(
        np.repeat(rng.standard_normal((500, 32)), 10, axis=0)
        + rng.normal(0, 0.2, (5000, 32))
    )
    candidates, _ = PrefixForest(vectors, trees=32, seed=0).candidates(
        vectors[0], 5, 0.95, np.array([0])
    )
    assert len(set(candidates) & set(range(1, 10))) >= 5
    assert len(candidates) < 50


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [3e38, 0.0]),
        (4, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (-1, [-1e-40, 0.0]),
        (7, [0.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        *valid_rows,
        (None, [1.0, 0.0]),
        (50, [1.0, 0.0, 0.0]),
    ]
    vectors_df = corpus.with_clashing_columns(corpus.frame(spark, rows, SCHEMA))
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 50")
    )
    assert_same_rows(
        actual, [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 7, 0.0), (0, 4, -1, -1.0)]
    )


def test_handles_heavily_duplicated_vector(spark):
    vectors_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(0.3D, 0.7D, if(id % 3 = 0, id + 5D, 0.1D)) AS embedding"
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2000"), shard_rows=500
    )
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == [1, 2, 4, 5, 7]


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    empty_df = corpus.frame(spark, [], SCHEMA)
    single_row_df = corpus.frame(spark, [(1, [1.0])], SCHEMA)
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        nearest_neighbours(single_row_df, single_row_df, recall=1)
