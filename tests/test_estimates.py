"""Test approximate and stochastic queries against their accuracy guarantees."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from cohortlens.jobs import scoring
from cohortlens.operators.bootstrap import bootstrap_response_gap
from cohortlens.operators.clustering import cluster_profiles
from cohortlens.operators.composition import build_visit_profiles
from cohortlens.operators.prediction import cross_validate_response, get_feature_columns
from cohortlens.operators.summaries import estimate_quartiles
from cohortlens.plans import assumptions, frequencies, ingestion, inputs, profiles
from cohortlens.plans.inputs_sql import COHORT_CTES, TYPED_CTES, unpivot_counts_sql
from cohortlens.runtime import materialize
from cohortlens.schema import PANEL
from cohortlens.sources.tables import open_trial
from tests.support import dense, made_up
from tests.support.compare import assert_same_rows, create_duckdb_connection
from tests.support.expected_models import ExpectedModels

POPULATIONS = list(PANEL)


def assert_near_quantile(
    estimate: float, sorted_values, q: float, slack: float = 0.0
) -> None:
    n = len(sorted_values)
    min_rank = max(math.floor((q - 0.001) * n - 1), 1)
    max_rank = min(math.ceil((q + 0.001) * n + 1), n)
    assert (
        sorted_values[min_rank - 1] - slack
        <= estimate
        <= sorted_values[max_rank - 1] + slack
    )


@pytest.mark.parametrize("folder", ["odd_trial", "shared_trial"])
def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {TYPED_CTES} SELECT if(project IS NULL, 'all', 'project'), coalesce(project, ''), count(*),
              count(DISTINCT subject), count(DISTINCT "sample") FROM raw GROUP BY ROLLUP (project)"""
    exact_rows = create_duckdb_connection(data_dir).sql(sql).fetchall()
    approx_df = ingestion.approx_delivery_counts(spark, data_dir)
    for actual, expected in zip(
        sorted(approx_df.collect()), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quartiles_are_accurate_for_every_cohort(spark, odd_trial):
    sql = f"""WITH {COHORT_CTES} SELECT condition_name, treatment_name, sample_type, population, list_sort(list(percentage))
              FROM ({unpivot_counts_sql("described JOIN cell_counts USING (sample_id)")}) WHERE total_count != 0 GROUP BY ALL"""
    exact_rows = create_duckdb_connection(odd_trial).sql(sql).fetchall()
    approx_df = frequencies.approx_box_quartiles(spark, odd_trial)
    for row, (*group_key, values) in zip(
        sorted(approx_df.collect()), sorted(exact_rows), strict=True
    ):
        assert (*row[:4], row.n, row.min, row.max) == (
            *group_key,
            len(values),
            values[0],
            values[-1],
        )
        for q, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert_near_quantile(estimate, values, q)


def test_quartile_sketches_stay_accurate_when_merged(spark):
    shares_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'one' AS name", "pow(id / 1000, 2) AS b_cell"
    )
    row = estimate_quartiles(shares_df, ["name"], ["b_cell"]).first()
    for q, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
        assert_near_quantile(estimate, (np.arange(200_000) / 1000) ** 2, q)


def test_qq_curve_matches_residual_quantiles(spark, shared_trial):
    fits = ExpectedModels(shared_trial).fits
    curve = assumptions.approx_qq_curve(spark, shared_trial).collect()
    assert sorted(row[:2] for row in curve) == sorted(
        (name, percentile) for name in PANEL for percentile in range(1, 100)
    )
    for row in curve:
        residuals = np.sort(fits[row.population].residuals)
        assert row.n == len(residuals)
        assert row.theoretical == pytest.approx(
            NormalDist().inv_cdf(row.percentile / 100), rel=1e-13, abs=0
        )
        assert_near_quantile(row.residual, residuals, row.percentile / 100, slack=1e-6)


def test_bootstrap_matches_robust_standard_error(spark, shared_trial):
    expected = ExpectedModels(shared_trial)
    rows = assumptions.bootstrap_response_gap(spark, shared_trial).collect()
    assert sorted(row.population for row in rows) == sorted(PANEL)
    for row in rows:
        fit = expected.response_fit(row.population, "Independence")
        gap = fit.coef[dense.BASELINE]
        robust_se = fit.robust_se[dense.BASELINE]
        assert row.gap == pytest.approx(gap)
        assert row.boot_se == pytest.approx(robust_se, rel=0.1)
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (gap - 1.96 * robust_se, gap + 1.96 * robust_se), abs=0.4 * robust_se
        )


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_trial):
    shares_df = inputs.load_cohort_shares(spark, odd_trial)
    assert_same_rows(
        bootstrap_response_gap(shares_df),
        bootstrap_response_gap(shares_df.repartition(3, "subject_id")),
    )


def test_baseline_classifier_matches_maximum_likelihood_fit(spark, odd_trial):
    subjects = ExpectedModels(odd_trial).profiles(0)
    x = subjects[POPULATIONS[:4]].to_numpy()
    is_labeled = subjects.response.notna().to_numpy()
    predict_proba = dense.fit_logistic(
        x[is_labeled], (subjects.response[is_labeled] == "yes").to_numpy()
    )
    expected = zip(subjects.index, subjects.response, is_labeled, predict_proba(x))
    assert_same_rows(
        profiles.predict_response_baseline(spark, odd_trial), expected, tolerance=1e-8
    )


def test_saved_classifier_reproduces_training_scores(spark, odd_trial, tmp_path):
    training_scores_df = scoring.train_response_model(
        spark, odd_trial, str(tmp_path)
    ).result
    scored_df = scoring.score_subjects(
        spark, odd_trial, str(tmp_path), str(tmp_path)
    ).result
    assert_same_rows(scored_df, training_scores_df.drop("in_training"))


def test_held_out_scores_match_logistic_regression_on_same_folds(spark, shared_trial):
    expected = ExpectedModels(shared_trial)
    subjects = (
        expected.profiles(0)
        .join(expected.profiles(7), how="inner", rsuffix="_7")
        .dropna()
    )
    scored_pdf = (
        profiles.predict_response_early_change(spark, shared_trial)
        .toPandas()
        .set_index("subject_id")
        .sort_index()
    )
    assert scored_pdf.response.equals(subjects.response)
    assert scored_pdf.fold.value_counts(normalize=True).between(0.15, 0.25).all()

    x = subjects[
        [name + suffix for suffix in ("", "_7") for name in POPULATIONS[:4]]
    ].to_numpy()
    is_responder = (subjects.response == "yes").to_numpy()
    for fold in range(5):
        held_out = (scored_pdf.fold == fold).to_numpy()
        predict_proba = dense.fit_logistic(x[~held_out], is_responder[~held_out])
        assert scored_pdf.probability[held_out].to_numpy() == pytest.approx(
            predict_proba(x[held_out])
        )
    assert dense.auc(scored_pdf.probability, is_responder) > 0.55


def test_cross_validation_has_no_label_leakage(spark, odd_trial):
    subjects_df = build_visit_profiles(open_trial(spark, odd_trial), [0, 7])
    before = (
        cross_validate_response(subjects_df, get_feature_columns([0, 7]))
        .where("response = 'yes'")
        .first()
    )
    subject_filter = f"subject_id = '{before.subject_id}'"
    flipped_df = subjects_df.selectExpr(
        "* EXCEPT (response)", f"if({subject_filter}, 'no', response) AS response"
    )
    after = (
        cross_validate_response(flipped_df, get_feature_columns([0, 7]))
        .where(subject_filter)
        .first()
    )
    assert (after.response, after.fold, after.probability) == (
        "no",
        before.fold,
        pytest.approx(before.probability),
    )


@pytest.mark.parametrize("folder", ["odd_trial", "shared_trial"])
def test_clustering_cost_is_near_best_of_ten_kmeans_runs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    subjects = ExpectedModels(data_dir).profiles(0)
    clusters_pdf = (
        profiles.baseline_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("subject_id")
        .sort_index()
    )
    assert clusters_pdf.response.equals(subjects.response)
    assert_good_clusters(subjects[POPULATIONS].to_numpy(), clusters_pdf)


def test_clustering_handles_rare_outliers_in_large_input(spark):
    points_df = materialize(
        spark.range(30_000).selectExpr(
            "id", "if(id < 3, 900, randn(1) * 5) AS x", "randn(2) * 3 AS y"
        )
    )
    clusters_pdf = cluster_profiles(points_df, ["x", "y"]).toPandas()
    assert_good_clusters(clusters_pdf[["x", "y"]].to_numpy(), clusters_pdf)
    assert_same_rows(
        cluster_profiles(points_df.repartition(3), ["x", "y"]),
        clusters_pdf.itertuples(index=False),
    )


def test_near_identical_profiles_leave_no_empty_clusters(spark, tmp_path):
    other_counts = np.random.default_rng(0).integers(0, 1000, (600, 4)).tolist()
    trial = made_up.make_single_cohort_trial(
        [
            (f"subject{n:03}", 0, (4294967295, *counts))
            for n, counts in enumerate(other_counts)
        ]
    )
    clusters_pdf = profiles.baseline_profile_clusters(
        spark, made_up.write_data_dir(tmp_path, trial)
    ).toPandas()
    counts = np.array([row[1:] for row in trial["cell_counts"]])
    assert_good_clusters(
        100 * counts / counts.sum(axis=1, keepdims=True),
        clusters_pdf.sort_values("subject_id"),
    )


def test_fewer_distinct_points_than_clusters(spark):
    clusters_df = cluster_profiles(
        materialize(spark.range(9).selectExpr("id % 2 AS x")), ["x"]
    )
    assert_same_rows(clusters_df.distinct(), [(0, 0, 0.0), (1, 1, 0.0)])


def assert_good_clusters(points: np.ndarray, clusters_pdf) -> None:
    labels = clusters_pdf.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[labels == label].mean(axis=0) for label in range(4)],
        axis=2,
    )
    assert np.allclose(clusters_pdf.distance, distances[np.arange(len(points)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (clusters_pdf.distance**2).sum() <= 1.02 * min(
        dense.kmeans_cost(points, 4, seed) for seed in range(10)
    )
