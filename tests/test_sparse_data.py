"""Tests that empty, tiny or imbalanced tables produce nulls and zeros instead of errors."""

import pytest

from cohortlens.jobs import reports
from cohortlens.plans import assumptions, cohort, ingestion, profiles, responders
from cohortlens.schema import PANEL
from tests.support import made_up
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.running import run_selected

NO_FINDINGS = [(population, *[None] * 7, False, False) for population in PANEL]


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_selected(
        request,
        spark,
        made_up.write_data_dir(tmp_path_factory.mktemp("empty-trial"), {}),
    )


@pytest.fixture(scope="module")
def only_responders(tmp_path_factory) -> str:
    subjects = [(*subject[:-1], "yes") for subject in made_up.TINY_TRIAL["subjects"]]
    trial = {**made_up.TINY_TRIAL, "subjects": subjects}
    return made_up.write_data_dir(tmp_path_factory.mktemp("only-responders"), trial)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (ingestion.check_foreign_keys, 6),
        (ingestion.integrity_audit, 6),
        (ingestion.store_roundtrip, 22),
        (assumptions.model_validation_report, 18),
    ],
)
def test_fixed_shape_reports_keep_row_count_on_empty_tables(
    on_empty_tables, query, rows
):
    report = to_sorted_rows(on_empty_tables(query))
    assert len(report) == rows
    assert not any(row[-1] for row in report)


def test_singular_model_reports_p_values_for_estimable_terms(
    spark, tiny_trial, tmp_path
):
    outcome = reports.responder_report(spark, tiny_trial, str(tmp_path))
    results = outcome.result.collect()
    assert [row.population for row in results] == list(PANEL)
    assert all(
        0 <= row.p_response <= 1 and row.coef_resp_time is None for row in results
    )
    assert (
        "no significant trajectory difference after false-discovery control"
        in outcome.report
    )


@pytest.mark.parametrize(
    ("query", "rows", "figures"),
    [
        (responders.effect_direction, 5, (None, None)),
        (assumptions.correlation_comparison, 3, (None,) * 5),
        (assumptions.bootstrap_response_gap, 5, (None,) * 4),
        (profiles.baseline_marker_auc, 5, (7, 0, None)),
        (profiles.predict_response_baseline, 7, ("yes", True, None)),
    ],
)
def test_single_response_class_yields_null_statistics(
    spark, only_responders, query, rows, figures
):
    assert [row[1:] for row in query(spark, only_responders).collect()] == [
        figures
    ] * rows


def test_response_prediction_handles_perfect_separation(spark, tiny_trial):
    scores = profiles.predict_response_baseline(spark, tiny_trial).collect()
    assert [row.probability > 0.5 for row in scores] == [
        row.response == "yes" for row in scores
    ]


def test_constant_percentages_have_exactly_zero_std_and_skewness(spark, tmp_path):
    trial = made_up.odd_trial()
    trial["cell_counts"] = [
        (sample, 10, 20, 30, 15, 33) for sample, *_ in trial["cell_counts"]
    ]
    data_dir = made_up.write_data_dir(tmp_path, trial)
    assert {row.std for row in cohort.subgroup_summary(spark, data_dir).collect()} == {
        0.0,
        None,
    }
    assert {
        row.skewness for row in cohort.distribution_profile(spark, data_dir).collect()
    } == {0.0}


def test_single_sample_has_null_residual(spark, tmp_path):
    data_dir = made_up.write_data_dir(
        tmp_path, {**made_up.TINY_TRIAL, "samples": made_up.TINY_TRIAL["samples"][:1]}
    )
    assert_same_rows(
        assumptions.fitted_residuals(spark, data_dir),
        [("smp01", "subj1", "yes", 20.0, None, None)],
    )
    assert assumptions.residuals_by_fitted_bin(spark, data_dir).isEmpty()
