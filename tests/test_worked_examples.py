"""Tests against hand-computed results, using synthetic rows at the boundary values of each rule."""

import math
import statistics

import pytest

from cohortlens.plans import cohort, frequencies, ingestion
from cohortlens.schema import TIME
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_delivery_row, make_single_cohort_trial

B_CELL_FILTER = "population = 'b_cell'"


def percent(b_cell: float) -> tuple[int, ...]:
    """Return cell counts in which B cells make up the given percentage."""
    b_cell_count = round(b_cell * 10_000)
    return b_cell_count, 1_000_000 - b_cell_count, 0, 0, 0


def test_subject_time_series(spark, tmp_path):
    visits = [
        ("a", 0, 10),
        ("a", 0, 20),
        ("a", 14, 12),
        ("a", 21, 25),
        ("b", 7, 30),
        ("b", 14, 40),
    ]
    rows = [(subject, day, percent(value)) for subject, day, value in visits]
    trial = make_single_cohort_trial(
        [*rows, ("a", 7, (0,) * 5), ("b", 0, None), ("a", 0, percent(99))]
    )
    trial["samples"][-1] = ("s8", "a", "WB", 0)
    result_df = frequencies.subject_time_series(
        spark, made_up.write_data_dir(tmp_path, trial)
    )
    expected = [
        ("a", "PBMC", 0, 2, 15.0, 0.0, None),
        ("a", "PBMC", 14, 1, 12.0, -3.0, -3.0),
        ("a", "PBMC", 21, 1, 25.0, 10.0, 13.0),
        ("a", "WB", 0, 1, 99.0, 0.0, None),
        ("b", "PBMC", 7, 1, 30.0, None, None),
        ("b", "PBMC", 14, 1, 40.0, None, 10.0),
    ]
    assert_same_rows(result_df.where(B_CELL_FILTER).drop("population"), expected)


def test_subgroup_summary(spark, tmp_path):
    trial = make_single_cohort_trial(
        [
            ("a", 0, percent(10)),
            ("a", 7, percent(20)),
            ("b", 0, percent(60)),
            ("c", 0, (0,) * 5),
        ]
    )
    trial["subjects"] = [
        ("a", "p", 1, 1, 50, "F", "yes"),
        ("b", "p", 1, 1, 49, None, "yes"),
        ("c", "q", 1, 1, 9, "M", "yes"),
    ]
    result_df = cohort.subgroup_summary(spark, made_up.write_data_dir(tmp_path, trial))
    stats_a = (2, 1, 15.0, math.sqrt(50))
    stats_b = (1, 1, 60.0, None)
    stats_all = (3, 2, 30.0, math.sqrt(700))
    subgroups = [
        ("F", "50", *stats_a),
        ("F", "all", *stats_a),
        ("all", "50", *stats_a),
        ("all", "all", *stats_all),
    ]
    subgroups += [
        ("unknown", "40", *stats_b),
        ("unknown", "all", *stats_b),
        ("all", "40", *stats_b),
    ]
    expected = [
        ("yes", project, *subgroup)
        for project in ("p", "all")
        for subgroup in subgroups
    ]
    assert_same_rows(result_df.where(B_CELL_FILTER).drop("population"), expected)


def test_value_on_bin_boundary_falls_in_upper_bin(spark, tmp_path):
    trial = make_single_cohort_trial(
        [
            ("a", 0, counts)
            for counts in [*map(percent, [-0.0001, 0, 0.4999, 0.5, 100]), (0,) * 5]
        ]
    )
    result_df = frequencies.density_histogram(
        spark, made_up.write_data_dir(tmp_path, trial)
    )
    expected = [
        (-1, -0.5, 0.0, 1, 0.4),
        (0, 0.0, 0.5, 2, 0.8),
        (1, 0.5, 1.0, 1, 0.4),
        (200, 100.0, 100.5, 1, 0.4),
    ]
    assert_same_rows(result_df.where(B_CELL_FILTER).drop("population"), expected)


def test_value_on_tukey_fence_is_not_an_outlier(spark, tmp_path):
    # With ten values, Q1 and Q3 are the third and eighth (40 and 50), so the 1.5 * IQR fences are 25 and 65.
    values = [24.9999, 25, 40, 42, 44, 46, 48, 50, 65, 65.0001]
    trial = make_single_cohort_trial(
        [*(("a", 7, percent(value)) for value in values), ("a", 0, (0,) * 5)]
    )
    data_dir = made_up.write_data_dir(tmp_path, trial)
    outliers_df = (
        cohort.box_outliers(spark, data_dir)
        .where(B_CELL_FILTER)
        .select("scope", "sample", "percentage", "side")
    )
    assert_same_rows(
        outliers_df, [("all", "s0", 24.9999, "low"), ("all", "s9", 65.0001, "high")]
    )
    summary_df = (
        cohort.box_summary(spark, data_dir)
        .where(B_CELL_FILTER)
        .drop("population", "response")
    )
    assert_same_rows(summary_df, [("all", 10, 40.0, 45.0, 50.0, 25.0, 65.0, 2)])


def test_subject_conflicts(spark, tmp_path):
    rows = [
        make_delivery_row(9, subject="a", age="057"),
        make_delivery_row(2, subject="a", age="57"),
        make_delivery_row(3, subject="a", age="57", sex="F "),
        make_delivery_row(5, subject="a", age="58"),
        make_delivery_row(1, subject=None, response=None),
        make_delivery_row(4, subject="", response=""),
        make_delivery_row(6, subject="", response="no"),
        make_delivery_row(7, subject="b", b_cell="x"),
        make_delivery_row(8, subject="b"),
    ]
    result_df = ingestion.subject_conflicts(
        spark, made_up.write_data_dir(tmp_path, {"intake_rows": rows})
    )
    assert_same_rows(
        result_df,
        [
            ("a", "age", 3, "57", 2, 5),
            ("a", "sex", 2, "F", 1, 3),
            ("", "response", 2, "", 1, 6),
        ],
    )


def test_resent_sample_changes(spark, tmp_path):
    rows = [
        make_delivery_row(1, sample="s0", subject="a", b_cell=" +010 ", nk_cell="10.5"),
        make_delivery_row(
            2,
            sample="s0",
            subject=None,
            sample_type="pbmc",
            monocyte="-007",
            **{TIME: "+7"},
        ),
        make_delivery_row(3, sample="s1", subject="a", b_cell="99"),
        make_delivery_row(4, sample="s0 ", subject="other"),
    ]
    trial = make_single_cohort_trial([("a", 0, (10,) * 5), ("a", 0, None)]) | {
        "intake_rows": rows
    }
    changes = [
        ("subject", "a", ""),
        ("sample_type", "PBMC", "pbmc"),
        (TIME, "0", "7"),
        ("monocyte", "10", "-7"),
    ]
    result_df = ingestion.resent_sample_changes(
        spark, made_up.write_data_dir(tmp_path, trial)
    )
    assert_same_rows(result_df, [(2, "s0", *change) for change in changes])


def test_integrity_audit(spark, tmp_path):
    trial = make_single_cohort_trial(
        [
            ("a", 0, (1, 1, 1, 0, 0)),
            ("a", 7, (1, -1, 0, 0, 0)),
            ("a", 14, None),
            ("b", 15, percent(5)),
        ]
    )
    trial["samples"].append(trial["samples"][2])
    trial["subjects"].append(("without samples", "p", 1, 1, None, None, None))
    trial["cell_counts"] += [trial["cell_counts"][0], ("orphan", 0, 0, 0, 0, 0)]
    expected = [
        ("shares_sum_to_100", 3, 1),
        ("sample_has_counts", 5, 2),
        ("unique_samples", 5, 1),
        ("planned_visits", 3, 2),
        ("unique_subjects", 3, 0),
        ("unique_cell_counts", 5, 1),
    ]
    assert_same_rows(
        ingestion.integrity_audit(spark, made_up.write_data_dir(tmp_path, trial)),
        expected,
    )
