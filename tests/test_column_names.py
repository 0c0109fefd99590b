"""Test that operators return the same results when panel column names contain special characters or SQL keywords."""

import pytest

from cohortlens import PANEL, TrialTables, open_trial
from cohortlens.operators import (
    bootstrap,
    browsing,
    comparison,
    composition,
    diagnostics,
    gee,
    prediction,
    summaries,
)
from cohortlens.operators.comparison import RESPONSE_MODEL
from cohortlens.runtime import materialize
from tests.support.compare import assert_same_rows, to_sorted_rows

SPECIAL_CHAR_PANEL = ("CD4+ T", "it's `odd`", "CD3.CD8", "select", "{y} γδ")
PANEL_RENAMES = dict(zip(PANEL, SPECIAL_CHAR_PANEL))

SHARE_OPERATORS = {
    "comparison": lambda df, panel: comparison.compare_responders(
        comparison.fit_full_model(df, panel)
    ),
    "residuals": lambda df, panel: diagnostics.model_summary(
        comparison.fit_full_model(df, panel), df
    ),
    "autoregressive": lambda df, panel: gee.fit_ar1(
        df, RESPONSE_MODEL, panel, ["sample"]
    ).coefficients(),
    "gamma": lambda df, panel: gee.fit_gamma_log(
        df, RESPONSE_MODEL, panel[1:3]
    ).coefficients(),
    "bootstrap": bootstrap.bootstrap_response_gap,
    "summary": summaries.descriptive_summary,
    "trend": summaries.time_trend,
    "subgroups": summaries.subgroup_summary,
    "quartiles": lambda df, panel: summaries.estimate_quartiles(
        df, ["response"], panel
    ),
}
TABLE_OPERATORS = {
    "wide": lambda tables, panel: composition.with_percentage_columns(
        composition.get_sample_counts(tables), panel
    ),
    "series": composition.subject_time_series,
    "page": lambda tables, panel: browsing.get_frequency_page(tables, 2, panel=panel),
    "auc": lambda tables, panel: prediction.marker_auc(
        composition.build_visit_profiles(tables, [0], panel=panel), 0, panel
    ),
}


@pytest.fixture(scope="module")
def trials(spark, odd_trial) -> dict[tuple[str, ...], TrialTables]:
    original = open_trial(spark, odd_trial)
    renamed = TrialTables.of(
        original.frames()
        | {"cell_counts": original.cell_counts.toDF("sample_id", *SPECIAL_CHAR_PANEL)}
    )
    return {PANEL: original, SPECIAL_CHAR_PANEL: renamed}


@pytest.fixture(scope="module")
def shares(trials):
    return {
        panel: materialize(composition.cohort_percentages(tables, panel=panel))
        for panel, tables in trials.items()
    }


@pytest.mark.parametrize("name", SHARE_OPERATORS | TABLE_OPERATORS)
def test_special_characters_in_column_names_do_not_change_results(trials, shares, name):
    operator, inputs = (
        (SHARE_OPERATORS[name], shares)
        if name in SHARE_OPERATORS
        else (TABLE_OPERATORS[name], trials)
    )
    expected = [
        [PANEL_RENAMES.get(value, value) for value in row]
        for row in to_sorted_rows(operator(inputs[PANEL], PANEL))
    ]
    assert_same_rows(
        operator(inputs[SPECIAL_CHAR_PANEL], SPECIAL_CHAR_PANEL),
        expected,
        tolerance=1e-7,
    )
