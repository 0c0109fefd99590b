"""Tests for differences between responders and non-responders, at baseline and in their trajectory over time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohortlens.functions import (
    aggregates,
    literal,
    position_in,
    round_half_even,
    stacked,
)
from cohortlens.operators.cohorts import (
    COHORT_KEYS,
    RESPONSE_KNOWN,
    get_samples_with_counts,
    with_dimension_names,
)
from cohortlens.operators.composition import as_percentages
from cohortlens.operators.fdr import ALPHA, adjust_family, adjust_small_family
from cohortlens.operators.gee import Fits, Model, fit_gee
from cohortlens.operators.summaries import panel_sort_key
from cohortlens.schema import MIDPOINT_DAY, PANEL, PLANNED_VISITS
from cohortlens.trial import TrialTables

# Response, time and their interaction, adjusted for sex, age and project.
FULL_MODEL = Model(
    cluster="subject_id",
    factors=("response", "sex", "project_id"),
    fixed=("age",),
    varying=("time",),
    interactions=(("response", "time"),),
    labels={"project_id": "C(project_id)"},
)
RESPONSE_MODEL = Model(cluster="subject_id", factors=("response",))

# The difference between responders and non-responders at day 0, and its change per day.
KEY_TERMS = {"baseline": "response[T.yes]", "trajectory": "response[T.yes]:time"}

# With fewer subjects than this, robust standard errors are not reliable.
MIN_CLUSTERS = 40

# Column name suffix for each key term in the comparison table.
COLUMN_SUFFIXES = {"baseline": "response", "trajectory": "resp_time"}

# Column headings of the displayed results table.
DISPLAY_LABELS = {
    "coef_response": "Coef (day 0)",
    "p_response": "p",
    "p_adj_response": "p_adj",
    "sig_response": "Sig",
    "coef_resp_time": "Coef x time",
    "p_resp_time": "p (x time)",
    "p_adj_resp_time": "p_adj (x time)",
    "sig_resp_time": "Sig (x time)",
    "coef_at_day7": "Coef (day 7)",
}


def fit_full_model(percentages_df: DataFrame, panel: Sequence[str] = PANEL) -> Fits:
    """Fit ``FULL_MODEL`` with exchangeable correlation for each population in ``cohort_percentages``."""
    return fit_gee(percentages_df, FULL_MODEL, panel)


def extract_key_terms(fits: Fits) -> DataFrame:
    """Return one row per fit, with each key term's estimates as a struct that is null if the term is absent."""
    term_exprs = (
        f"get(filter(terms, t -> t.term = {literal(term)}), 0) AS {name}"
        for name, term in KEY_TERMS.items()
    )
    return fits.frame.selectExpr(
        "outcome AS population", "* EXCEPT (outcome, terms, lines)", *term_exprs
    )


def _response_effect_sql(day: str | int) -> str:
    return round_half_even(f"baseline.coef + {day} * trajectory.coef")


def _unpivot_key_terms(
    estimates_df: DataFrame, id_exprs: Sequence[str], usable: str = "true"
) -> DataFrame:
    """Unpivot ``extract_key_terms`` to one row per key ``term``, with its rounded ``coef`` and its ``p_value``."""
    row_exprs = ([literal(name), f"if({usable}, {name}, NULL)"] for name in KEY_TERMS)
    tests_df = estimates_df.selectExpr("*", stacked(["term", "test"], row_exprs))
    return tests_df.selectExpr(
        *id_exprs, "term", f"{round_half_even('test.coef')} AS coef", "test.p_value"
    )


def adjusted_tests(
    fits: Fits, alpha: float = ALPHA, day: int = MIDPOINT_DAY
) -> DataFrame:
    """Apply FDR correction to both key terms of all populations as one family, and add the ``gap`` on ``day``."""
    return adjust_small_family(
        _unpivot_key_terms(
            extract_key_terms(fits),
            ["population", f"{_response_effect_sql(day)} AS gap"],
        ),
        alpha,
    )


def compare_responders(
    fits: Fits, alpha: float = ALPHA, day: int = MIDPOINT_DAY
) -> DataFrame:
    """Build the main results table by pivoting ``adjusted_tests`` to one row per population, in panel order."""

    def build_pivot_exprs(
        column: str, prefix: str, terms: Sequence[str] = tuple(KEY_TERMS)
    ) -> dict[str, str]:
        return {
            f"{prefix}_{COLUMN_SUFFIXES[term]}": f"max({column}) FILTER (WHERE term = '{term}')"
            for term in terms
        }

    agg_exprs = {}
    for term in KEY_TERMS:
        agg_exprs |= build_pivot_exprs("coef", "coef", [term]) | build_pivot_exprs(
            "p_value", "p", [term]
        )
    agg_exprs |= (
        {f"coef_at_day{day}": "max(gap)"}
        | build_pivot_exprs("p_adj", "p_adj")
        | build_pivot_exprs("significant", "sig")
    )
    results_df = (
        adjusted_tests(fits, alpha, day)
        .groupBy("population")
        .agg(*aggregates(**agg_exprs))
    )
    return results_df.orderBy(panel_sort_key(fits.outcomes))


def filter_significant_findings(results_df: DataFrame) -> DataFrame:
    """The terms of ``compare_responders`` that survive false-discovery control."""
    row_exprs = (
        [literal(term), f"coef_{suffix}", f"p_adj_{suffix}", f"sig_{suffix}"]
        for term, suffix in COLUMN_SUFFIXES.items()
    )
    terms_df = results_df.selectExpr(
        "population", stacked(["term", "coef", "p_adj", "significant"], row_exprs)
    )
    return terms_df.where("significant").drop("significant")


def results_display(results_df: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Unpivot ``compare_responders`` into labelled rows with a number in ``value``, or True or False in ``flag``."""

    def build_display_row(column: str, label: str) -> list[str]:
        if column.startswith("sig_"):
            return [literal(label), "double(NULL)", f"initcap(string({column}))"]
        return [literal(label), column, "string(NULL)"]

    unpivot_expr = stacked(
        ["label", "value", "flag"],
        (build_display_row(*item) for item in DISPLAY_LABELS.items()),
    )
    return results_df.selectExpr(
        f"{position_in(panel, 'population')} AS position", "population", unpivot_expr
    )


def effect_at_time(fits: Fits, days: Sequence[int] = PLANNED_VISITS) -> DataFrame:
    """Return the modelled response effect on each of ``days``, and whether responders are ``higher`` or ``lower``."""
    return (
        extract_key_terms(fits)
        .selectExpr("*", stacked(["day"], ([literal(day)] for day in days)))
        .selectExpr("population", "day", f"{_response_effect_sql('day')} AS effect")
        .selectExpr(
            "*",
            "CASE WHEN effect > 0 THEN 'higher' WHEN effect <= 0 THEN 'lower' END AS direction",
        )
    )


def screen_groups(
    observations_df: DataFrame,
    by: Sequence[str],
    outcomes: Sequence[str] = PANEL,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the comparison within each group of ``by``, applying FDR correction to all tests as one family.

    Groups with too few subjects or an ill-posed fit are returned with null estimates.
    """
    model = replace(
        FULL_MODEL,
        factors=tuple(factor for factor in FULL_MODEL.factors if factor not in by),
    )
    fits = fit_gee(observations_df, model, outcomes, by, min_clusters=MIN_CLUSTERS)
    tests_df = _unpivot_key_terms(
        extract_key_terms(fits),
        [*by, "population", "n_clusters AS n_subjects"],
        usable="well_posed",
    )
    return adjust_family(
        tests_df.selectExpr(*by, "population", "term", "n_subjects", "coef", "p_value"),
        alpha,
    )


def screen_all_cohorts(
    tables: TrialTables, panel: Sequence[str] = PANEL, alpha: float = ALPHA
) -> DataFrame:
    """Run ``screen_groups`` over every condition, treatment and sample type."""
    samples_df = with_dimension_names(
        get_samples_with_counts(tables).where(RESPONSE_KNOWN), tables
    )
    return screen_groups(as_percentages(samples_df, panel), COHORT_KEYS, panel, alpha)


def screen_cell_types(
    frequencies_df: DataFrame, samples_df: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run ``screen_groups`` over the cell types in ``panel_frequencies``, for samples from ``get_sample_metadata``."""
    percentages_df = frequencies_df.selectExpr(
        "sample AS sample_id", "population AS cell_type", "percentage"
    )
    tests_df = screen_groups(
        percentages_df.join(samples_df.where(RESPONSE_KNOWN), "sample_id"),
        ["cell_type"],
        ["percentage"],
        alpha,
    )
    return tests_df.drop("population").withColumnRenamed("cell_type", "population")
