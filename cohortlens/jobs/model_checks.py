"""Job that validates the responder model's assumptions.

Each check writes its diagnostic tables and returns its key metrics as one (item, value) DataFrame per section.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions import literal, stacked
from cohortlens.jobs.outcome import Outcome
from cohortlens.operators import (
    cohorts,
    comparison,
    composition,
    diagnostics,
    summaries,
)
from cohortlens.operators.cohorts import STUDY_COHORT, Cohort
from cohortlens.operators.gee import EXCHANGEABLE
from cohortlens.operators.joins import union_all
from cohortlens.runtime import run_concurrently
from cohortlens.sources.tables import open_trial, write_table, write_tables
from cohortlens.trial import TrialTables

DiagnosticTables = dict[str, DataFrame]


def validate_model(
    spark: SparkSession, store: str, output: str, cohort: Cohort = STUDY_COHORT
) -> Outcome:
    """Check the responder model's assumptions, write all diagnostic tables and return the key metrics."""
    trial = open_trial(spark, store)
    snapshot = cohorts.CohortSnapshot(trial, cohort)
    shares = composition.as_percentages(snapshot.response_cohort)
    checks = (
        partial(_describe_data, trial, snapshot.roster),
        _check_full_model,
        _check_correlation,
        _check_centering,
    )
    metrics_df = union_all(
        section_df.toDF("item", "value").selectExpr(
            f"{literal(section)} AS section", "item", "double(value) AS value"
        )
        for sections in run_concurrently(
            spark, *(partial(check, shares, output) for check in checks)
        )
        for section, section_df in sections.items()
    )
    return Outcome(write_table(metrics_df, output, "key_figures"))


def _describe_data(
    trial: TrialTables, roster: DataFrame, shares: DataFrame, output: str
) -> DiagnosticTables:
    """Profile subject and visit counts and the skewness of the percentages."""
    tables = {
        "cohort_attrition": lambda: cohorts.cohort_attrition(trial, roster=roster),
        "time_points": lambda: cohorts.summarise_time_points(trial, roster=roster),
        "cluster_size_distribution": lambda: cohorts.cluster_size_distribution(
            trial, roster=roster
        ),
        "distribution_profile": lambda: summaries.distribution_profile(shares),
    }
    written_tables = write_tables(shares.sparkSession, output, tables)
    unpivot_counts_sql = stacked(
        ["item", "value"], ([literal(item), item] for item in ("subjects", "samples"))
    )
    return {
        "cohort": written_tables["cohort_attrition"]
        .where("stage = 'cohort'")
        .selectExpr(unpivot_counts_sql),
        "skewness": written_tables["distribution_profile"].select(
            "population", "skewness"
        ),
    }


def _check_full_model(shares: DataFrame, output: str) -> DiagnosticTables:
    """Fit the full model, write its results and return the within-subject correlation."""
    fits = comparison.fit_full_model(shares).pinned()
    tables = {
        "coefficient_table": diagnostics.coefficient_table(fits),
        "model_summary": diagnostics.model_summary(fits, shares),
        "compare_responders": comparison.compare_responders(fits),
    }
    write_tables(shares.sparkSession, output, tables)
    return {"rho": fits.frame.select("outcome", "rho")}


def _check_correlation(shares: DataFrame, output: str) -> DiagnosticTables:
    """Does the working correlation matter, and are the residuals roughly normal?"""
    fits = diagnostics.fit_each_correlation(shares).pinned()
    residuals_df = diagnostics.fitted_residuals(fits.under(EXCHANGEABLE), shares)
    tables = {
        "correlation_comparison": diagnostics.correlation_comparison(fits),
        "working_correlation": diagnostics.working_correlation(fits),
        "robust_vs_naive_se": diagnostics.robust_vs_naive_se(fits.under(EXCHANGEABLE)),
        "fitted_residuals": residuals_df,
        "qq_normal": lambda: diagnostics.qq_normal(residuals_df),
    }
    written_tables = write_tables(shares.sparkSession, output, tables)
    se_ratio_sql = "try_divide(baseline.robust_se, baseline.naive_se)"
    return {
        "se_ratio": comparison.extract_key_terms(fits).selectExpr(
            "correlation", se_ratio_sql
        ),
        "qq_line": written_tables["qq_normal"]
        .where("rank = 1")
        .selectExpr("'slope'", "max(slope)"),
    }


def _check_centering(shares: DataFrame, output: str) -> DiagnosticTables:
    """Check whether the group difference at the midpoint persists when the model is centred on that day."""
    fits = diagnostics.fit_centered(shares).pinned()
    write_table(diagnostics.centered_sensitivity(fits), output, "centered_sensitivity")
    return {
        "centered_coef": comparison.extract_key_terms(fits).select(
            "correlation", "baseline.coef"
        )
    }
