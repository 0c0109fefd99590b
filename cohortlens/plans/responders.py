"""Queries that model the difference between responders and non-responders."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import reports
from cohortlens.operators import comparison, diagnostics, gee
from cohortlens.operators.cohorts import STUDY_COHORT, get_sample_metadata
from cohortlens.operators.comparison import FULL_MODEL, RESPONSE_MODEL
from cohortlens.plans import frequencies, inputs
from cohortlens.runtime import materialize, new_scratch_path
from cohortlens.schema import MIDPOINT_DAY, PANEL
from cohortlens.sources.tables import open_trial


def _fit_full_models(spark: SparkSession, data_dir: str) -> gee.Fits:
    return comparison.fit_full_model(inputs.load_cohort_shares(spark, data_dir))


def _select_coefficients(fits: gee.Fits, *stat_columns: str) -> DataFrame:
    return fits.coefficients().selectExpr(
        "outcome AS population", "term", "coef", *stat_columns
    )


def compare_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headline analysis: per population, a baseline and a trajectory test with false-discovery control."""
    return reports.responder_report(
        spark, data_dir, new_scratch_path(spark, "responders")
    ).logged()


def delivery_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery into a new store, run the study end to end and return the primary analysis."""
    store_path = new_scratch_path(spark, "store")
    output_path = new_scratch_path(spark, "reports")
    return reports.run_study(
        spark, inputs.delivery_path(data_dir), store_path, output_path, allow_empty=True
    ).logged()


def adjusted_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and adjusted p-values for the primary analysis's family of ten tests."""
    return comparison.adjusted_tests(_fit_full_models(spark, data_dir)).drop("gap")


def significant_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline and trajectory differences that survive false-discovery control."""
    return comparison.filter_significant_findings(
        comparison.compare_responders(_fit_full_models(spark, data_dir))
    )


def results_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the primary analysis with display labels, in panel order and with flags as strings."""
    return comparison.results_display(
        comparison.compare_responders(_fit_full_models(spark, data_dir))
    )


def effect_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference between responders and non-responders, and its direction, at each planned visit."""
    return comparison.effect_at_time(_fit_full_models(spark, data_dir))


def effect_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether responders have higher or lower percentages at the treatment midpoint."""
    return comparison.effect_at_time(
        _fit_full_models(spark, data_dir), [MIDPOINT_DAY]
    ).drop("day")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the full model's design matrix for cohort samples with complete data."""
    return gee.design_matrix(
        inputs.load_cohort_shares(spark, data_dir),
        FULL_MODEL,
        PANEL,
        ["sample", "subject_id"],
    )


def gee_exchangeable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model for each population with an exchangeable within-subject correlation."""
    return _select_coefficients(
        _fit_full_models(spark, data_dir), "rho", "scale", "converged"
    )


def gee_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model by least squares, with robust standard errors clustered by subject."""
    fits = gee.fit_gee(
        inputs.load_cohort_shares(spark, data_dir),
        FULL_MODEL,
        PANEL,
        correlations=[gee.INDEPENDENCE],
    )
    return _select_coefficients(fits, "robust_se", "naive_se")


def gee_ar1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the response-only model for each population with an AR(1) correlation across a subject's visits."""
    shares_df = materialize(
        inputs.load_cohort_shares(spark, data_dir).select(
            "subject_id", "response", *diagnostics.VISIT_ORDER, *PANEL
        )
    )
    fits = gee.fit_ar1(
        shares_df, RESPONSE_MODEL, PANEL, diagnostics.VISIT_ORDER
    ).pinned()
    return _select_coefficients(fits, "robust_se", "rho")


def gee_gamma_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model with Gamma variance and a log link, the fallback for skewed or near-zero percentages."""
    return _select_coefficients(
        gee.fit_gamma_log(
            inputs.load_cohort_shares(spark, data_dir), FULL_MODEL, PANEL
        ),
        "robust_se",
        "rho",
        "scale",
    )


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full-model term with its robust standard error, significance test and 95% confidence interval."""
    return diagnostics.coefficient_table(_fit_full_models(spark, data_dir))


def cross_project_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder comparison within each project to check whether findings replicate."""
    return comparison.screen_groups(
        inputs.load_cohort_shares(spark, data_dir), ["project_id"]
    )


def all_cohorts_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder comparison for every condition, treatment and sample type, with a joint FDR correction."""
    return comparison.screen_all_cohorts(open_trial(spark, data_dir))


def panel_compare_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the responder comparison for every cell type in the variable-panel feed, with a joint FDR correction."""
    samples_df = get_sample_metadata(open_trial(spark, data_dir), STUDY_COHORT)
    return comparison.screen_cell_types(
        frequencies.panel_frequencies(spark, data_dir), samples_df
    )
