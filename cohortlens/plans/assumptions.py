"""Diagnostic and sensitivity analysis queries for the responder model."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import model_checks
from cohortlens.operators import bootstrap, diagnostics
from cohortlens.operators.comparison import fit_full_model
from cohortlens.plans import inputs
from cohortlens.runtime import materialize, new_scratch_path


def _load_probe_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = inputs.load_cohort_shares(spark, data_dir)
    return materialize(
        shares.selectExpr(
            "sample",
            "subject_id",
            "response",
            "time",
            diagnostics.DIAGNOSTIC_POPULATION,
        )
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.load_cohort_shares(spark, data_dir).drop("sample"))


def model_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all diagnostic tables for the responder model and return the key metrics."""
    return model_checks.validate_model(
        spark, data_dir, new_scratch_path(spark, "validation")
    ).logged()


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the full model per population: observations, clusters, scale, correlation and residual shape."""
    shares = _load_model_inputs(spark, data_dir)
    return diagnostics.model_summary(fit_full_model(shares), shares)


def residuals_by_fitted_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the full model's residuals by fitted value to detect non-linearity or heteroscedasticity."""
    shares = _load_model_inputs(spark, data_dir)
    return diagnostics.residuals_by_fitted_bin(fit_full_model(shares), shares)


def approx_qq_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate normal Q-Q plot points for the full model's residuals, per population."""
    shares = _load_model_inputs(spark, data_dir)
    return diagnostics.estimated_qq_curve(fit_full_model(shares), shares)


def robust_vs_naive_se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare robust and model-based standard errors for the response-only B-cell model."""
    return diagnostics.robust_vs_naive_se(
        diagnostics.fit_response_model(inputs.load_cohort_shares(spark, data_dir))
    )


def correlation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The B-cell response effect under independent, exchangeable and autoregressive working correlation."""
    return diagnostics.correlation_comparison(
        diagnostics.fit_each_correlation(_load_probe_shares(spark, data_dir))
    )


def working_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted correlations between the three planned visits for each working correlation structure."""
    return diagnostics.working_correlation(
        diagnostics.fit_each_correlation(_load_probe_shares(spark, data_dir))
    )


def fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort sample's fitted value and residual from the response-only B-cell model."""
    shares = _load_probe_shares(spark, data_dir)
    return diagnostics.fitted_residuals(diagnostics.fit_response_model(shares), shares)


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sorted B-cell residuals paired with normal quantiles, along with the least-squares line."""
    return diagnostics.qq_normal(fitted_residuals(spark, data_dir))


def centered_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full B-cell model with time centred on day 7, under exchangeable and independent correlation."""
    return diagnostics.centered_sensitivity(
        diagnostics.fit_centered(inputs.load_cohort_shares(spark, data_dir))
    )


def leave_one_project_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the full model excluding each project in turn, to check whether one project drives the results."""
    return diagnostics.leave_one_project_out(inputs.load_cohort_shares(spark, data_dir))


def bootstrap_response_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the response group difference per population, with a subject-level bootstrap error and interval."""
    return bootstrap.bootstrap_response_gap(inputs.load_cohort_shares(spark, data_dir))
