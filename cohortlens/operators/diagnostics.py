"""Diagnostic tables for checking the assumptions and robustness of the responder model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, literal, round_half_even, stacked
from cohortlens.functions.normal import with_normal_quantile
from cohortlens.operators.comparison import (
    COLUMN_SUFFIXES,
    FULL_MODEL,
    MIN_CLUSTERS,
    RESPONSE_MODEL,
    extract_key_terms,
)
from cohortlens.operators.gee import (
    AR1,
    EXCHANGEABLE,
    INDEPENDENCE,
    Fits,
    fit_ar1,
    fit_gee,
    fit_leaving_out,
)
from cohortlens.operators.ranking import add_row_number
from cohortlens.operators.summaries import BIN_WIDTH, SKETCH_ACCURACY
from cohortlens.schema import MIDPOINT_DAY, PANEL, PLANNED_VISITS

# Default cell population for checking the model's assumptions.
DIAGNOSTIC_POPULATION = "b_cell"

# Sort keys that order a subject's samples for the AR(1) working correlation.
VISIT_ORDER = ("time", "sample")

# Standard normal critical value for a 95% confidence interval.
Z_95 = 1.959964


def coefficient_table(fits: Fits) -> DataFrame:
    """Return each term's coefficient, robust standard error, z statistic, p-value (4 decimals) and 95% CI."""
    return fits.coefficients().selectExpr(
        "outcome AS population",
        "term",
        "coef",
        "robust_se",
        "try_divide(coef, robust_se) AS z",
        f"{round_half_even('p_value')} AS p_value",
        f"coef - {literal(Z_95)} * robust_se AS ci_low",
        f"coef + {literal(Z_95)} * robust_se AS ci_high",
    )


def model_summary(fits: Fits, percentages: DataFrame) -> DataFrame:
    """Return observation and cluster counts, scale, rho, and residual skewness and kurtosis per population."""
    fits = fits.pinned()
    moment_aggs = aggregates(skew="skewness(residual)", tails="kurtosis(residual)")
    residual_stats = fits.residuals(percentages).groupBy("outcome").agg(*moment_aggs)
    return fits.frame.join(residual_stats, "outcome", "left").selectExpr(
        "outcome AS population",
        "n_obs",
        "n_clusters",
        "min_cluster_size",
        "try_divide(n_obs, n_clusters) AS mean_cluster_size",
        "max_cluster_size",
        f"n_clusters >= {MIN_CLUSTERS} AS enough_clusters",
        "scale",
        "rho",
        "if(scale > 0, skew, NULL) AS resid_skew",
        "if(scale > 0, tails, NULL) AS resid_kurtosis",
    )


def fit_response_model(
    percentages: DataFrame, population: str = DIAGNOSTIC_POPULATION
) -> Fits:
    """Fit the response-only model for one population with an exchangeable working correlation."""
    return fit_gee(percentages, RESPONSE_MODEL, [population])


def fit_each_correlation(
    percentages: DataFrame, population: str = DIAGNOSTIC_POPULATION
) -> Fits:
    """``fit_response_model`` under all three working correlations."""
    gee_fits = fit_gee(
        percentages,
        RESPONSE_MODEL,
        [population],
        correlations=(INDEPENDENCE, EXCHANGEABLE),
    )
    ar1_fits = fit_ar1(percentages, RESPONSE_MODEL, [population], VISIT_ORDER)
    return replace(gee_fits, frame=gee_fits.frame.unionByName(ar1_fits.frame))


def _standard_error_exprs() -> list[str]:
    rounded_exprs = [
        f"{round_half_even(name)} AS {name}"
        for name in ("coef", "robust_se", "naive_se")
    ]
    return [
        *rounded_exprs,
        f"{round_half_even('try_divide(robust_se, naive_se)', 3)} AS ratio",
    ]


def robust_vs_naive_se(fits: Fits) -> DataFrame:
    """Both standard errors of each term of one fit. A ratio near 1 supports its working correlation."""
    return fits.coefficients().selectExpr("term", *_standard_error_exprs())


def correlation_comparison(fits: Fits) -> DataFrame:
    """Compare the response effect across the ``fit_each_correlation`` fits; the estimates should be similar."""
    effects = extract_key_terms(fits).selectExpr("correlation", "baseline.*")
    return effects.selectExpr(
        "correlation",
        *_standard_error_exprs(),
        f"{round_half_even('p_value')} AS p_value",
    )


def working_correlation(
    fits: Fits, visits: Sequence[int] = PLANNED_VISITS
) -> DataFrame:
    """Return the working correlation matrix of the planned visits for each ``fit_each_correlation`` fit."""
    entries = (
        [literal(row_time), literal(col_time), literal(abs(row - col))]
        for row, row_time in enumerate(visits)
        for col, col_time in enumerate(visits)
    )
    value_expr = f"""
        CASE WHEN lag = 0 THEN 1D
             WHEN correlation = {literal(INDEPENDENCE)} THEN 0D
             WHEN correlation = {literal(AR1)} THEN pow(rho, lag)
             ELSE rho
        END"""
    matrices = fits.frame.selectExpr(
        "correlation", "rho", stacked(["row_time", "col_time", "lag"], entries)
    )
    return matrices.selectExpr(
        "correlation", "row_time", "col_time", f"{round_half_even(value_expr)} AS value"
    )


def fitted_residuals(fits: Fits, percentages: DataFrame) -> DataFrame:
    """Return each sample's observed percentage, fitted value and residual for a single fit."""
    return fits.residuals(percentages).selectExpr(
        "sample",
        "subject_id",
        "response",
        "observed AS percentage",
        "fitted",
        "residual",
    )


def qq_normal(residuals: DataFrame) -> DataFrame:
    """Return normal Q-Q points and the fitted line for ``fitted_residuals``, at Filliben (1975) plotting positions."""
    ranked, n = add_row_number(
        residuals.select("residual", "sample").dropna(), ["residual", "sample"], "rank"
    )
    max_position = 0.5 ** (1 / max(n, 1))
    position_expr = f"""
        CASE WHEN 2 * rank = {n + 1} THEN 0.5D
             WHEN rank = {n} THEN {literal(max_position)}
             WHEN rank = 1 THEN {literal(1 - max_position)}
             ELSE (rank - 0.3175D) / {literal(n + 0.365)}
        END"""
    points = with_normal_quantile(ranked, position_expr, "theoretical").select(
        "rank", "theoretical", "residual"
    )
    slope, intercept = points.selectExpr(
        "regr_slope(residual, theoretical)", "regr_intercept(residual, theoretical)"
    ).first()
    return points.selectExpr(
        "*",
        f"double({literal(slope)}) AS slope",
        f"double({literal(intercept)}) AS intercept",
    )


def estimated_qq_curve(fits: Fits, percentages: DataFrame) -> DataFrame:
    """Return 99 approximate Q-Q points per population, using a quantile sketch of all its residuals."""
    probabilities = (
        f"array({', '.join(literal(percentile / 100) for percentile in range(1, 100))})"
    )
    points = (
        fits.residuals(percentages)
        .where("residual IS NOT NULL")
        .groupBy("outcome")
        .agg(
            *aggregates(
                n="count(*)",
                curve=f"percentile_approx(residual, {probabilities}, {SKETCH_ACCURACY})",
            )
        )
        .selectExpr("outcome", "n", "posexplode(curve) AS (place, residual)")
    )
    return with_normal_quantile(points, "(place + 1) / 100D", "theoretical").selectExpr(
        "outcome AS population",
        "place + 1L AS percentile",
        "n",
        "theoretical",
        "residual",
    )


def residuals_by_fitted_bin(
    fits: Fits, percentages: DataFrame, bin_width: float = BIN_WIDTH
) -> DataFrame:
    """Aggregate residuals by fitted-value bin. A trend in the mean or standard deviation indicates poor fit."""
    return (
        fits.residuals(percentages)
        .where("residual IS NOT NULL")
        .selectExpr(
            "outcome AS population",
            f"floor(fitted / {literal(float(bin_width))}) AS bin",
            "residual",
        )
        .groupBy("population", "bin")
        .agg(
            *aggregates(
                n="count(*)",
                mean_residual="avg(residual)",
                std_residual="stddev_samp(residual)",
            )
        )
    )


def _key_term_column_map(**fields_by_prefix: str) -> dict[str, str]:
    """Map output columns such as ``se_resp_time`` to their source fields in the ``extract_key_terms`` result."""
    return {
        f"{prefix}_{suffix}": f"{term}.{field}"
        for term, suffix in COLUMN_SUFFIXES.items()
        for prefix, field in fields_by_prefix.items()
    }


def fit_centered(
    percentages: DataFrame,
    population: str = DIAGNOSTIC_POPULATION,
    day: int = MIDPOINT_DAY,
) -> Fits:
    """Fit the full model with time centered on ``day``, using exchangeable and independence working correlations."""
    centered = percentages.selectExpr("* EXCEPT (time)", f"time - {day} AS time")
    return fit_gee(
        centered, FULL_MODEL, [population], correlations=(EXCHANGEABLE, INDEPENDENCE)
    )


def centered_sensitivity(fits: Fits) -> DataFrame:
    """Return both key terms for each ``fit_centered`` fit, rounded to 4 decimal places."""
    column_map = _key_term_column_map(coef="coef", se="robust_se", p="p_value")
    rounded_exprs = (
        f"{round_half_even(field)} AS {name}" for name, field in column_map.items()
    )
    return extract_key_terms(fits).selectExpr(
        "correlation AS structure", *rounded_exprs
    )


def leave_one_project_out(
    percentages: DataFrame, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Re-estimate both key terms with each project excluded, to check whether one project drives a finding."""
    term_exprs = (
        f"{field} AS {name}"
        for name, field in _key_term_column_map(coef="coef", se="robust_se").items()
    )
    fits = fit_leaving_out(percentages, FULL_MODEL, panel, "project_id")
    return extract_key_terms(fits).selectExpr(
        "left_out", "population", "n_clusters AS n_subjects", *term_exprs
    )
