"""Gamma variance with log link, for outcomes that are skewed or close to zero."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions import is_one_of, literal, quoted
from cohortlens.operators.gee.exchangeable import MAX_ITERATIONS, fit_moments
from cohortlens.operators.gee.fits import Fits
from cohortlens.operators.gee.model import Model, complete_rows
from cohortlens.operators.gee.moments import cell_moments, cluster_sums
from cohortlens.runtime import materialize, materialize_with_metrics

# The fit has converged when no coefficient changes by more than this fraction of its standard error.
STEP_TOLERANCE = 1e-6


def fit_gamma_log(
    observations: DataFrame, model: Model, outcomes: Sequence[str]
) -> Fits:
    """Fit each outcome on its positive values, with exchangeable correlation. Fitted values are logs of means.

    With this variance and link all observations have equal weight, so a Fisher scoring step is a Gaussian
    fit of the working outcome ``eta + (y - mu) / mu``. Each step takes one pass for all outcomes.
    """
    columns = [
        quoted(name) for name in (model.cluster, *model.factors, *model.variables)
    ]
    input_rows = materialize(
        complete_rows(observations, model, ()).selectExpr(
            *columns, *map(quoted, outcomes)
        )
    )
    # Sort once so that partial aggregation combines each cluster's rows before the shuffle in every iteration.
    sorted_rows, log_means = materialize_with_metrics(
        input_rows.orderBy(*map(quoted, [model.cluster, *outcomes])),
        **{
            name: f"ln(avg(if({quoted(name)} > 0, {quoted(name)}, NULL)))"
            for name in outcomes
        },
    )

    def build_working_outcome_expr(name: str) -> str:
        y = quoted(name)
        eta = f"coalesce({quoted(f'{name}_fitted')}, {literal(log_means[name])})"
        return f"if({y} > 0, {eta} + {y} * exp(-{eta}) - 1, NULL) AS {y}"

    predicted = sorted_rows.selectExpr(
        "*", *(f"double(NULL) AS {quoted(f'{name}_fitted')}" for name in outcomes)
    )
    previous_coefs = {}
    for _ in range(MAX_ITERATIONS):
        working_outcomes = predicted.selectExpr(
            *columns, *map(build_working_outcome_expr, outcomes)
        )
        cells = cell_moments(
            cluster_sums(working_outcomes, model, outcomes, shared_rows=False),
            model,
            outcomes,
        )
        fits = fit_moments(cells, model, outcomes).pinned()
        # Collects only one row per outcome and term.
        estimates = (
            fits.coefficients()
            .selectExpr("outcome", "term", "coef", "naive_se")
            .dropna()
            .collect()
        )
        non_converged = {
            outcome
            for outcome, term, coef, std_error in estimates
            if abs(coef - previous_coefs.get((outcome, term), math.inf))
            > STEP_TOLERANCE * std_error + 1e-10
        }
        if not non_converged:
            return fits
        previous_coefs = {(outcome, term): coef for outcome, term, coef, _ in estimates}
        predicted = fits.predict(sorted_rows)
    converged_expr = (
        f"converged AND NOT {is_one_of('outcome', non_converged)} AS converged"
    )
    return Fits(
        fits.frame.selectExpr("* EXCEPT (converged)", converged_expr), model, outcomes
    ).pinned()
