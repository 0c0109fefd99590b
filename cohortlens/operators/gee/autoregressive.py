"""First-order autoregressive working correlation: rows ``d`` places apart correlate by ``rho ** d``."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, literal, quoted, stacked
from cohortlens.operators.gee.design import CellDesign, NormalEquations
from cohortlens.operators.gee.fits import (
    EXACT_FIT_TOLERANCE,
    Fits,
    stack_moments,
    solve_groups,
    build_term_rows,
    build_unfitted_row,
)
from cohortlens.operators.gee.lag_sums import BLOCK_ROWS, PAIR_SUMS, compute_lag_sums
from cohortlens.operators.gee.model import AR1, Model, complete_rows
from cohortlens.operators.joins import union_all
from cohortlens.operators.ranking import add_row_number

MAX_ITERATIONS = 500
RHO_TOLERANCE = 1e-12

# Initial search grid for the decay rate: linear spacing up to 0.9, then geometric spacing toward 1.
_DECAY_GRID = np.append(np.linspace(0, 0.9, 37), 1 - np.geomspace(0.08, 1e-12, 50))


def fit_ar1(
    observations: DataFrame,
    model: Model,
    outcomes: Sequence[str],
    order_by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> Fits:
    """Regress each outcome on the model's factors. ``order_by`` must order a cluster's rows without ties.

    Rho is the ``r`` in [0, 1) that minimises the sum of ``(later - r**d * earlier)**2 / (1 - rho**(2*d))``
    over the residuals of all pairs within a cluster. The sort scans ``observations`` twice, so materialize
    inputs that are expensive to recompute.
    """
    if model.variables:
        raise ValueError("an autoregressive model takes factors only")
    columns = map(quoted, [model.cluster, *order_by, *model.factors, *outcomes])
    rows, row_count = add_row_number(
        complete_rows(observations, model, outcomes).selectExpr(*columns),
        [model.cluster, *order_by],
        "_position",
    )

    def fit_group(sums: pa.Table) -> Iterable[dict]:
        yield {"correlation": AR1, **_solve_autoregressive(sums, model)}

    sums = union_all(
        [
            _aggregate_cell_moments(rows, model, outcomes),
            compute_lag_sums(rows, row_count, model, outcomes, block_rows),
        ]
    )
    return Fits(solve_groups(sums, outcomes, (), fit_group), model, outcomes)


def _aggregate_cell_moments(
    rows: DataFrame, model: Model, outcomes: Sequence[str]
) -> DataFrame:
    """Aggregate lag-0 moments per outcome and factor levels: ``f f'`` summed over clusters, then the sum of squares.

    The inverse correlation matrix is tridiagonal, so a cluster enters the equations only through
    ``f = (1, size, sum of y, first y + last y)``.
    """
    stat_templates = {
        "total": "sum(double({y}))",
        "ends": "min_by(double({y}), _position) + max_by(double({y}), _position)",
        "squares": "sum(double({y}) * {y})",
    }
    cluster_aggs = {
        f"{y}_{stat}": sql.format(y=quoted(y))
        for y in outcomes
        for stat, sql in stat_templates.items()
    }
    outcome_rows = (
        [literal(y), *(quoted(f"{y}_{stat}") for stat in stat_templates)]
        for y in outcomes
    )
    features = ("1D", "double(size)", "total", "ends")
    moments_sql = ", ".join(
        [*(f"sum({a} * {b})" for a in features for b in features), "sum(squares)"]
    )
    return (
        rows.groupBy(model.cluster, *model.factors)
        .agg(*aggregates(size="count(*)", **cluster_aggs))
        .selectExpr(
            *model.factors, "size", stacked(["outcome", *stat_templates], outcome_rows)
        )
        .groupBy("outcome", *model.factors)
        .agg(
            *aggregates(
                lag="0L",
                min_size="min(size)",
                max_size="max(size)",
                moments=f"array({moments_sql})",
            )
        )
    )


def _solve_autoregressive(sums: pa.Table, model: Model) -> dict:
    """Alternate between generalised least squares and estimating the decay rate, starting from rho = 0."""
    if sums.num_rows == 0:
        return build_unfitted_row()
    is_pair = sums["lag"].to_numpy() > 0
    cells = sums.filter(~is_pair)
    moments = stack_moments(cells)
    gram = moments[:, :-1].reshape(-1, 4, 4)
    sum_squares = moments[:, -1]
    cluster_counts, row_counts, totals, endpoint_sums = gram[:, 0].T
    design = CellDesign(model, cells)
    sums_design = CellDesign(model, sums)
    counts = {
        "n_obs": round(row_counts.sum()),
        "n_clusters": round(cluster_counts.sum()),
        "min_cluster_size": pc.min(cells["min_size"]).as_py(),
        "max_cluster_size": pc.max(cells["max_size"]).as_py(),
    }
    residual_dof = counts["n_obs"] - len(design.terms)
    if residual_dof < 0 or not np.isfinite(moments).all():
        return build_unfitted_row(design.terms, counts)
    rank_check = NormalEquations(design.blocks(np.ones((cells.num_rows, 1, 1))))
    lags, lag_index = np.unique(sums["lag"].to_numpy()[is_pair], return_inverse=True)
    pair_sums = (
        stack_moments(sums.filter(is_pair))
        if len(lags)
        else np.zeros((0, len(PAIR_SUMS)))
    )
    pair_counts, later, earlier, earlier_squared, product = pair_sums.T

    next_rho = 0.0
    for _ in range(MAX_ITERATIONS):
        rho = next_rho
        information = (1 - rho) * row_counts + 2 * rho * cluster_counts
        system = NormalEquations(
            design.blocks(information[:, None, None]), rank_check.nullity
        )
        coefficients = system.solve(
            design.vector(((1 - rho) * totals + rho * endpoint_sums)[:, None])
        )
        means = design.lines(coefficients)[:, 0]
        rss = (sum_squares - 2 * means * totals + means**2 * row_counts).sum()
        is_exact_fit = rss <= EXACT_FIT_TOLERANCE * sum_squares.sum()
        if len(lags) and not is_exact_fit:
            mean = sums_design.lines(coefficients)[is_pair, 0]
            cross_products = np.bincount(
                lag_index, product - mean * (later + earlier) + mean**2 * pair_counts
            )
            lagged_squares = np.bincount(
                lag_index, earlier_squared - 2 * mean * earlier + mean**2 * pair_counts
            )
            next_rho = _estimate_decay_rate(lags, cross_products, lagged_squares, rho)
        if abs(next_rho - rho) < RHO_TOLERANCE:
            break

    score = np.column_stack(
        np.broadcast_arrays(-2 * rho * means, (rho - 1) * means, 1 - rho, rho)
    )
    meat = design.blocks(np.einsum("ca,cab,cb->c", score, gram, score)[:, None, None])
    scale = 0.0 if is_exact_fit else rss / max(residual_dof, 1)
    robust_var = system.sandwich_diagonal(meat) * (scale > 0)
    naive_var = scale * (1 + rho) * system.inverse_diagonal()
    return {
        **counts,
        "rho": rho,
        "scale": scale,
        "converged": bool(abs(next_rho - rho) < RHO_TOLERANCE),
        "well_posed": rank_check.nullity == 0,
        "terms": build_term_rows(
            design.terms, coefficients, robust_var, naive_var, rank_check.aliased
        ),
        "lines": design.line_rows(coefficients),
    }


def _estimate_decay_rate(
    lags: np.ndarray, cross_products: np.ndarray, lagged_squares: np.ndarray, rho: float
) -> float:
    """Find the decay rate in [0, 1) that minimises the ``fit_ar1`` objective, by grid search and bisection.

    ``cross_products`` and ``lagged_squares`` are the per-lag residual sums of ``later * earlier`` and ``earlier ** 2``.
    """
    weights = 1 / (1 - rho ** (2 * lags))
    decays = (rate**lags for rate in _DECAY_GRID)
    best_index = np.argmin(
        [
            decay * (decay * lagged_squares - 2 * cross_products) @ weights
            for decay in decays
        ]
    )
    low = _DECAY_GRID[max(best_index - 1, 0)]
    high = _DECAY_GRID[min(best_index + 1, len(_DECAY_GRID) - 1)]
    while high - low > 1e-15:
        midpoint = (low + high) / 2
        decay = midpoint ** (lags - 1)
        is_increasing = (
            weights
            @ (lags * decay * (midpoint * decay * lagged_squares - cross_products))
            > 0
        )
        low, high = (low, midpoint) if is_increasing else (midpoint, high)
    return float(low)
