"""Gaussian models with an exchangeable working correlation. Independence is the special case rho = 0."""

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
from cohortlens.operators.gee.model import EXCHANGEABLE, INDEPENDENCE, Model
from cohortlens.operators.gee.moments import (
    BETWEEN,
    WITHIN,
    MomentLayout,
    cell_moments,
    cluster_sums,
)
from cohortlens.operators.joins import union_all
from cohortlens.runtime import materialize_with_metrics

MAX_ITERATIONS = 60
RHO_TOLERANCE = 1e-10


def fit_gee(
    observations: DataFrame,
    model: Model,
    outcomes: Sequence[str],
    by: Sequence[str] = (),
    correlations: Sequence[str] = (EXCHANGEABLE,),
    min_clusters: int = 0,
) -> Fits:
    """Regress each of the ``outcomes`` columns on ``model``, in one pass over the observations.

    Each ``by`` group is fitted separately with its own terms. Rows with missing values are dropped,
    and a fit with fewer than ``min_clusters`` clusters reports only its counts.
    """
    cells = cell_moments(
        cluster_sums(observations, model, outcomes, by), model, outcomes, by
    )
    return fit_moments(cells, model, outcomes, by, correlations, min_clusters)


def fit_moments(
    cells: DataFrame,
    model: Model,
    outcomes: Sequence[str],
    by: Sequence[str] = (),
    correlations: Sequence[str] = (EXCHANGEABLE,),
    min_clusters: int = 0,
) -> Fits:
    """Fit the same models as ``fit_gee`` from precomputed ``cell_moments`` instead of observations."""
    if not set(correlations) <= {INDEPENDENCE, EXCHANGEABLE}:
        raise ValueError(
            f"the working correlation must be {INDEPENDENCE} or {EXCHANGEABLE}; see also fit_ar1"
        )
    layout = MomentLayout(model)
    keys = [*by, "outcome"]

    def fit_group(cells: pa.Table) -> Iterable[dict]:
        for name in correlations:
            yield {
                "correlation": name,
                **_solve_exchangeable(cells, model, layout, name == EXCHANGEABLE),
            }

    if by:
        # Solving many groups is expensive relative to their data size, so prevent partition coalescing.
        cells = cells.repartition(
            cells.sparkSession.sparkContext.defaultParallelism, *keys
        )
    if not min_clusters:
        return Fits(solve_groups(cells, outcomes, by, fit_group), model, outcomes, by)

    # Groups below min_clusters bypass the solver. moments[0] holds a cell's cluster count.
    n_clusters_expr = f"bigint(sum(moments[0]) OVER (PARTITION BY {', '.join(map(quoted, keys))})) AS n_clusters"
    with_counts = cells.selectExpr("*", n_clusters_expr)
    count_aggs = aggregates(
        n_obs="bigint(sum(size * moments[0]))",
        min_cluster_size="min(size)",
        max_cluster_size="max(size)",
    )
    correlation_expr = stacked(
        ["correlation"], ([literal(name)] for name in correlations)
    )
    skipped = (
        with_counts.where(f"n_clusters < {min_clusters}")
        .groupBy(*keys, "n_clusters")
        .agg(*count_aggs)
    )
    solved = solve_groups(
        with_counts.where(f"n_clusters >= {min_clusters}"), outcomes, by, fit_group
    )
    if not by:
        solved = solved.join(skipped, "outcome", "left_anti")
    fits = union_all(
        [
            solved,
            skipped.selectExpr(
                "*", correlation_expr, "false AS converged", "false AS well_posed"
            ),
        ]
    )
    return Fits(fits, model, outcomes, by)


def fit_leaving_out(
    observations: DataFrame, model: Model, outcomes: Sequence[str], factor: str
) -> Fits:
    """Fit one exchangeable model per level of ``factor``, excluding that level and recording it in ``left_out``.

    Excluding a level only drops its cells, so all refits share a single pass over the observations.
    Refits are distributed round-robin over one task per core, or one per level if there are fewer levels.
    """
    layout = MomentLayout(model)
    cells, metrics = materialize_with_metrics(
        cell_moments(cluster_sums(observations, model, outcomes), model, outcomes),
        levels=f"approx_count_distinct({quoted(factor)})",
    )
    num_partitions = max(
        min(metrics["levels"], cells.sparkSession.sparkContext.defaultParallelism), 1
    )

    def fit_group(cells: pa.Table) -> Iterable[dict]:
        levels = sorted(cells[factor].unique().to_pylist())
        for level in levels[cells["_group"][0].as_py() :: num_partitions]:
            fit = _solve_exchangeable(
                cells.filter(pc.not_equal(cells[factor], level)),
                model,
                layout,
                estimate_rho=True,
            )
            yield {"left_out": level, "correlation": EXCHANGEABLE, **fit}

    replicated = cells.selectExpr(
        "*", f"explode(sequence(0, {num_partitions - 1})) AS _group"
    )
    fits = solve_groups(
        replicated.repartitionById(num_partitions, "_group"),
        outcomes,
        ["_group"],
        fit_group,
        "left_out string",
    )
    return Fits(fits.drop("_group"), model, outcomes, by=["left_out"])


def _solve_exchangeable(
    cells: pa.Table, model: Model, layout: MomentLayout, estimate_rho: bool
) -> dict:
    """Alternate between generalised least squares and the moment estimate of rho, starting from rho = 0."""
    if cells.num_rows == 0:
        return build_unfitted_row()
    design = CellDesign(model, cells)
    sizes = cells["size"].to_numpy().astype(float)
    moments = np.pad(stack_moments(cells), ((0, 0), (0, 1)))
    within = moments[:, layout.matrices[WITHIN]]
    between = moments[:, layout.matrices[BETWEEN]]
    cluster_counts = between[:, 0, 0]
    counts = {
        "n_obs": round(cluster_counts @ sizes),
        "n_clusters": round(cluster_counts.sum()),
        "min_cluster_size": int(sizes.min()),
        "max_cluster_size": int(sizes.max()),
    }
    residual_dof = counts["n_obs"] - len(design.terms)
    pair_dof = cluster_counts @ (sizes * (sizes - 1) / 2) - len(design.terms)
    if residual_dof <= 0 or not np.isfinite(moments).all():
        return build_unfitted_row(design.terms, counts)

    products = within + sizes[:, None, None] * between
    pair_products = ((sizes**2)[:, None, None] * between - products) / 2
    # Weight all cells equally in the rank check, so that a rare level is not mistaken for collinearity.
    rank_check = NormalEquations(
        design.blocks(products / (sizes * cluster_counts)[:, None, None])
    )
    min_rho = -1 / max(sizes.max() - 1, 1)

    next_rho = 0.0
    for _ in range(MAX_ITERATIONS):
        rho = next_rho
        weights = sizes * (1 - rho) / (1 + (sizes - 1) * rho)
        weighted = within + weights[:, None, None] * between
        system = NormalEquations(design.blocks(weighted), rank_check.nullity)
        coefficients = system.solve(design.vector(weighted[:, -1]))
        # A residual is ``z @ contrast``, so sums of residual products are quadratic forms of moments.
        contrast = np.column_stack([-design.lines(coefficients), np.ones(len(sizes))])
        rss, pair_sum = (
            np.einsum("ca,cab,cb->", contrast, matrix, contrast)
            for matrix in (products, pair_products)
        )
        scale = (
            rss / residual_dof
            if rss > EXACT_FIT_TOLERANCE * products[:, -1, -1].sum()
            else 0.0
        )
        rho_estimate = (
            pair_sum / (scale * pair_dof)
            if estimate_rho and scale > 0 and pair_dof > 0
            else 0.0
        )
        # Clamp an estimate that gives an invalid correlation matrix to just inside the valid range.
        is_valid = min_rho < rho_estimate < 1
        next_rho = (
            rho_estimate if is_valid else 0.999 * min(max(rho_estimate, min_rho), 1)
        )
        if abs(next_rho - rho) < RHO_TOLERANCE:
            break

    robust_var = system.sandwich_diagonal(
        design.blocks(layout.score_products(moments, contrast, weights))
    ) * (scale > 0)
    naive_var = scale * (1 - rho) * system.inverse_diagonal()
    return {
        **counts,
        "rho": rho,
        "scale": scale,
        "converged": bool(abs(next_rho - rho) < RHO_TOLERANCE),
        "well_posed": bool(is_valid and rank_check.nullity == 0),
        "terms": build_term_rows(
            design.terms, coefficients, robust_var, naive_var, rank_check.aliased
        ),
        "lines": design.line_rows(coefficients),
    }
