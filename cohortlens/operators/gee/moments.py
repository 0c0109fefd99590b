"""Two-stage aggregation of observations into the sufficient statistics for an exchangeable fit.

Write an observation as ``z = (1, variables..., outcome)``. For a cluster of ``m`` rows with mean
``c`` and cross-products ``W`` around that mean, the exchangeable correlation matrix ``R`` gives ::

    (1 - rho) Z' R^-1 Z  =  W + w c c',        w = m (1 - rho) / (1 + (m - 1) rho).

Clusters with the same size and factor levels form a cell, and share ``w`` and their design terms. Their
sums of ``W`` and ``c c'`` give the estimating equations. A cluster's score is linear in those
entries, so the sums of their pairwise products give the robust covariance for any coefficients.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, literal, quoted, stacked
from cohortlens.operators.gee.model import Model, complete_rows

# A product of per-cluster statistics, represented by their sorted names. ``()`` is 1 and ``None`` is 0.
Monomial = tuple[str, ...] | None

WITHIN, BETWEEN = 0, 1


class MomentLayout:
    """The moments a model requires and their positions in the solver's matrices.

    Attributes:
        monomials: the distinct products to sum over a cell's clusters, in column order.
        matrices: ``[part, a, b]`` is the column index of entry ``(a, b)`` of ``W`` or of ``c c'``.

    Column index ``len(monomials)`` is a sentinel for entries that are always 0.
    """

    def __init__(self, model: Model):
        names = [None, *model.variables, "_y"]
        varying = [*model.varying, "_y"]
        dim = len(names)

        def get_entry(a: int, part: int, b: int) -> Monomial:
            pair = [names[index] for index in sorted((a, b))]
            if part == BETWEEN:
                return tuple(f"mean_{name}" for name in pair if name)
            return (
                (f"within_{pair[0]}_{pair[1]}",)
                if all(name in varying for name in pair)
                else None
            )

        def multiply(*entries: Monomial) -> Monomial:
            return None if None in entries else tuple(sorted(sum(entries, ())))

        matrix_terms = [
            multiply(get_entry(a, part, b))
            for part, a, b in product(range(2), range(dim), range(dim))
        ]
        score_terms = [
            get_entry(*index) for index in product(range(dim - 1), range(2), range(dim))
        ]
        product_terms = [
            multiply(left, right) for left, right in product(score_terms, repeat=2)
        ]

        self.monomials = sorted(set(matrix_terms + product_terms) - {None})
        column_index = {
            monomial: index for index, monomial in enumerate([*self.monomials, None])
        }
        self.matrices = np.reshape(
            [column_index[monomial] for monomial in matrix_terms], (2, dim, dim)
        )
        self._products = np.reshape(
            [column_index[monomial] for monomial in product_terms],
            (dim - 1, 2 * dim) * 2,
        )

    def score_products(
        self, moments: np.ndarray, contrast: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return, per cell, the sum of ``g g'`` over its clusters' scores ``g = (W + w c c') contrast``."""
        factors = np.hstack([contrast, weights[:, None] * contrast])
        rows = [
            np.einsum("ci,cibj,cj->cb", factors, moments[:, columns], factors)
            for columns in self._products
        ]
        return np.stack(rows, axis=1)


def _cluster_keys(model: Model, by: Sequence[str]) -> list[str]:
    return [*by, model.cluster, *model.factors, *model.fixed]


def _summand_templates(model: Model) -> dict[str, str]:
    """Return the SQL templates to sum over a cluster's rows, with ``{y}`` as the placeholder for the outcome."""
    varying = {name: quoted(name) for name in model.varying} | {"_y": "{y}"}
    return {
        "size": "1L",
        **{f"sum_{name}": f"double({expr})" for name, expr in varying.items()},
        **{
            f"sum_{a}_{b}": f"double({varying[a]}) * {varying[b]}"
            for a, b in combinations_with_replacement(varying, 2)
        },
    }


def cluster_sums(
    observations: DataFrame,
    model: Model,
    outcomes: Sequence[str],
    by: Sequence[str] = (),
    shared_rows: bool = True,
) -> DataFrame:
    """Compute each outcome's count, sums and cross-products per cluster. Partial aggregation handles large clusters.

    With ``shared_rows``, only rows that have every outcome are used, and sums that do not involve an
    outcome are shuffled only once. Otherwise each outcome uses the rows in which it is not null.
    """
    sum_template = (
        "sum({0})" if shared_rows else "sum({0}) FILTER (WHERE {1} IS NOT NULL)"
    )
    sum_exprs = {
        f"{outcome}_{name}": sum_template.format(
            summand.replace("{y}", quoted(outcome)), quoted(outcome)
        )
        for outcome in outcomes
        for name, summand in _summand_templates(model).items()
    }
    complete_cases = complete_rows(observations, model, outcomes if shared_rows else ())
    return complete_cases.groupBy(*_cluster_keys(model, by)).agg(
        *aggregates(**sum_exprs)
    )


def cell_moments(
    sums: DataFrame, model: Model, outcomes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``moments``, in ``MomentLayout`` order, per group, ``outcome``, factor levels and cluster ``size``."""

    def col_name(*parts: str) -> str:
        return quoted("_".join(parts))

    cell_keys = [*by, "outcome", *model.factors, "size"]
    varying = [*model.varying, "_y"]
    sum_names = list(_summand_templates(model))
    per_outcome = (
        [literal(outcome), *(quoted(f"{outcome}_{name}") for name in sum_names)]
        for outcome in outcomes
    )
    clusters = sums.selectExpr(
        "*", stacked(["outcome", *sum_names], per_outcome)
    ).where("size > 0")
    clusters = clusters.selectExpr(
        *map(quoted, cell_keys),
        *(
            f"double({quoted(name)}) AS {col_name('mean', name)}"
            for name in model.fixed
        ),
        *(
            f"{col_name('sum', name)} / size AS {col_name('mean', name)}"
            for name in varying
        ),
        *(
            f"{col_name('sum', a, b)} - {col_name('sum', a)} * {col_name('sum', b)} / size AS {col_name('within', a, b)}"
            for a, b in combinations_with_replacement(varying, 2)
        ),
    )
    monomials = MomentLayout(model).monomials
    moments_sql = ", ".join(
        f"sum({' * '.join(map(quoted, monomial)) or '1D'})" for monomial in monomials
    )
    return clusters.groupBy(*cell_keys).agg(
        *aggregates(moments=f"array({moments_sql})")
    )


def revised_moments(
    cells: DataFrame,
    old_sums: DataFrame,
    new_sums: DataFrame,
    model: Model,
    outcomes: Sequence[str],
) -> DataFrame:
    """Incrementally update ``cell_moments`` with ``new_sums``, the ``cluster_sums`` of new observations.

    Each affected cluster is subtracted from its old cell and added to its new one. ``old_sums`` must contain
    all previous sums for those clusters, possibly split across several rows. Other clusters are unchanged.
    """
    affected = old_sums.join(new_sums.select(model.cluster), model.cluster, "left_semi")
    signed = affected.selectExpr("*", "explode(array(-1, 1)) AS _sign").unionByName(
        new_sums.selectExpr("*", "1 AS _sign")
    )
    keys = _cluster_keys(model, ["_sign"])
    sum_exprs = {name: f"sum({name})" for name in new_sums.columns if name not in keys}
    merged_sums = signed.groupBy(*keys).agg(*aggregates(**sum_exprs))
    moments_sql = ", ".join(
        f"sum(_sign * moments[{index}])"
        for index in range(len(MomentLayout(model).monomials))
    )
    # moments[0] is the cell's cluster count, so the final filter drops empty cells.
    return (
        cell_moments(merged_sums, model, outcomes, by=["_sign"])
        .unionByName(cells.selectExpr("*", "1 AS _sign"))
        .groupBy("outcome", *model.factors, "size")
        .agg(*aggregates(moments=f"array({moments_sql})"))
        .where("moments[0] > 0")
    )
