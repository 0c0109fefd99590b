"""The ``Fits`` result table and helpers for building it from solver output."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.functions import aggregates, constant_rows, literal, quoted, stacked
from cohortlens.operators.gee.model import Model, complete_rows
from cohortlens.operators.joins import skew_join, union_all
from cohortlens.runtime import broadcast_if_small, logger, materialize_with_size

# A residual sum of squares below this fraction of the outcome's sum of squares is treated as rounding error.
EXACT_FIT_TOLERANCE = 1e-14

_FIT_COLUMNS = """
    correlation string,
    n_obs bigint, n_clusters bigint, min_cluster_size bigint, max_cluster_size bigint,
    rho double, scale double, converged boolean, well_posed boolean,
    terms array<struct<term string, coef double, robust_se double, naive_se double, p_value double>>,
    lines array<struct<levels array<string>, line array<double>>>"""
_NON_CONVERGED_FITS_SQL = """concat_ws(', ', sort_array(
    collect_set(if(NOT converged AND rho IS NOT NULL, outcome || ' under ' || correlation, NULL))))"""


@dataclass(frozen=True)
class Fits:
    """Fitted models. ``frame`` has one row per ``by`` group, ``outcome`` and working ``correlation``.

    Each row holds the observation and cluster counts, ``rho``, ``scale``, ``converged`` and the
    estimates. ``well_posed`` is false for insufficient data, collinear terms or an out-of-range rho.
    """

    frame: DataFrame
    model: Model
    outcomes: Sequence[str]
    by: Sequence[str] = ()
    pinned_size: int | None = None

    def pinned(self) -> "Fits":
        """Materialize the fits if needed, logging a warning for outcomes that did not converge."""
        if self.pinned_size is not None:
            return self
        frame, metrics = materialize_with_size(
            self.frame, unsettled=_NON_CONVERGED_FITS_SQL
        )
        if metrics["unsettled"]:
            logger.warning(
                "the fit has not settled for %s; do not rely on its numbers",
                metrics["unsettled"],
            )
        return replace(self, frame=frame, pinned_size=metrics["size"])

    def under(self, correlation: str) -> "Fits":
        """Only the fits with one working correlation."""
        return replace(
            self, frame=self.frame.where(f"correlation = {literal(correlation)}")
        )

    def coefficients(self) -> DataFrame:
        """Return one row per fit and ``term``, with ``coef``, ``robust_se``, ``naive_se`` and ``p_value``."""
        return self.frame.selectExpr("* EXCEPT (terms, lines)", "inline(terms)")

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add the linear predictor ``<outcome>_fitted``, which is null for unseen combinations of factor levels.

        If the fits cover several working correlations, select one with ``under`` first.
        """
        fits = self.pinned()
        join_keys = [*self.by, "_levels"]
        line_aggs = {
            f"_{name}_line": f"first(line) FILTER (WHERE outcome = {literal(name)})"
            for name in self.outcomes
        }
        lines = fits.frame.selectExpr(
            *self.by, "outcome", "inline(lines) AS (_levels, line)"
        )
        lines = broadcast_if_small(
            lines.groupBy(*join_keys).agg(*aggregates(**line_aggs)), fits.pinned_size
        )

        def build_fitted_expr(outcome: str) -> str:
            line_column = quoted(f"_{outcome}_line")
            predictors = ["1", *map(quoted, self.model.variables)]
            terms = (
                f"{line_column}[{index}] * {predictor}"
                for index, predictor in enumerate(predictors)
            )
            return f"{' + '.join(terms)} AS {quoted(f'{outcome}_fitted')}"

        with_levels = observations.selectExpr(
            "*", f"array({', '.join(map(quoted, self.model.factors))}) AS _levels"
        )
        joined = skew_join(with_levels, lines, join_keys, "left")
        return joined.selectExpr(
            *map(quoted, observations.columns), *map(build_fitted_expr, self.outcomes)
        )

    def residuals(self, observations: DataFrame) -> DataFrame:
        """Return one row per complete observation and ``outcome``, with ``observed``, ``fitted`` and ``residual``.

        ``fitted`` and ``residual`` are null where there was insufficient data to fit the model.
        """
        passthrough_columns = [
            quoted(name) for name in observations.columns if name not in self.outcomes
        ]
        outcome_rows = (
            [literal(name), f"double({quoted(name)})", quoted(f"{name}_fitted")]
            for name in self.outcomes
        )
        return (
            self.predict(complete_rows(observations, self.model, self.outcomes))
            .selectExpr(
                *passthrough_columns,
                stacked(["outcome", "observed", "fitted"], outcome_rows),
            )
            .selectExpr("*", "observed - fitted AS residual")
        )


def solve_groups(
    cells: DataFrame,
    outcomes: Sequence[str],
    by: Sequence[str],
    solver: Callable[[pa.Table], Iterable[dict]],
    *extra_columns: str,
) -> DataFrame:
    """Apply ``solver`` to each group's cells on the executors. Without ``by``, outcomes with no data also get a row."""
    keys = [*by, "outcome"]
    if not by:
        cells = union_all([cells, constant_rows(cells.sparkSession, outcome=outcomes)])
    result_schema = StructType.fromDDL(", ".join([*extra_columns, _FIT_COLUMNS]))
    schema = StructType(
        [*(cells.schema[key] for key in keys), *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def solve_group(group: pa.Table) -> pa.Table:
        group_key = {name: group[name][0].as_py() for name in keys}
        fits = solver(group.filter(group["moments"].is_valid()))
        return pa.Table.from_pylist(
            [{**group_key, **fit} for fit in fits], arrow_schema
        )

    return cells.groupBy(*keys).applyInArrow(solve_group, schema)


def stack_moments(cells: pa.Table) -> np.ndarray:
    """Stack the ``moments`` arrays into a matrix with one row per cell."""
    return (
        cells["moments"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(cells.num_rows, -1)
    )


def build_unfitted_row(
    terms: Sequence[str] = (), counts: Mapping[str, int] | None = None
) -> dict:
    """Build the result row for a fit with insufficient data, listing its terms without estimates."""
    counts = counts or {"n_obs": 0, "n_clusters": 0}
    return {
        **counts,
        "converged": False,
        "well_posed": False,
        "terms": [{"term": term} for term in terms],
    }


def build_term_rows(
    terms: Sequence[str],
    coefficients: np.ndarray,
    robust_var: np.ndarray,
    naive_var: np.ndarray,
    aliased: np.ndarray,
) -> list[dict]:
    """Build each term's estimate, standard errors and two-sided normal p-value, omitting them for collinear terms."""
    std_errors = np.sqrt(np.maximum([robust_var, naive_var], 0.0)).T
    rows = []
    for term, coef, (robust_se, naive_se), is_aliased in zip(
        terms, coefficients, std_errors, aliased
    ):
        p_value = (
            math.erfc(abs(coef) / robust_se / math.sqrt(2)) if robust_se > 0 else None
        )
        stats = {
            "coef": coef,
            "robust_se": robust_se,
            "naive_se": naive_se,
            "p_value": p_value,
        }
        rows.append({"term": term, **({} if is_aliased else stats)})
    return rows
