"""False-discovery control by the step-up procedure of Benjamini and Hochberg (1995).

P-values enter as they are reported, rounded to 4 places. A test without one stays outside the family.
"""

from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, literal
from cohortlens.runtime import materialize

ALPHA = 0.05


def adjust_family(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Round ``p_value`` and add ``p_adj`` and ``significant``, for a family of any size.

    The procedure runs over the distinct rounded p-values, of which there are at most 10,001.
    """
    rounded = materialize(_with_integer_p_values(tests))
    p_value_counts = (
        rounded.where("_ticks IS NOT NULL")
        .groupBy("_ticks")
        .agg(*aggregates(_tests="count(*)"))
    )
    adjusted = rounded.join(
        _apply_step_up_adjustment(p_value_counts).hint("broadcast"), "_ticks", "left"
    )
    return _flag_significant(adjusted, tests.columns, alpha)


def adjust_small_family(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Apply the same adjustment as ``adjust_family`` without pre-aggregating.

    Intended for small families whose size is fixed by the study design, such as two tests per population.
    """
    rounded = _with_integer_p_values(tests).selectExpr(
        "*", "bigint(_ticks IS NOT NULL) AS _tests"
    )
    return _flag_significant(_apply_step_up_adjustment(rounded), tests.columns, alpha)


def _with_integer_p_values(tests: DataFrame) -> DataFrame:
    """Scale p-values to whole units of 1e-4, so the arithmetic is exact when an adjusted value equals alpha."""
    return tests.selectExpr("*", "rint(p_value * 1e4) AS _ticks")


def _apply_step_up_adjustment(p_value_counts: DataFrame) -> DataFrame:
    scaled_expr = (
        "try_divide(_ticks * sum(_tests) OVER (), sum(_tests) OVER (ORDER BY _ticks))"
    )
    return p_value_counts.selectExpr("*", f"{scaled_expr} AS _scaled").selectExpr(
        "*", "min(_scaled) OVER (ORDER BY _ticks DESC NULLS FIRST) AS _adjusted"
    )


def _flag_significant(
    adjusted: DataFrame, columns: list[str], alpha: float
) -> DataFrame:
    return adjusted.selectExpr(
        *("_ticks / 1e4 AS p_value" if name == "p_value" else name for name in columns),
        "rint(_adjusted) / 1e4 AS p_adj",
        f"(_adjusted / 1e4 < {literal(alpha)}) IS TRUE AS significant",
    )
