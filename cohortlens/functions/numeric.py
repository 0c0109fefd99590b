"""SQL expressions for parsing, percentages and rounding. They return null on invalid data instead of raising."""

from collections.abc import Sequence
from functools import reduce

from cohortlens.functions.sql import literal

# An optional sign followed by ASCII digits, optionally surrounded by ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def to_integer(text: str) -> str:
    """Parse ``text`` as a 64-bit integer, or null if invalid. A plain cast would also accept control characters."""
    return f"if({text} RLIKE {literal(_INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def total_of(columns: Sequence[str]) -> str:
    """Sum integer columns, returning null on overflow."""
    return reduce(lambda acc, column: f"try_add({acc}, {column})", columns)


def percent_of(count: str, total: str) -> str:
    """Compute ``count`` as a percentage of ``total``, or null if the total is 0.

    Only the division is inexact, so equal fractions always produce equal doubles.
    """
    return f"try_divide(100D * {count}, {total})"


def round_half_even(value: str, places: int = 4) -> str:
    """Round a double half to even, avoiding the per-row decimal conversion of ``round``. Never returns ``-0.0``."""
    return f"(rint(({value}) * 1e{places}) / 1e{places} + 0D)"


def centred_sums(value: str) -> str:
    """Aggregate into a struct of ``count``, ``mean`` and ``squares`` (the sum of squared deviations from the mean).

    If all values are equal, ``mean`` is exactly that value and ``squares`` is exactly 0.
    """
    return f"""struct(
        count({value}) AS count,
        if(min({value}) = max({value}), min({value}), avg({value})) AS mean,
        if(min({value}) = max({value}), 0D, count({value}) * var_pop({value})) AS squares)"""


def exact_mean(integer_expr: str, places: int) -> str:
    """Aggregate integers into their mean using decimal arithmetic, rounding half away from zero."""
    return f"double(round(try_divide(sum(CAST({integer_expr} AS decimal(20, 0))), count({integer_expr})), {places}))"
