"""Helpers that build Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``."""

from cohortlens.functions.numeric import (
    centred_sums,
    exact_mean,
    percent_of,
    round_half_even,
    to_integer,
    total_of,
)
from cohortlens.functions.sql import (
    aggregates,
    all_present,
    constant_rows,
    is_one_of,
    literal,
    position_in,
    quoted,
    stacked,
)

__all__ = [
    "aggregates",
    "all_present",
    "centred_sums",
    "constant_rows",
    "exact_mean",
    "is_one_of",
    "literal",
    "percent_of",
    "position_in",
    "quoted",
    "round_half_even",
    "stacked",
    "to_integer",
    "total_of",
]
