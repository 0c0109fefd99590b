"""Helpers for embedding Python values in Spark SQL expressions."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats are cast to double because SQL parses a bare ``0.5`` as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The brace is escaped because Spark would expand ``${name}`` even inside quotes.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"{value}L"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate that checks ``expression`` against ``values``."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def all_present(columns: Iterable[str]) -> str:
    """Build a predicate that all columns are non-null. Unlike ``dropna``, each term can be pushed down to its scan."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)


def position_in(values: Iterable[str], column: str) -> str:
    """Return the 1-based position of ``column`` in ``values``, for use as a custom sort key."""
    return f"array_position(array({', '.join(map(literal, values))}), {quoted(column)})"


def stacked(names: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` expression that expands each input row into ``rows``, each with one expression per name."""
    rows = list(rows)
    stack_args = ", ".join(expression for row in rows for expression in row)
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(map(quoted, names))})"


def constant_rows(
    spark: SparkSession, **columns: Iterable[str | float | None]
) -> DataFrame:
    """Create a small DataFrame from per-column literals. Unlike ``createDataFrame``, this needs no Python worker."""
    values_sql = ", ".join(
        f"({', '.join(map(literal, row))})"
        for row in zip(*columns.values(), strict=True)
    )
    return spark.sql(
        f"VALUES {values_sql} AS constants({', '.join(map(quoted, columns))})"
    )


def aggregates(**expressions: str) -> list[Column]:
    """Convert named SQL aggregate expressions into aliased columns for ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
