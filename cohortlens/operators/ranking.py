"""Exact row numbers and quantiles, computed without moving a whole table or group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from cohortlens.functions import aggregates, literal, quoted
from cohortlens.operators.joins import skew_join
from cohortlens.runtime import (
    broadcast_if_small,
    materialize_with_metrics,
    materialize_with_size,
)

BUCKETS = 2048
MAX_SORTED_VALUES = 500_000

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def add_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number as ``output_col``, and return the result with its row count.

    Rows are range-partitioned, sorted and counted per partition. End ``order_by`` with a unique column: it
    makes the numbering deterministic and lets a skewed value spread across several partitions.
    """
    sorted_df, metrics = materialize_with_metrics(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _id"),
        rows="count(*)",
        last_id="coalesce(max(_id), 0)",
    )
    if metrics["last_id"] >> _ROW_BITS == 0:
        return (
            sorted_df.selectExpr(
                *map(quoted, df.columns), f"_id + 1 AS {quoted(output_col)}"
            ),
            metrics["rows"],
        )

    sorted_df = sorted_df.selectExpr("*", f"shiftright(_id, {_ROW_BITS}) AS _range")
    # One row per shuffle partition, regardless of data size.
    offsets = (
        sorted_df.groupBy("_range")
        .agg(*aggregates(rows="count(*)", last_id="max(_id)"))
        .selectExpr("_range", "sum(rows) OVER (ORDER BY _range) - last_id AS _shift")
    )
    with_offsets = sorted_df.join(offsets.hint("broadcast"), "_range")
    return (
        with_offsets.selectExpr(
            *map(quoted, df.columns), f"_id + _shift AS {quoted(output_col)}"
        ),
        metrics["rows"],
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    initial_range: tuple[float, float] = (0.0, 100.0),
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute ``n`` and the named quantiles of ``value_col`` per group, omitting groups with null keys or no values.

    Quantile q lies at rank ``n * q + 0.5``, interpolated linearly, so 0.5 is the usual median.

    A histogram locates the value ranges (brackets) that contain the target ranks. Brackets are refined until
    each has one distinct value or at most ``max_sorted`` rows, and only those are sorted. Every pass
    aggregates before it shuffles. ``initial_range`` only bounds the first histogram; values outside it may need
    extra passes but do not affect accuracy. ``df`` is read at least twice, so materialize it if it is expensive.
    """
    exact_ranks = {
        name: f"least(greatest(n * {literal(q)} + 0.5D, 1D), n)"
        for name, q in quantiles.items()
    }
    target_ranks = [
        f"{round_fn}({rank})"
        for rank in exact_ranks.values()
        for round_fn in ("floor", "ceil")
    ]
    values = df.selectExpr(*by, f"{quoted(value_col)} AS _value").dropna(
        subset="_value"
    )

    candidates = values.selectExpr("*", "bigint(NULL) AS n", "0L AS _below")
    low, high = map(literal, initial_range)
    while True:
        # width_bucket returns null for an infinite bound, so fall back to giving the endpoints their own buckets.
        fallback_sql = f"int(_value > {low}) + int(_value >= {high})"
        bucket_sql = (
            f"coalesce(width_bucket(_value, {low}, {high}, {BUCKETS}), {fallback_sql})"
        )
        brackets, metrics = materialize_with_size(
            _narrow_brackets(candidates, by, bucket_sql, target_ranks),
            to_sort="coalesce(max(if(_low < _high, _rows, 0)), 0)",
        )
        candidates = skew_join(
            values, broadcast_if_small(brackets, metrics["size"]), by
        )
        candidates = candidates.where("_value BETWEEN _low AND _high")
        if metrics["to_sort"] <= max_sorted:
            break
        low, high = "_low", "_high"

    def interpolation_sql(rank: str) -> str:
        lower, upper = (
            f"max(if({_contains_rank_sql(f'{round_fn}({rank})')}, _low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"

    return (
        _narrow_brackets(candidates, by, "_value", target_ranks)
        .groupBy(*by, "n")
        .agg(
            *aggregates(
                **{name: interpolation_sql(rank) for name, rank in exact_ranks.items()}
            )
        )
    )


def _contains_rank_sql(rank: str) -> str:
    return f"{rank} BETWEEN _below + 1 AND _below + _rows"


def _narrow_brackets(
    candidates: DataFrame, by: Sequence[str], bucket_sql: str, ranks: Sequence[str]
) -> DataFrame:
    """Split each bracket into buckets and keep those that contain one of ``ranks``.

    A bracket has ``_rows`` values from ``_low`` to ``_high``; ``_below`` counts the smaller values in its group.
    """
    bracket_window = f"PARTITION BY {', '.join(by)}, _below"
    return (
        candidates.selectExpr(*by, "n", "_below", "_value", f"{bucket_sql} AS _bucket")
        .groupBy(*by, "n", "_below", "_bucket")
        .agg(*aggregates(_rows="count(*)", _low="min(_value)", _high="max(_value)"))
        .selectExpr(
            *by,
            f"coalesce(n, sum(_rows) OVER ({bracket_window})) AS n",
            f"_below + sum(_rows) OVER ({bracket_window} ORDER BY _low) - _rows AS _below",
            "_rows",
            "_low",
            "_high",
        )
        .where(" OR ".join(map(_contains_rank_sql, ranks)))
    )
