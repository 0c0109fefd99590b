"""Reproducibly shuffle rows into equal-sized shards using a Feistel permutation of the row numbers.

The permutation follows Black and Rogaway (2002), "Ciphers with arbitrary finite domains". It uses only
column arithmetic, so a row's shard and slot can be recomputed from its row number, the row count
and the seed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortlens.operators.ranking import add_row_number

FEISTEL_DOUBLE_ROUNDS = 3


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its 0-based, contiguous ``slot`` within that shard.

    Rows are numbered in ``order_by`` order, nulls first. The row numbers are permuted and then assigned
    round-robin to the shards, so shard row counts differ by at most one. The result depends on the rows
    and the seed, not on the input partitioning. Tied rows, including duplicates, each get their own slot,
    in nondeterministic order. Identical texts get no special handling.

    Other columns pass through unchanged; existing ``shard`` or ``slot`` columns are replaced. All columns
    go through the sort, so drop large ones that are not needed. Empty input yields an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    sort_keys = {f"key_{i}": col(name) for i, name in enumerate(order_by)}
    keyed_df = df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in sort_keys.items())
    )
    numbered_df, row_count = add_row_number(keyed_df, list(sort_keys), "number")
    shuffled_df = permute_index(
        numbered_df.select("row", (col("number") - 1).alias("position")),
        "position",
        row_count,
        seed,
    )
    return shuffled_df.select(
        *(
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        (col("position") % num_shards).cast("int").alias("shard"),
        _integer_divide(col("position"), num_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned as ``shard=<n>/``.

    Large shards are written by multiple tasks. Reading a shard's files in name order yields its slots in order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute_index(df: DataFrame, column: str, count: int, seed: int) -> DataFrame:
    """Apply a pseudo-random permutation to ``column``, an index from 0 to ``count - 1``.

    The Feistel network permutes a near-square grid with fewer than ``sqrt(count)`` padding cells.
    An index that maps to a padding cell is permuted again until it is in range (cycle walking). A walk
    visits each padding cell at most once, so it always terminates, and all walks together take fewer
    than ``count`` steps.
    """
    width = math.isqrt(max(count, 1) - 1) + 1
    height = -(-max(count, 1) // width)
    walk_steps = array_repeat(lit(0), width * height - count)

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(
            _feistel_permute(value, height, width, seed)
        )

    index = col(column)
    return df.withColumn(
        column, _feistel_permute(index.cast("long"), height, width, seed)
    ).withColumn(
        column,
        when(index < count, index).otherwise(aggregate(walk_steps, index, cycle_walk)),
    )


def _feistel_permute(value: Column, height: int, width: int, seed: int) -> Column:
    """Permute the grid's cells by alternately shifting the row and column index by a keyed hash of the other."""

    def apply_round(
        half: Column, modulus: int, other_half: Column, round_number: Column
    ) -> Column:
        return (
            half
            + pmod(
                xxhash64(lit(seed).cast("long"), round_number, other_half), lit(modulus)
            )
        ) % modulus

    def apply_double_round(cell: Column, round_number: Column) -> Column:
        grid_row = apply_round(
            _integer_divide(cell, width), height, cell % width, round_number
        )
        return grid_row * width + apply_round(
            cell % width, width, grid_row, -round_number
        )

    return aggregate(
        sequence(lit(1), lit(FEISTEL_DOUBLE_ROUNDS)), value, apply_double_round
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
