"""Joins and unions shared by the other operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, is_one_of, quoted
from cohortlens.runtime import (
    estimate_size_bytes,
    fits_broadcast_limit,
    measure_size_bytes,
    materialize_with_size,
    get_shuffle_partitions,
    will_broadcast,
)

# A key is salted if it reaches both this fraction of the rows and this row count. At most 200 keys can qualify.
HOT_SHARE, MIN_HOT_ROWS = 0.005, 16

# Salts are hash-partitioned, so several are needed per partition to balance the load.
SALTS_PER_PARTITION = 4

# Up to this many keys are pushed down as a scan predicate, enabling bucket pruning and row group skipping.
MAX_PUSHED_KEYS = 1000

# A table up to this multiple of the byte size of a batch's keys is faster to join directly than to prefilter.
MAX_WHOLE_RATIO = 8

# The hash that ``find_hot_key_hashes`` returns for an all-null key, which is the xxhash64 seed.
NULL_KEY = 42


def find_hot_key_hashes(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, using a single pass over the key columns.

    A top-k sketch estimates key frequencies to within ``HOT_SHARE / 20``. Keys below the thresholds are dropped.
    """
    sketch_sql = f"approx_top_k({_key_hash_sql(on)}, {round(1 / HOT_SHARE)}, 10000)"
    top_keys, row_count = rows.selectExpr(sketch_sql, "count(*)").first()
    return [
        key
        for key, count in top_keys or ()
        if count >= max(HOT_SHARE * row_count, MIN_HOT_ROWS)
    ]


def _key_hash_sql(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, on))})"


def deduplicate_hot_keys(
    rows: DataFrame, on: Sequence[str], dedup_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first row by ``order_by`` per hot key and ``dedup_cols`` value. Other keys keep all their rows."""
    if not (hot_hashes := find_hot_key_hashes(rows, on)):
        return rows
    is_hot = is_one_of(_key_hash_sql(on), hot_hashes)
    first_row_sql = (
        f"min_by(struct({', '.join(map(quoted, rows.columns))}), {quoted(order_by)})"
    )
    deduplicated = (
        rows.where(is_hot)
        .groupBy(*on, *dedup_cols)
        .agg(*aggregates(_first=first_row_sql))
    )
    return rows.where(f"NOT {is_hot}").unionByName(deduplicated.select("_first.*"))


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    known_hot_keys: Callable[[], list[int]] | None = None,
) -> DataFrame:
    """Join on a key that may be heavily skewed in ``rows``, such as a control donor's id.

    Unless ``lookup`` is guaranteed to be broadcast, hot keys are detected or taken from ``known_hot_keys``.
    Their rows are salted with a hash of the ``spread_by`` column, which is deterministic across task retries, and
    their ``lookup`` rows are replicated for every salt. ``how`` may be any join type that preserves only ``rows``.

    Milder skew, or all skew without ``spread_by``, is left to adaptive query execution (AQE). AQE splits a
    skewed partition only if no adjacent aggregation or join reuses the shuffle; the extra join column
    prevents that reuse.
    """
    key_hash, hot_hashes = _key_hash_sql(on), []
    if spread_by is not None:
        if will_broadcast(lookup):
            return rows.join(lookup, list(on), how)
        hot_hashes = (
            known_hot_keys() if known_hot_keys else find_hot_key_hashes(rows, on)
        )

    if hot_hashes:
        num_salts = f"if({is_one_of(key_hash, hot_hashes)}, {SALTS_PER_PARTITION * get_shuffle_partitions(rows)}, 1)"
        row_salt = f"pmod(hash({quoted(spread_by)}), {num_salts})"
        lookup_salts = f"explode(sequence(0, {num_salts} - 1))"
    else:
        row_salt = lookup_salts = "0"

    def add_salted_key(df: DataFrame, salt: str) -> DataFrame:
        return df.selectExpr("*", f"{salt} AS _salt").selectExpr(
            "* EXCEPT (_salt)", f"{key_hash} ^ _salt AS _slot"
        )

    return (
        add_salted_key(rows, row_salt)
        .join(add_salted_key(lookup, lookup_salts), ["_slot", *on], how)
        .drop("_slot")
    )


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the keys in the single-column DataFrame ``keys``.

    This avoids shuffling the store for each batch. Small key sets are pushed down to the scan, larger ones are
    broadcast, and the largest use a shuffle hash join against the table's buckets. A small table is returned
    unfiltered. The keys are materialized and measured at most once, however many tables are filtered.
    """
    get_distinct_keys = cache(
        lambda: materialize_with_size(keys.dropna().distinct(), keys="count(*)")
    )

    def filter_table(table: DataFrame) -> DataFrame:
        if fits_broadcast_limit(estimate_size_bytes(table)):
            return table
        distinct_keys, metrics = get_distinct_keys()
        if not fits_broadcast_limit(metrics["size"]):
            return table.join(
                distinct_keys.hint("shuffle_hash"), keys.columns, "left_semi"
            )
        if metrics["keys"] > MAX_PUSHED_KEYS:
            return table.join(
                distinct_keys.hint("broadcast"), keys.columns, "left_semi"
            )
        key_values = [key for (key,) in distinct_keys.collect()]
        return table.where(
            is_one_of(quoted(keys.columns[0]), key_values) if key_values else "false"
        )

    return filter_table


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``make_key_filter`` to a single table."""
    return make_key_filter(keys)(table)


def make_join_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Like ``make_key_filter``, for tables about to be joined on ``keys``. Only much larger tables are filtered."""
    key_filter = make_key_filter(keys)
    get_keys_size = cache(lambda: measure_size_bytes(keys))

    def filter_if_larger(table: DataFrame) -> DataFrame:
        table_size = estimate_size_bytes(table)
        return (
            table
            if fits_broadcast_limit(table_size)
            or table_size <= MAX_WHOLE_RATIO * get_keys_size()
            else key_filter(table)
        )

    return filter_if_larger


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
