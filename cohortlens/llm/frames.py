"""DataFrame transformations shared by the corpus operators. All of them tolerate heavily skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortlens.runtime import materialize, get_shuffle_partitions


def salt_column(df: DataFrame, *salt_cols: str) -> Column:
    """Return a deterministic salt that distributes the rows of one key across all shuffle partitions."""
    return pmod(xxhash64(*salt_cols), lit(4 * get_shuffle_partitions(df)))


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per ``join_key``, salting the key to avoid skew.

    Each lookup row is replicated only for the salts that its key uses, so rare keys are not inflated and hot
    keys need not be known in advance. The join is null-safe. ``join_key`` and ``salt_col`` are read twice.
    """
    salted_df = df.withColumn("_salt", salt_column(df, salt_col))
    salted_keys_df = salted_df.select(
        col(join_key).alias("_asked"), col("_salt").alias("_asked_salt")
    ).distinct()
    salted_lookup_df = salted_keys_df.join(
        lookup_df, col("_asked").eqNullSafe(col(join_key))
    ).drop(join_key)
    join_condition = col(join_key).eqNullSafe(col("_asked")) & (
        col("_salt") == col("_asked_salt")
    )
    return salted_df.join(salted_lookup_df, join_condition, "left").drop(
        "_salt", "_asked", "_asked_salt"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add ``before``: the sum of ``value_col`` over rows in the same group with a lower ``order_col``.

    ``order_col`` must be unique within a group. Rows are range-partitioned, so a large group spans many
    tasks. Only a partition's last group can continue into the next, so the carry-over sums need just
    one row per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    boundaries_df = (
        partitioned_df.groupBy("_range", group_col)
        .agg(F.sum(value_col).alias("total"))
        .groupBy("_range")
        .agg(
            F.min(struct(group_col, "total")).alias("first"),
            F.max(struct(group_col, "total")).alias("last"),
        )
    )
    running_total = F.sum("last.total").over(
        Window.partitionBy(f"last.{group_col}").orderBy("_range")
    )
    partition_order_window = Window.orderBy("_range")
    carry_df = boundaries_df.withColumn("so_far", running_total).select(
        "_range",
        lag(f"last.{group_col}").over(partition_order_window).alias("_open_group"),
        lag("so_far", 1, 0).over(partition_order_window).alias("_carried"),
    )
    preceding_window = (
        Window.partitionBy("_range", group_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = when(
        col(group_col).eqNullSafe(col("_open_group")), col("_carried")
    ).otherwise(0)
    return partitioned_df.join(broadcast(carry_df), "_range").select(
        *df.columns,
        (carry + coalesce(F.sum(value_col).over(preceding_window), lit(0))).alias(
            "before"
        ),
    )


def sample_doc_ids(ids_df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return a deterministic sample: the ``limit`` rows with the lowest ``doc_id`` hash, added as ``draw``."""
    return (
        ids_df.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw", *ids_df.columns)
        .limit(limit)
    )


def with_document_text(sample_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join document text onto a bounded ``sample_df``. Duplicate IDs use the max text; null text becomes empty."""
    texts_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))
    return (
        texts_df.join(broadcast(sample_df), "doc_id")
        .groupBy(*sample_df.columns)
        .agg(F.max("text").alias("text"))
    )


def get_binary_labels(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose ``label_col`` is 0 or 1. Conflicting labels resolve to 1."""
    binary_labels_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    return (
        binary_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "semi")
    )
