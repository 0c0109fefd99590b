"""Mix sources to target weights, using the weighted sampling of Efraimidis and Spirakis (2006).

A source's target is filled with full epochs first. For the remainder, each document gets an exponential
sampling key divided by its quality weight, and documents are selected in key order until their word count
reaches the budget. This yields one cutoff key per source, so applying a mix does not shuffle the texts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cohortlens.llm.batches import split_words, make_text_udf
from cohortlens.llm.frames import salted_lookup_join, with_exclusive_prefix_sum
from cohortlens.operators.ranking import add_row_number
from cohortlens.runtime import fits_broadcast_limit, materialize, materialize_with_size

MIN_QUALITY = 0.01
# Matches a prose word: letters or digits, optionally joined by hyphens or apostrophes and surrounded by punctuation.
_PROSE_WORD_PATTERN = (
    r"""^["'(\p{Pi}¿¡]*[\pL\pM\pN]+([-'’][\pL\pM\pN]+)*[.,;:!?"')\p{Pf}]*$"""
)

SourceWeightFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> SourceWeightFn:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(others)))
        )

    return assign_weights


def cyclic_weights(pattern: Sequence[float]) -> SourceWeightFn:
    """Assign the weights in ``pattern`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df, _ = add_row_number(sources_df, [asc_nulls_last("source")], "place")
        pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
        return ranked_df.withColumn(
            "weight", get(lit([float(weight) for weight in pattern]), pattern_index)
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing a corpus.

    ``budget`` times the total word count is allocated to sources in proportion to ``weights``. Each target
    is capped at ``max_epochs`` times the source size, and the excess is redistributed among the other sources.
    ``quality`` names a column of sampling weights. If unset, a document's weight is the fraction of its words
    that look like prose and differ from the previous word. Sampling weights that are null, NaN or below
    ``MIN_QUALITY`` are treated as ``MIN_QUALITY``.
    """

    weights: SourceWeightFn
    budget: float = 1.0
    max_epochs: int = 3
    quality: str | None = None
    seed: int = 0


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies`` per row.

    Documents are never split, so a source misses its target by at most half a document. A null source
    is treated as a separate source. Texts that are null or have no words are never selected. Sampling
    keys depend only on the ID, text and seed, so reruns are deterministic, IDs may be null, and duplicate
    rows are selected or dropped together, like one longer document. Other columns are ignored, and empty
    input gives empty output.
    """
    keyed_df = materialize(_assign_sampling_keys(docs_df, config))
    plan_df = _with_copy_counts(keyed_df, _compute_sampling_cutoffs(keyed_df, config))
    return plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs_df`` with all columns, each repeated by its ``copies`` count from ``plan_mix``."""
    cutoffs_df = _compute_sampling_cutoffs(
        materialize(_assign_sampling_keys(docs_df, config)), config
    )
    plan_df = _with_copy_counts(
        _assign_sampling_keys(docs_df, config, struct("*").alias("row")), cutoffs_df
    )
    return plan_df.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    is_prose = pc.match_substring_regex(words.vocabulary, _PROSE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[words.codes]
    is_prose[1:] &= (words.codes[1:] != words.codes[:-1]) | (
        words.rows[1:] != words.rows[:-1]
    )
    word_counts = words.total()
    return pa.StructArray.from_arrays(
        [word_counts, words.total(is_prose) / np.maximum(word_counts, 1)],
        ["size", "quality"],
    )


def _assign_sampling_keys(
    docs_df: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    """Compute each row's ``size`` and sampling ``key``. Documents with lower keys are selected first."""
    text_stats = make_text_udf(_compute_size_and_quality, "size long, quality double")(
        "text"
    )
    quality = (
        nanvl(col(config.quality).cast("double"), lit(0.0))
        if config.quality
        else text_stats["quality"]
    )
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "text", lit(config.seed)), 12) + 0.5
    ) / float(1 << 52)
    sampling_key = -log(uniform) / greatest(quality, lit(MIN_QUALITY))
    return docs_df.select(
        "doc_id",
        "source",
        text_stats["size"].alias("size"),
        sampling_key.alias("key"),
        *extra_cols,
    )


def _compute_source_targets(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and remaining word budget (``rest``)."""
    sources_df = materialize(
        config.weights(
            keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
    )
    weight = greatest("weight", lit(0.0))
    word_cap = col("source_size") * config.max_epochs

    # Words per unit of weight. The rate increases as more sources reach their cap.
    rate = 0.0
    while True:
        is_capped = weight * rate > word_cap
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                new_rate := (config.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= rate
        ):
            break
        rate = new_rate

    return (
        sources_df.select(
            "source",
            "source_size",
            least(weight * rate, word_cap.cast("double")).alias("target"),
        )
        .selectExpr(
            "*", "coalesce(int(floor(try_divide(target, source_size))), 0) AS epochs"
        )
        .selectExpr("*", "target - epochs * source_size AS rest")
    )


def _compute_sampling_cutoffs(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the source targets with ``cutoff``, the highest sampling key selected in the final partial epoch."""
    targets_df = _compute_source_targets(keyed_df, config)
    key_sizes_df = (
        keyed_df.where("size > 0")
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    prefix_sums_df = with_exclusive_prefix_sum(key_sizes_df, "source", "key", "size")
    cutoffs_df = (
        _join_sources(prefix_sums_df, targets_df.select("source", "rest"), "key")
        .where("before + size / 2 <= rest")
        .groupBy(col("source").alias("cut_source"))
        .agg(F.max("key").alias("cutoff"))
    )
    return targets_df.join(cutoffs_df, expr("source <=> cut_source"), "left").drop(
        "cut_source", "rest"
    )


def _with_copy_counts(keyed_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    copies = expr("if(size = 0, 0, epochs + if(key <= cutoff, 1, 0))")
    return _join_sources(keyed_df, cutoffs_df, "doc_id").withColumn("copies", copies)


def _join_sources(df: DataFrame, sources_df: DataFrame, salt_col: str) -> DataFrame:
    """Left-join the per-source table, broadcasting it if small enough and otherwise salting to avoid skew."""
    sources_df, metrics = materialize_with_size(sources_df)
    if not fits_broadcast_limit(metrics["size"]):
        return salted_lookup_join(df, sources_df, "source", salt_col)
    broadcast_df = broadcast(sources_df.withColumnRenamed("source", "known_source"))
    return df.join(broadcast_df, expr("source <=> known_source"), "left").drop(
        "known_source"
    )
