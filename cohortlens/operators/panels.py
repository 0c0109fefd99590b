"""Counts in long format, for panels whose cell types differ from sample to sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions import aggregates, all_present, is_one_of, percent_of
from cohortlens.operators.joins import skew_join
from cohortlens.schema import PANEL

LONG_KEY = ["sample_id", "cell_type"]


def to_long_counts(cell_counts: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Unpivot fixed-panel counts to ``sample_id``, ``cell_type`` and ``cell_count``, with ``source = 'store'``."""
    return cell_counts.unpivot(
        "sample_id", list(panel), "cell_type", "cell_count"
    ).selectExpr("*", "'store' AS source")


def find_new_counts(
    feed_counts: DataFrame, long_table: DataFrame, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Return the ``deduplicate_feed`` rows whose key is not in the long table, with ``source = 'panel'``.

    A sample with any row from the store has the full fixed panel, so those rows, which make up most
    of the table, are reduced to distinct sample ids before the shuffle.
    """
    store_sample_ids = (
        long_table.where("source = 'store'")
        .selectExpr("sample_id AS covered_id")
        .distinct()
    )
    return (
        feed_counts.join(
            store_sample_ids,
            expr(f"sample_id = covered_id AND {is_one_of('cell_type', panel)}"),
            "left_anti",
        )
        .join(long_table.where("source = 'panel'"), LONG_KEY, "left_anti")
        .selectExpr("*", "'panel' AS source")
    )


def deduplicate_feed(feed: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep the first complete feed row for each stored sample and cell type."""
    return (
        feed.where(all_present([*LONG_KEY, "cell_count"]))
        .groupBy(*LONG_KEY)
        .agg(*aggregates(cell_count="min_by(cell_count, row_idx)"))
        .join(samples.select("sample_id"), "sample_id")
    )


def find_rejected_rows(feed: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the feed rows that fail validation, each with the first applicable ``reason``."""
    reason_sql = """
        CASE WHEN is_stored IS NULL THEN 'no_sample'
             WHEN cell_type IS NULL THEN 'no_cell_type'
             WHEN cell_count IS NULL THEN 'no_count'
        END"""
    stored_samples = samples.selectExpr("sample_id", "true AS is_stored")
    joined = skew_join(feed, stored_samples, ["sample_id"], "left", spread_by="row_idx")
    return joined.selectExpr(*feed.columns, f"{reason_sql} AS reason").where(
        "reason IS NOT NULL"
    )


def panel_frequencies(counts: DataFrame) -> DataFrame:
    """Compute each cell type's unrounded percentage of its sample. Expects one row per sample and cell type."""
    with_totals = counts.selectExpr(
        "sample_id AS sample",
        "try_sum(cell_count) OVER (PARTITION BY sample_id) AS total_count",
        "cell_type AS population",
        "cell_count AS count",
    )
    return with_totals.selectExpr(
        "*", f"{percent_of('count', 'total_count')} AS percentage"
    )
