"""Head/tail previews and pagination for the frequency table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from cohortlens.operators.composition import relative_frequencies
from cohortlens.operators.joins import union_all
from cohortlens.operators.ranking import add_row_number
from cohortlens.operators.summaries import panel_sort_key
from cohortlens.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize_with_metrics,
    materialize_with_size,
)
from cohortlens.schema import PANEL
from cohortlens.trial import TrialTables

PREVIEW_ROWS = 10
PAGE_SIZE = 15

# Pages ending at or before this position use a top-N query, which collects all preceding rows in one task.
MAX_TOP_ROWS = 10_000


def preview_frequencies(
    tables: TrialTables, rows: int = PREVIEW_ROWS, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Return the first and last ``rows`` frequency rows in sample and panel order, labelled ``head`` and ``tail``."""
    counts_df = tables.cell_counts.withColumnRenamed("sample_id", "sample")
    sort_keys = ["sample", panel_sort_key(panel)]

    def build_preview(side: str, ascending: bool) -> DataFrame:
        samples_df = _top_n_with_stored_sample(
            counts_df, tables, [asc("sample") if ascending else desc("sample")], rows
        )
        preview_df = (
            relative_frequencies(samples_df, panel)
            .orderBy(*sort_keys, ascending=ascending)
            .limit(rows)
        )
        return _with_position(preview_df, sort_keys).selectExpr(
            f"'{side}' AS side", "*"
        )

    return union_all(
        run_concurrently(
            counts_df.sparkSession,
            partial(build_preview, "head", True),
            partial(build_preview, "tail", False),
        )
    )


def get_frequency_page(
    tables: TrialTables,
    page: int,
    where: str = "true",
    order_by: Sequence[str | Column] = (),
    size: int = PAGE_SIZE,
    panel: Sequence[str] = PANEL,
) -> DataFrame:
    """Return the 1-based ``page`` of the filtered frequency table, with each row's overall ``position``.

    Ties in ``order_by`` are broken by sample and panel order, so pages never overlap.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size count from 1")
    filtered_df = relative_frequencies(
        tables.cell_counts.withColumnRenamed("sample_id", "sample"), panel
    ).where(where)
    sort_keys = [*order_by, "sample", panel_sort_key(panel)]
    page_end = page * size
    if page_end <= MAX_TOP_ROWS:
        numbered_df = _with_position(
            _top_n_with_stored_sample(filtered_df, tables, sort_keys, page_end),
            sort_keys,
        )
    else:
        numbered_df, _ = add_row_number(
            _stored(filtered_df, tables), sort_keys, "position"
        )
    return numbered_df.where(
        f"position BETWEEN {page_end - size + 1} AND {page_end}"
    ).selectExpr("position", *filtered_df.columns)


def _stored(rows: DataFrame, tables: TrialTables) -> DataFrame:
    return rows.join(tables.samples.selectExpr("sample_id AS sample"), "sample")


def _top_n_with_stored_sample(
    rows: DataFrame, tables: TrialTables, sort_keys: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows that have a match in the samples table.

    Orphan counts are rare, so the top candidates are selected before the join, which avoids
    shuffling either table. Falls back to joining the whole tables if too many candidates are orphans.
    """
    candidates_df, candidate_metrics = materialize_with_size(
        rows.orderBy(*sort_keys).limit(2 * count), rows="count(*)"
    )
    matched_df, match_metrics = materialize_with_metrics(
        _stored(broadcast_if_small(candidates_df, candidate_metrics["size"]), tables),
        rows="count(*)",
    )
    if match_metrics["rows"] < count and candidate_metrics["rows"] == 2 * count:
        matched_df = _stored(rows, tables)
    return matched_df.orderBy(*sort_keys).limit(count)


def _with_position(small_df: DataFrame, sort_keys: Sequence[str | Column]) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*sort_keys)).cast("long").alias("position"),
        "*",
    )
