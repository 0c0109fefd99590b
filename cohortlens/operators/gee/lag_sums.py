"""Exact sums over all row pairs within a cluster, grouped by lag, without materializing the pairs.

Rows are split into fixed-size blocks, regardless of cluster size. Each task uses an FFT to cross-correlate a
block of later rows with a block of earlier rows. Every block is paired with itself, which handles all of its
short clusters at once. For a cluster that crosses a block boundary, each pair of blocks it spans is also processed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, quoted
from cohortlens.operators.gee.model import Model
from cohortlens.operators.joins import skew_join
from cohortlens.runtime import materialize_lookup

# Sums over the pairs at one lag: 1, later y, earlier y, earlier y squared, later times earlier y.
PAIR_SUMS = ("pairs", "later", "earlier", "earlier_squared", "product")

BLOCK_ROWS = 131_072


def compute_lag_sums(
    df: DataFrame,
    row_count: int,
    model: Model,
    outcomes: Sequence[str],
    block_rows: int,
) -> DataFrame:
    """Compute ``PAIR_SUMS`` per ``outcome``, factor levels and ``lag``, as the array column ``moments``.

    ``df`` must have a ``_position`` column that is at most ``row_count`` and consecutive within each cluster.
    ``block_rows`` sets the amount of work per task and affects only performance.
    """
    outcomes = list(outcomes)

    def sum_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("_position")
        clusters = table[model.cluster]
        blocks = table["_position"].to_numpy() // block_rows
        later, earlier = (table[name][0].as_py() for name in ("_later", "_earlier"))
        run_starts = np.flatnonzero(
            np.append(True, pc.not_equal(clusters[1:], clusters[:-1]).to_numpy())
        )
        values = np.column_stack(
            [table[f"_y{index}"].to_numpy() for index in range(len(outcomes))]
        )
        sums = _cross_correlate_runs(
            values, blocks == later, blocks == earlier, run_starts
        )
        # Offset the lags by the rows in any intermediate blocks, which are not part of this group.
        lags = (
            np.repeat(np.arange(1, sums.shape[1] + 1), len(outcomes))
            + max(later - earlier - 1, 0) * block_rows
        )
        return pa.table(
            {
                "outcome": pa.array(outcomes * sums.shape[1], pa.string()),
                **{
                    factor: pa.repeat(table[factor][0], len(lags))
                    for factor in model.factors
                },
                "lag": lags,
                **{name: pair_sum.ravel() for name, pair_sum in zip(PAIR_SUMS, sums)},
            }
        )

    keys = ["outcome", *model.factors]
    fields = [
        *(f"{quoted(key)} string" for key in keys),
        "lag bigint",
        *(f"{name} double" for name in PAIR_SUMS),
    ]
    outcome_exprs = (
        f"double({quoted(name)}) AS _y{index}" for index, name in enumerate(outcomes)
    )
    projected = df.selectExpr(
        "_position", *map(quoted, [model.cluster, *model.factors]), *outcome_exprs
    )
    return (
        _replicate_to_block_pairs(projected, row_count, model.cluster, block_rows)
        .groupBy("_later", "_earlier", *model.factors)
        .applyInArrow(sum_block_pair, ", ".join(fields))
        .groupBy(*keys, "lag")
        .agg(
            *aggregates(
                moments=f"array({', '.join(f'sum({name})' for name in PAIR_SUMS)})"
            )
        )
    )


def _replicate_to_block_pairs(
    df: DataFrame, row_count: int, cluster_col: str, block_rows: int
) -> DataFrame:
    """Replicate each row once per block its cluster spans, keyed by the ordered pair of that block and its own."""
    block = f"_position div {block_rows}"
    if row_count < block_rows:
        return df.selectExpr("*", f"{block} AS _later", f"{block} AS _earlier")
    # At most one cluster crosses each block boundary.
    spans = df.groupBy(cluster_col).agg(
        *aggregates(_first=f"min({block})", _last=f"max({block})")
    )
    return (
        skew_join(
            df,
            materialize_lookup(spans.where("_first < _last")),
            [cluster_col],
            "left",
            spread_by="_position",
        )
        .selectExpr(
            "*",
            f"explode(sequence(coalesce(_first, {block}), coalesce(_last, {block}))) AS _other",
        )
        .selectExpr(
            "*",
            f"greatest({block}, _other) AS _later",
            f"least({block}, _other) AS _earlier",
        )
        .drop("_first", "_last", "_other")
    )


def _cross_correlate_runs(
    values: np.ndarray, is_later: np.ndarray, is_earlier: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum over the (later, earlier) row pairs within each run. The result is indexed ``[sum, lag - 1, outcome]``."""
    lengths = np.diff(starts, append=len(values))
    sums = np.zeros((len(PAIR_SUMS), lengths.max() - 1, values.shape[1]))
    # Pad runs to the next power of two so that runs of similar length share one batched FFT.
    widths = 2 ** np.ceil(np.log2(lengths)).astype(int)
    for width in np.unique(widths[lengths > 1]):
        is_valid = np.arange(width) < lengths[widths == width, None]
        index = (starts[widths == width, None] + np.arange(width)) * is_valid
        later_mask, earlier_mask = (
            (is_valid & mask[index])[:, :, None] for mask in (is_later, is_earlier)
        )
        y = values[index]
        later_1, later_y = (
            np.fft.rfft(later_mask * signal, 2 * width, axis=1) for signal in (1.0, y)
        )
        earlier_1, earlier_y, earlier_yy = (
            np.fft.rfft(earlier_mask * signal, 2 * width, axis=1).conj()
            for signal in (1.0, y, y * y)
        )
        later_spectra = (later_1, later_y, later_1, later_1, later_y)
        earlier_spectra = (earlier_1, earlier_1, earlier_y, earlier_yy, earlier_y)
        max_lag = min(width - 1, sums.shape[1])
        for total, left, right in zip(sums, later_spectra, earlier_spectra):
            total[:max_lag] += np.fft.irfft((left * right).sum(axis=0), axis=0)[
                1 : max_lag + 1
            ]
    return sums
