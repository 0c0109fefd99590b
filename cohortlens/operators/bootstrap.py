"""Subject-level bootstrap for cross-checking the robust standard errors.

The Poisson bootstrap gives each subject an independent Poisson(1) weight in each resample, so every
resample is a weighted sum and all of them can be computed in one pass. Weights are derived from a hash
of the subject and resample, which makes them deterministic across partitionings and task retries.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, constant_rows, literal, quoted, stacked
from cohortlens.operators.composition import without_failed_runs
from cohortlens.operators.joins import union_all
from cohortlens.schema import PANEL, RESPONSES

NUM_RESAMPLES = 1000

_SUBJECT_BATCH_SIZE = 512


def bootstrap_response_gap(
    shares: DataFrame,
    panel: Sequence[str] = PANEL,
    resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return responder minus non-responder mean percentage per population, with its standard error and 95% CI."""
    sum_exprs = {
        f"{response}_{name}": f"sum(if(response = {literal(response)}, {value}, 0D))"
        for response in RESPONSES
        for name, value in [("samples", "1D"), *enumerate(map(quoted, panel))]
    }

    def resample_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sum_exprs), resamples + 1))
        poisson_lookup = _build_poisson_lookup()
        for batch in batches:
            for start in range(0, batch.num_rows, _SUBJECT_BATCH_SIZE):
                keys, *columns = (
                    column.to_numpy()
                    for column in batch.slice(start, _SUBJECT_BATCH_SIZE).columns
                )
                values = np.array(columns)
                totals[:, 0] += values.sum(axis=1)
                totals[:, 1:] += (
                    values @ poisson_lookup[_generate_uniform_uint16(keys, resamples)]
                )
        yield pa.RecordBatch.from_arrays(
            [np.arange(resamples + 1), *totals], ["resample", *sum_exprs]
        )

    def build_difference_row(index: int, population: str) -> list[str]:
        mean_exprs = [
            f"try_divide({response}_{index}, {response}_samples)"
            for response in ("yes", "no")
        ]
        return [literal(population), " - ".join(mean_exprs)]

    resampled_df = (
        without_failed_runs(shares, panel)
        .groupBy("subject_id")
        .agg(*aggregates(**sum_exprs))
        .selectExpr(f"xxhash64(subject_id, {literal(seed)}) AS key", *sum_exprs)
        .mapInArrow(
            resample_partition,
            ", ".join(["resample bigint", *(f"{name} double" for name in sum_exprs)]),
        )
    )
    # Resample 0 is the original, unweighted data. The constant row ensures it exists even for empty input.
    return (
        union_all([resampled_df, constant_rows(shares.sparkSession, resample=[0])])
        .groupBy("resample")
        .agg(*aggregates(**{name: f"sum({name})" for name in sum_exprs}))
        .selectExpr(
            "resample",
            stacked(
                ["population", "gap"], starmap(build_difference_row, enumerate(panel))
            ),
        )
        .groupBy("population")
        .agg(
            *aggregates(
                gap="max(gap) FILTER (WHERE resample = 0)",
                boot_se="stddev_samp(gap) FILTER (WHERE resample > 0)",
                ci_low="percentile(gap, 0.025) FILTER (WHERE resample > 0)",
                ci_high="percentile(gap, 0.975) FILTER (WHERE resample > 0)",
            )
        )
    )


def _build_poisson_lookup() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) draw."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(float)


def _generate_uniform_uint16(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform 16-bit integers per key with SplitMix64 (Steele, Lea and Flood, 2014)."""
    increments = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = keys.view(np.uint64)[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :count]
