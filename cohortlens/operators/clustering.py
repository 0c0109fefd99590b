"""K-means clustering of immune profiles, with all restarts batched into the same passes.

K-means needs many restarts to avoid a poor local optimum. Each iteration is a single Spark aggregation
that updates all active restarts and collects only their centroids and costs. Initial centroids are sampled
by hashing each point, so the clusters do not depend on how the data is partitioned.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, literal, quoted
from cohortlens.runtime import logger

NUM_CLUSTERS = 4
NUM_RESTARTS = 20
MAX_ITERATIONS = 1000

# A restart has converged when an iteration reduces its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3


class _IterationResult(NamedTuple):
    """Per-restart sum of squared distances to the previous centroids, and the updated cluster means."""

    costs: np.ndarray
    means: np.ndarray


def cluster_profiles(
    points_df: DataFrame, features: Sequence[str], k: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Add a 0-based ``cluster`` and the Euclidean ``distance`` to its centroid. Materialize ``points_df`` first.

    The best restart runs until assignments stop changing. With fewer than ``k`` distinct points, each is a cluster.
    """
    feature_exprs = [f"double({quoted(name)})" for name in features]
    centroids = _init_centroids(points_df, feature_exprs, k, seed)
    if not centroids.size:
        return points_df.selectExpr(
            "*", "bigint(NULL) AS cluster", "double(NULL) AS distance"
        )

    costs = np.full(NUM_RESTARTS, np.inf)
    active_restarts = np.arange(NUM_RESTARTS)
    while len(active_restarts):
        result = _run_lloyd_iteration(
            points_df, feature_exprs, centroids[active_restarts]
        )
        is_improving = result.costs < costs[active_restarts] * (
            1 - CONVERGENCE_TOLERANCE
        )
        costs[active_restarts], centroids[active_restarts] = result.costs, result.means
        active_restarts = active_restarts[is_improving]
    # Treat costs that differ only by floating-point error as tied, and select the first such restart.
    means = centroids[np.argmax(costs <= costs.min() * (1 + 1e-9))]
    means = means[np.lexsort(means.T[::-1])]

    for _ in range(MAX_ITERATIONS):
        prev_means, means = (
            means,
            _run_lloyd_iteration(points_df, feature_exprs, means[None]).means[0],
        )
        if (
            np.abs(means - prev_means).max()
            <= 1e-9 * np.ptp(prev_means, axis=0).max()
            + 1e-14 * np.abs(prev_means).max()
        ):
            break
    else:
        logger.warning(
            "k-means has not settled after %d passes; some points lie nearer to another cluster",
            MAX_ITERATIONS,
        )
    prev_sq_distances, sq_distances = (
        _squared_distances_sql(feature_exprs, _array_literal(centres), len(centres))
        for centres in (prev_means, means)
    )
    clustered_df = points_df.selectExpr(
        "*",
        f"array_position({prev_sq_distances}, array_min({prev_sq_distances})) - 1 AS cluster",
    )
    return clustered_df.selectExpr("*", f"sqrt({sq_distances}[cluster]) AS distance")


def _init_centroids(
    points_df: DataFrame, feature_exprs: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Return ``[restart, cluster, feature]`` initial centroids using k-means++ (Arthur and Vassilvitskii, 2007).

    Runs one pass per cluster. Minimising an exponential draw divided by squared distance weights the sample by it.
    """
    centroids = np.empty((NUM_RESTARTS, 0, len(feature_exprs)))
    for cluster in range(k):
        hash_expr = f"xxhash64({', '.join(feature_exprs)}, _restart, {literal(seed * k + cluster)})"
        sampling_key = f"try_divide(-ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {literal(2.0**52)}), coalesce(_square, 1))"
        agg_exprs = aggregates(
            point=f"min_by(array({', '.join(feature_exprs)}), {sampling_key})"
        )
        sampled_rows = sorted(
            _assign_nearest_centroid(points_df, feature_exprs, centroids)
            .groupBy("_restart")
            .agg(*agg_exprs)
            .dropna()
            .collect()
        )
        if len(sampled_rows) < NUM_RESTARTS:
            break
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sampled_rows]], axis=1
        )
    return centroids


def _run_lloyd_iteration(
    points_df: DataFrame, feature_exprs: Sequence[str], centroids: np.ndarray
) -> _IterationResult:
    """Run one iteration of Lloyd's algorithm for each given restart. Empty clusters keep their centroid."""
    mean_exprs = {
        f"mean_{index}": f"avg({feature})"
        for index, feature in enumerate(feature_exprs)
    }
    by_cluster = _assign_nearest_centroid(points_df, feature_exprs, centroids).groupBy(
        "_restart", "_nearest"
    )
    result = _IterationResult(np.zeros(len(centroids)), centroids.copy())
    for restart, cluster, cost, *mean in by_cluster.agg(
        *aggregates(cost="sum(_square)", **mean_exprs)
    ).collect():
        result.costs[restart] += cost
        result.means[restart, cluster] = mean
    return result


def _assign_nearest_centroid(
    points_df: DataFrame, feature_exprs: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Return one row per point and ``_restart``, with the ``_nearest`` centroid and squared distance ``_square``."""
    # Pass the centroids as a single array literal so that every iteration reuses the same generated code.
    exploded_df = points_df.selectExpr(
        "*", f"posexplode({_array_literal(centroids)}) AS (_restart, _centres)"
    )
    if not centroids.size:
        return exploded_df.selectExpr("*", "double(NULL) AS _square")
    sq_distances = _squared_distances_sql(feature_exprs, "_centres", centroids.shape[1])
    return exploded_df.selectExpr("*", f"{sq_distances} AS _squares").selectExpr(
        "*",
        "array_min(_squares) AS _square",
        "array_position(_squares, array_min(_squares)) - 1 AS _nearest",
    )


def _squared_distances_sql(
    feature_exprs: Sequence[str], centroids_expr: str, num_clusters: int
) -> str:
    def build_squared_distance(cluster: int) -> str:
        diffs = (
            f"({feature} - {centroids_expr}[{cluster}][{index}])"
            for index, feature in enumerate(feature_exprs)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(build_squared_distance, range(num_clusters)))})"


def _array_literal(values: np.ndarray) -> str:
    """Return SQL for a nested array as a single constant."""
    return f"from_json('{json.dumps(values.tolist())}', '{'array<' * values.ndim}double{'>' * values.ndim}')"
