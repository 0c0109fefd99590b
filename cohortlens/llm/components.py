"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cohortlens.runtime import materialize_with_metrics

EDGE_SCHEMA = "node long, root long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges_df`` with its ``component``, the smallest node ID reachable from it.

    ``edges_df`` must match ``EDGE_SCHEMA``. In each iteration, every task contracts its edges into star
    graphs, and each star is relabelled with the smallest root that any of its members has in any partition.
    This makes at least as much progress as the small-star and large-star steps of Kiveris et al. (2014), so
    the iteration count is logarithmic in component size. A node has at most one row per task and a star is
    bounded by its partition, so even a giant component is never collected in one place.
    """
    while True:
        stars_df = (
            edges_df.repartition("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
            .withColumn("task", spark_partition_id())
        )
        labelled_df, metrics = materialize_with_metrics(
            stars_df.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            ),
            unsettled="count_if(component < root)",
        )
        if not metrics["unsettled"]:
            return labelled_df.select("node", "component").distinct()
        min_component = F.min("component").over(Window.partitionBy("root", "task"))
        edges_df = labelled_df.select("node", min_component.alias("root")).where(
            "node != root"
        )


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, roots = find_local_components(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
