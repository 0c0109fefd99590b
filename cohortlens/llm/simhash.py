"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact tiled Hamming distance search.

Fingerprints are blocked into tiles by population count (popcount). Two tiles are compared, using XOR
and popcount, only if their popcounts differ by at most the radius. Flipping a bit changes exactly
one popcount by one, so this pruning never misses a match.

A single popcount per fingerprint would leave a third of all pairs to compare, so popcounts are
computed over several bit segments and their differences are summed. The segment count grows with the
number of fingerprints n, which keeps the work per fingerprint near log(n)^2. The segment count
affects only the cost, never the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    struct,
    to_json,
    when,
)

from cohortlens.llm.batches import make_text_udf
from cohortlens.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_components,
)
from cohortlens.llm.frames import salted_lookup_join
from cohortlens.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    get_shuffle_partitions,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle, including repeats, is
    joined with spaces and hashed with XXH64; a bit is set if it is set in more than half of the hashes. A text
    shorter than ``shingle_words`` forms a single shingle. Null texts and texts with no words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(compute_fingerprints, "long")(text)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_hashes = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(hash_batch)
    return np.packbits(2 * bit_counts > num_hashes).tobytes()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated first,
    so exact duplicates add no comparisons. Null and empty texts have fingerprint zero and are matched
    like any other text. Duplicate rows each get the same result. A row with a null id creates no edges
    and has a null component. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    produces empty output.
    """
    fingerprints = materialize(
        docs.select(
            col("doc_id").cast("long"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints, metrics = materialize_with_metrics(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
        count="count(*)",
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, metrics["count"], radius, tile_size
        )
    )
    component_lookup = (
        distinct_fingerprints.join(components, "node", "left")
        .where("copies > 1 OR component < node")
        .select("fingerprint", coalesce("component", "node").alias("component"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return salted_lookup_join(
        fingerprints, component_lookup, "fingerprint", "doc_id"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share a retained id, the one whose text sorts last is kept. Rows with a null id belong to
    no group and are all kept. Texts are shuffled only if the set of ids to remove is too large to broadcast.
    """
    doc_stats = (
        near_duplicate_groups(docs, shingle_words, radius)
        .dropna()
        .groupBy("doc_id")
        .agg(expr("bool_or(doc_id = component_id) AS leads"), count("*").alias("rows"))
    )
    duplicate_ids, metrics = materialize_with_size(
        doc_stats.where("NOT leads OR rows > 1"), repeated="count_if(leads)"
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"), metrics["size"])
        return docs.alias("docs").join(
            ids.alias("ids"), expr("docs.doc_id = ids.doc_id"), how
        )

    unique_docs = join_on_doc_id(duplicate_ids, "anti")
    if not metrics["repeated"]:
        return unique_docs
    same_id_rows = join_on_doc_id(duplicate_ids.where("leads"), "semi").select(
        struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    )
    return unique_docs.union(
        same_id_rows.withColumn("place", row_number).where("place = 1").select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    radius: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``radius``.

    ``fingerprints`` has ``num_fingerprints`` rows of ``node`` and ``fingerprint``. Each tile pair emits
    a spanning forest of its matches rather than every matching pair.
    """
    num_segments = _choose_segment_count(num_fingerprints, radius, tile_size)
    popcounts = array(
        *(
            bit_count(col("fingerprint").bitwiseAND(mask))
            for mask in _segment_masks(num_segments)
        )
    )
    tiles = materialize(
        fingerprints.select(popcounts.alias("counts"), "fingerprint", "node")
        .orderBy("counts", "fingerprint")
        .mapInArrow(
            partial(_split_into_tiles, tile_size=tile_size),
            "tile long, counts array<int>, fingerprints array<long>, nodes array<long>",
        )
    )

    # Generate each pair once, without the tile contents: order it by popcounts, breaking ties by tile id.
    deltas = [
        delta
        for delta in _popcount_deltas(num_segments, radius)
        if delta >= (0,) * num_segments
    ]
    delta_col = explode(
        expr(
            f"array({', '.join(f'array({', '.join(map(str, delta))})' for delta in deltas)})"
        )
    )
    tile_pairs = (
        tiles.select("tile", "counts", delta_col.alias("step"))
        .selectExpr(
            "tile",
            "counts AS own_counts",
            "zip_with(counts, step, (own, change) -> own + change) AS counts",
        )
        .join(tiles.selectExpr("tile AS other", "counts"), "counts")
        .where("own_counts != counts OR tile <= other")
        .select("tile", "other")
    )
    other_tiles = tiles.selectExpr(
        "tile AS other", "fingerprints AS other_fingerprints", "nodes AS other_nodes"
    )
    # The comparison is far more expensive than its input size suggests, so these partitions must not be coalesced.
    partitioned_pairs = tile_pairs.join(tiles.drop("counts"), "tile").repartition(
        get_shuffle_partitions(tiles), "other"
    )
    comparison_input = partitioned_pairs.join(other_tiles, "other").drop(
        "tile", "other"
    )
    return materialize(
        comparison_input.mapInArrow(partial(_compare_tiles, radius=radius), EDGE_SCHEMA)
    )


def _segment_masks(num_segments: int) -> list[int]:
    """Return signed bitmasks that split a fingerprint into contiguous segments of near-equal width."""
    boundaries = [
        FINGERPRINT_BITS * segment // num_segments
        for segment in range(num_segments + 1)
    ]
    return [
        (1 << high) % (1 << FINGERPRINT_BITS) - (1 << low)
        for low, high in pairwise(boundaries)
    ]


def _choose_segment_count(num_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the segment count with the lowest estimated cost. More segments mean smaller tiles but more tile pairs."""
    costs = []
    for num_segments in range(1, FINGERPRINT_BITS + 1):
        widths = [
            (mask % (1 << FINGERPRINT_BITS)).bit_count()
            for mask in _segment_masks(num_segments)
        ]
        expected_bucket_size = num_fingerprints * math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        num_deltas = sum(
            2**k * math.comb(num_segments, k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        costs.append(num_deltas * (tile_size + expected_bucket_size))
        if expected_bucket_size <= tile_size:
            break
    return 1 + costs.index(min(costs))


def _popcount_deltas(num_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Enumerate the per-segment popcount changes that flipping at most ``radius`` bits can cause."""
    if not num_segments:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _popcount_deltas(num_segments - 1, radius - abs(delta))
    ]


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into size-limited tiles with equal popcounts, each keyed by its first fingerprint."""
    for batch in batches:
        popcounts = batch["counts"].flatten().to_numpy().reshape(len(batch), -1)
        row_indices = np.arange(len(batch))
        run_starts = np.maximum.accumulate(
            row_indices * np.r_[True, (popcounts[1:] != popcounts[:-1]).any(axis=1)]
        )
        tile_starts = row_indices[(row_indices - run_starts) % tile_size == 0]
        offsets = pa.array(np.r_[tile_starts, len(batch)], pa.int32())
        yield pa.record_batch(
            {
                "tile": batch["fingerprint"].take(tile_starts),
                "counts": batch["counts"].take(tile_starts).cast(pa.list_(pa.int32())),
                "fingerprints": pa.ListArray.from_arrays(offsets, batch["fingerprint"]),
                "nodes": pa.ListArray.from_arrays(offsets, batch["node"]),
            }
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            _to_numpy_arrays(batch[name])
            for name in ("fingerprints", "nodes", "other_fingerprints", "other_nodes")
        ]
        forests = []
        for fingerprints, nodes, other_fingerprints, other_nodes in zip(*columns):
            distances = np.bitwise_count(
                fingerprints.view(np.uint64)[:, None]
                ^ other_fingerprints.view(np.uint64)
            )
            if len(matches := np.flatnonzero(distances <= radius)):
                left = nodes[matches // len(other_nodes)]
                right = other_nodes[matches % len(other_nodes)]
                if (is_distinct := left != right).any():
                    forests.append(
                        find_local_components(left[is_distinct], right[is_distinct])
                    )
        if forests:
            matched_nodes, roots = find_local_components(
                *map(np.concatenate, zip(*forests))
            )
            yield pa.record_batch(
                {
                    "node": matched_nodes[matched_nodes != roots],
                    "root": roots[matched_nodes != roots],
                }
            )


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    values = column.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(column.offsets.to_pylist())]
