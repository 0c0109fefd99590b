"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest.

The index follows Bawa, Condie and Ganesan (2005). Each tree is a sorted array of long
random-hyperplane hashes, so every prefix maps to one contiguous range. A search starts at the
longest prefix that the query shares with any row, then shortens the prefix in all trees in lockstep.
It uses the stopping rule of Aumüller et al. (2019): stop once a row as close as the current k-th
neighbour would have been found with the target probability. The recall guarantee therefore holds
on any data without tuning, and searches get cheaper as neighbours get closer.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from cohortlens.llm.batches import concat_ranges
from cohortlens.runtime import get_shuffle_partitions

HASH_BITS = 48
_HASH_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each true neighbour is
    found with probability at least ``recall``. Scores are exact double-precision cosine similarities, and
    ties go to the smaller id. A query never matches its own id, and gets all candidates if there are
    fewer than ``k``.

    Every row is indexed, with one forest per shard of about ``shard_rows`` rows. Queries run against each
    shard in blocks of about ``block_rows``, so neither side is broadcast or fully loaded into memory. Both
    sides are hash-partitioned by id, so duplicate vectors do not cause skew.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or
    non-finite component. Only vectors of equal dimension are compared. Rows are deduplicated by id.
    The result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall < 1 or not 0 < trees < 1 << (62 - HASH_BITS):
        raise ValueError(
            "k and trees must be positive, trees under 16384, and recall between 0 and 1"
        )
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    group_keys = ["dimensions", "shard", "block"]

    def partition_embeddings(df: DataFrame, shard: Column, block: Column) -> DataFrame:
        keyed_df = _filter_valid_embeddings(df).select(
            "*", shard.alias("shard"), block.alias("block")
        )
        return keyed_df.repartition(get_shuffle_partitions(df), *group_keys)

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = list(_search_shard(shard, block, k, recall, trees, seed))
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return (
            pa.table(list(map(np.concatenate, zip(*matches))), schema)
            if matches
            else schema.empty_table()
        )

    matches_df = (
        partition_embeddings(
            vectors, hash_to_bucket(num_shards), explode_buckets(num_blocks)
        )
        .groupBy(*group_keys)
        .cogroup(
            partition_embeddings(
                queries, explode_buckets(num_shards), hash_to_bucket(num_blocks)
            ).groupBy(*group_keys)
        )
        .applyInArrow(search_group, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    # Spark sorts NaN above infinity, so the upper bound check excludes both.
    return df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
    ).where(
        "vec_id IS NOT NULL AND size(array_compact(embedding)) = dimensions"
        " AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')"
        " AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"
    )


class PrefixForest:
    """LSH Forest index over unit vectors.

    Each key stores the tree number in the bits above the hash, so all trees share one sorted array
    and one vectorised binary search covers them all.
    """

    def __init__(self, unit_vectors: np.ndarray, trees: int, seed: int):
        self._units, self._trees = unit_vectors, trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], trees * HASH_BITS), np.float32
        )
        batch_starts = range(0, len(unit_vectors), _HASH_BATCH_SIZE)
        keys = np.concatenate(
            [
                self._hash(unit_vectors[start : start + _HASH_BATCH_SIZE]).T
                for start in batch_starts
            ],
            axis=1,
        )
        # Sentinel keys at both ends belong to no tree and let searches skip bounds checks.
        self._rows = np.pad(keys.argsort(axis=1).astype(np.int32).ravel(), 1)
        keys.sort(axis=1)
        self._keys = np.concatenate([[0], keys.ravel(), [(trees + 1) << HASH_BITS]])

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        sign_bits = (unit_vectors.astype(np.float32) @ self._planes > 0).reshape(
            len(unit_vectors), self._trees, HASH_BITS
        )
        packed = np.zeros((len(unit_vectors), self._trees, 8), np.uint8)
        packed[..., : HASH_BITS // 8] = np.packbits(sign_bits).reshape(
            len(unit_vectors), self._trees, -1
        )
        return packed.view("<i8")[..., 0] | (np.arange(1, self._trees + 1) << HASH_BITS)

    def candidates(
        self, query: np.ndarray, k: int, recall: float, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate row indices and cosine similarities for a unit vector, skipping ``excluded_rows``."""
        keys = self._hash(query[None])[0]
        low = high = np.searchsorted(self._keys, keys)
        unvisited = np.ones(len(self._units), bool)
        unvisited[excluded_rows] = False
        rows, cosines = np.empty(0, np.int32), np.empty(0)
        while True:
            # The longest remaining prefix match in any tree is a key adjacent to the ranges already scanned.
            suffix_bits = int(
                min((self._keys[low - 1] ^ keys).min(), (self._keys[high] ^ keys).min())
            ).bit_length()
            if suffix_bits > HASH_BITS or self._is_enough(
                cosines, k, HASH_BITS - suffix_bits + 1, recall
            ):
                return rows, cosines
            prefixes = keys >> suffix_bits
            next_low, next_high = np.searchsorted(
                self._keys, [prefixes << suffix_bits, (prefixes + 1) << suffix_bits]
            )
            new_rows = self._rows[
                concat_ranges(
                    np.r_[next_low, high], np.r_[low - next_low, next_high - high]
                )
            ]
            new_rows = np.sort(new_rows[unvisited[new_rows]])
            new_rows = new_rows[np.diff(new_rows, prepend=-1) > 0]
            unvisited[new_rows] = False
            rows = np.concatenate([rows, new_rows])
            cosines = np.concatenate([cosines, self._units[new_rows] @ query])
            low, high = next_low, next_high

    def _is_enough(
        self, cosines: np.ndarray, k: int, depth: int, recall: float
    ) -> bool:
        """Check whether the search has reached the target recall.

        True if a row as close as the current k-th best shares a ``depth``-bit prefix with the query in
        some tree with probability at least ``recall``.
        """
        if len(cosines) < k:
            return False
        collision_prob = (
            1 - math.acos(min(1.0, max(-1.0, np.partition(cosines, -k)[-k]))) / math.pi
        )
        return 1 - (1 - collision_prob**depth) ** self._trees >= recall


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, recall: float, trees: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if not len(shard) or not len(block):
        return
    ids, vectors, norms = _to_embedding_matrix(shard)
    forest = PrefixForest(vectors / norms[:, None], trees, seed)
    for query_id, query, norm in zip(*_to_embedding_matrix(block)):
        self_match = np.arange(
            np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")
        )
        rows, cosines = forest.candidates(query / norm, k, recall, self_match)
        if len(rows) > k:
            rows = rows[cosines >= np.partition(cosines, -k)[-k] - _ROUNDING_TOLERANCE]
        # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
        scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * norm)
        top_k = np.lexsort((rows, -scores))[:k]
        yield np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]


def _to_embedding_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return deduplicated ids in ascending order, with their rescaled vectors and norms."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    order = np.argsort(ids)
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    vectors = vectors[order].astype(np.float64)
    # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return ids[order], vectors, np.sqrt((vectors * vectors).sum(axis=1))
