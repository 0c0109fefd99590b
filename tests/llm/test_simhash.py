import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from cohortlens.llm import queries
from cohortlens.llm.components import EDGE_SCHEMA, connected_components
from cohortlens.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 2
) -> dict[int, int]:
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= radius and b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_near_duplicate_groups_query_matches_brute_force(spark, shared_corpus):
    documents = pq.read_table(f"{shared_corpus}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in documents}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, shared_corpus), expected)


def test_short_text_simhash_matches_spark_xxhash64(spark):
    row = (
        spark.sql("SELECT 'A  b' AS text, xxhash64('a b') AS hashed")
        .withColumn("found", simhash("text"))
        .first()
    )
    assert row.found == row.hashed


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 1024), (2, 8), (3, 40), (0, 40)])
@pytest.mark.usefixtures("many_partitions")
def test_components_match_reference_for_any_tile_size(spark, radius, tile_size):
    rng = random.Random(2)
    values = {0, 1, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value)
    values |= {1 << a | 1 << b for a, b in combinations(range(14), 2)}
    fingerprints = dict(enumerate(rng.sample(sorted(values), len(values))))
    df = corpus.frame(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints.items()],
        "node long, fingerprint long",
    )

    actual = dict(
        connected_components(
            find_near_duplicate_edges(df, len(fingerprints), radius, tile_size)
        ).collect()
    )

    assert {
        node: actual.get(node, node) for node in fingerprints
    } == reference_components(fingerprints, radius)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(2000), 2000)
    edges = [*zip(chain, chain[1:]), *((9000, leaf) for leaf in range(5000, 8000))]
    expected = [(node, 0) for node in chain] + [
        (node, 5000) for node in [*range(5000, 8000), 9000]
    ]
    assert_same_rows(
        connected_components(corpus.frame(spark, edges, EDGE_SCHEMA)), expected
    )


def test_groups_and_deduplicates_edge_case_rows(odd_docs, odd_rows, no_docs):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, _ in odd_rows}
    components = reference_components(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components.get(doc_id))
        for doc_id, *_ in odd_rows
    ]
    assert_same_rows(near_duplicate_groups(odd_docs), expected)

    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in {None, *components.values()}],
    )
    assert drop_near_duplicates(no_docs).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_large_duplicate_group_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 1, 'the same', string(id)) AS text"
    )
    actual = (
        near_duplicate_groups(docs)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert actual.component_id.equals(actual.doc_id.where(actual.doc_id % 2 == 0, 1))
    assert actual.task.value_counts().max() < len(actual) / 3
