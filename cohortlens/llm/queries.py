"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes its full input table.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cohortlens.llm import (
    html_text,
    mixing,
    neighbours,
    recipe,
    sharding,
    simhash,
    warc,
)
from cohortlens.llm.recipe import read_table
from cohortlens.runtime import materialize, new_scratch_path


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 shuffled shards, with its stored size and checksum.

    Shards are balanced by row count, as recorded in ``law``. ``grown_shard`` is null because adding a
    25th shard would move most rows.
    """
    manifest = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "8L + coalesce(octet_length(text), 0) AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return sharding.assign_shards(
        materialize(manifest), 24, order_by=manifest.columns
    ).selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex, and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    return html_text.extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = recipe.train_toxicity_model(spark, data_dir).score("text")
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        recipe.TOXICITY_HOLDOUT_FILTER,
        score,
        recipe.MAX_TOXICITY,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = recipe.train_quality_model(spark, data_dir).score("text")
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        recipe.QUALITY_HOLDOUT_FILTER,
        score,
        recipe.MIN_QUALITY,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return each record's type, payload size and payload SHA-1."""
    archive_path = new_scratch_path(spark, "archive")
    index = warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_pages(index, archive_path).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), recipe.MIX_CONFIG
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's pieces, each with its training sequence id and offset in that sequence."""
    return recipe.pack(read_table(spark, data_dir, "documents"))


def _predict_labels(
    docs: DataFrame, holdout_filter: str, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", expr(holdout_filter).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
