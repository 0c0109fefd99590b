"""Settings and models shared by the predefined corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import mixing, packing, quality, toxicity

# Documents matching these filters are held out from training for model evaluation.
QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 <=> 0"
TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 <=> 1"
MIN_QUALITY = 0.3
MAX_TOXICITY = 0.7

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), budget=1.0, max_epochs=3
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    return quality.train_quality_model(
        *_read_training_tables(spark, data_dir, QUALITY_HOLDOUT_FILTER)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the documents in ``data_dir``, excluding the holdout set."""
    return toxicity.train_toxicity_model(
        *_read_training_tables(spark, data_dir, TOXICITY_HOLDOUT_FILTER)
    )


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Tokenise documents and pack the pieces into sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    pieces = packing.tokenise_into_pieces(
        docs, f"{resolved_dir}/{TOKENIZER_FILE}", SEQUENCE_TOKENS, keep_ids=keep_ids
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def _read_training_tables(
    spark: SparkSession, data_dir: str, holdout_filter: str
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table).where(f"NOT ({holdout_filter})")
        for table in ("documents", "labels")
    ]
