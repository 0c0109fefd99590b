"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. ``sf_dir`` is the
directory with the ``documents`` and ``labels`` tables used to train the two classifiers. All stages but the last
preserve the columns of ``docs``, including extra ones, and every stage returns empty output for empty input.

Run it as ``spark-submit corpus_pipeline.py <input dir> <new output dir>``; ``--help`` lists the options.
"""

import argparse
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens import get_session
from cohortlens.llm import mixing, packing, quality, recipe, sharding, simhash, toxicity
from cohortlens.runtime import new_scratch_path
from cohortlens.sources.editions import get_current_version_path, new_edition
from cohortlens.sources.files import Location

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are scored by the bias term.
    """
    return quality.filter_by_quality(
        docs, recipe.train_quality_model(spark, sf_dir), recipe.MIN_QUALITY
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by the toxicity classifier.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are treated as non-toxic.
    """
    return toxicity.filter_out_toxic(
        docs, recipe.train_toxicity_model(spark, sf_dir), recipe.MAX_TOXICITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are kept once, and all rows with a null ID are kept.
    """
    return simhash.drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents are repeated with their original ID.

    Null is treated as a separate source. Texts without words are dropped, and duplicate rows are sampled together.
    """
    return mixing.mix_documents(docs, recipe.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document, including duplicates, a position in a training sequence.

    A null or empty text produces one single-token chunk, and null IDs are preserved.
    """
    return recipe.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage for the next stage to read.

    With a ``work_dir``, results are checkpointed there and a rerun on the same input files resumes after the
    last completed stage. Changed input files trigger a full rerun; changed settings require a new ``work_dir``.
    """
    return _apply_stages(spark, STAGES, sf_dir, work_dir)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, shards: int, work_dir: str | None = None
) -> DataFrame:
    """Assemble the sequences planned by ``run``, each with its token ``ids`` and a shuffled ``shard`` and ``slot``."""
    mixed_docs = _apply_stages(spark, STAGES[:-1], sf_dir, work_dir)
    sequences = packing.assemble_sequences(recipe.pack(mixed_docs, keep_ids=True))
    return sharding.assign_shards(sequences, shards, order_by=["sequence_id"])


def _apply_stages(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str, work_dir: str | None
) -> DataFrame:
    docs = recipe.read_table(spark, sf_dir, "documents")
    location = (
        f"{work_dir}/{_input_signature(spark, sf_dir)}"
        if work_dir
        else new_scratch_path(spark, "corpus")
    )
    for name, stage in stages:
        stage_path = get_current_version_path(spark, f"{location}/{name}")
        if stage_path is None:
            with new_edition(spark, f"{location}/{name}") as stage_path:
                stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _input_signature(spark: SparkSession, sf_dir: str) -> str:
    signatures = (
        Location(spark, f"{sf_dir}/{table}.parquet").signature()
        for table in ("documents", "labels")
    )
    return hashlib.sha1("".join(signatures).encode()).hexdigest()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of packed pieces")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps finished stages, so that a stopped run can go on",
    )
    parser.add_argument(
        "--shards",
        type=int,
        help="write the sequences' token ids instead, in so many shuffled shards",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    if args.shards is not None and args.shards < 1:
        parser.error("--shards must be positive")
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")

    if args.shards is None:
        run(spark, args.data_dir, args.work_dir).write.parquet(args.output)
    else:
        sequences = build_training_sequences(
            spark, args.data_dir, args.shards, args.work_dir
        )
        sharding.write_shards(sequences, args.output)


if __name__ == "__main__":
    main()
