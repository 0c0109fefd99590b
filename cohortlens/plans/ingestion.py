"""Queries that read, validate and load raw deliveries, and that audit the store."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import ingest
from cohortlens.operators import audit, loading, lookups, validation
from cohortlens.plans import inputs
from cohortlens.runtime import new_scratch_path
from cohortlens.sources.csv_files import read_csv_delivery
from cohortlens.sources.tables import open_trial


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived CSV files and read them by header name, with rows numbered in source order."""
    return read_csv_delivery(spark, inputs.unpack_csv_archive(spark, data_dir))


def rebuild_store_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from the archived CSV files, skipping invalid rows, and return its full sample records."""
    csv_path = inputs.unpack_csv_archive(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    return ingest.rebuild_store(spark, csv_path, store_path, allow_empty=True).logged()


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to a copy of the store, skipping existing keys, and report the rows added per table."""
    store_path = inputs.create_writable_store(spark, data_dir)
    return ingest.append_delivery(
        spark, inputs.delivery_path(data_dir), store_path
    ).logged()


def idempotent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery twice and report the second load, which should add no lookup names, subjects or samples."""
    store_path = inputs.create_writable_store(spark, data_dir)
    ingest.append_delivery(spark, inputs.delivery_path(data_dir), store_path)
    return ingest.append_delivery(
        spark, inputs.delivery_path(data_dir), store_path, again=True
    ).logged()


def normalize_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a rebuild, counting the rows that would be loaded into each table and the rows that would be dropped."""
    return audit.row_counts(
        loading.normalize(inputs.load_delivery(spark, data_dir)).tables
    )


def parse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery into typed rows, listing the fields that failed to parse in each row."""
    return validation.parse_rows(inputs.load_delivery(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered field that violates one of the store's value constraints."""
    return validation.broken_rules(inputs.load_delivery(spark, data_dir))


def distinct_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's distinct projects, each with the row index of its first occurrence."""
    dimension_names = lookups.delivered_names(inputs.load_delivery(spark, data_dir))
    return dimension_names.where("dimension = 'project'").selectExpr(
        "name AS project_id", "first_row_idx"
    )


def encode_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the delivery's conditions and treatments for a new store, from 1 in first-seen order."""
    return (
        lookups.encode_names(inputs.load_delivery(spark, data_dir))
        .where("lookup_id IS NOT NULL")
        .drop("is_new")
    )


def encode_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lookup tables extended with the delivery's new names, preserving existing IDs."""
    return lookups.encode_names(
        inputs.load_delivery(spark, data_dir), open_trial(spark, data_dir)
    )


def load_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects that would be loaded into an empty store, each from the row kept by deduplication."""
    return loading.new_subjects(
        loading.decide_subjects(inputs.load_delivery(spark, data_dir))
    )


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples and counts that would be loaded into an empty store, with lineage to their source rows."""
    return loading.derive_samples(
        loading.judge_rows(inputs.load_delivery(spark, data_dir))
    )


def first_wins_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load's audit trail: the source row kept by deduplication for each subject, sample and set of counts."""
    return loading.winning_rows(inputs.load_delivery(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that a load would skip, and list each with the first stage that failed."""
    result = ingest.quarantine_delivery(
        spark, inputs.delivery_path(data_dir), new_scratch_path(spark, "quarantine")
    )
    return result.logged().select("row_idx", "subject", "sample", "reason")


def subject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects with conflicting field values within the delivery, which a load resolves silently."""
    return validation.find_subject_conflicts(inputs.load_delivery(spark, data_dir))


def resent_sample_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered values that differ from those stored for the same sample, which an append ignores."""
    return validation.find_redelivery_changes(
        inputs.load_delivery(spark, data_dir), open_trial(spark, data_dir)
    )


def approx_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw delivery's rows and estimate its distinct subjects and samples, per project and overall."""
    return validation.estimate_delivery_size(inputs.load_delivery(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six stored tables."""
    return audit.row_counts(open_trial(spark, data_dir).frames())


def store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store, read the copy back and profile every column to check for data loss."""
    return ingest.copy_store(spark, data_dir, new_scratch_path(spark, "store")).logged()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphaned rows in the store and the panel feed, and count them per foreign key."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    return ingest.quarantine_orphans(
        spark, data_dir, quarantine_path, inputs.panel_feed_path(data_dir)
    ).logged()


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that percentages sum to 100, keys are unique, samples have counts and subjects had their planned visits."""
    return audit.integrity_audit(open_trial(spark, data_dir))


def long_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored counts into a long-format table and merge in the panel feed, keeping existing counts."""
    long_store_path = new_scratch_path(spark, "long-store")
    return ingest.merge_panel_feed(
        spark, data_dir, inputs.panel_feed_path(data_dir), long_store_path
    ).logged()
