"""Jobs that build, append to, copy and validate a trial store."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions import literal
from cohortlens.jobs.outcome import Outcome
from cohortlens.operators import audit, loading, panels
from cohortlens.operators.cohorts import get_sample_records
from cohortlens.operators.joins import union_all
from cohortlens.runtime import run_concurrently
from cohortlens.schema import BUCKET_KEYS, TRIAL_SCHEMAS
from cohortlens.sources.csv_files import read_csv_delivery
from cohortlens.sources.files import Location, require_path, working_folder
from cohortlens.sources.store import Store
from cohortlens.sources.tables import (
    open_trial,
    read_delivery,
    read_panel_feed,
    read_store_tables,
    write_table,
)

DELIVERY_FORMATS = ("csv", "parquet")
LONG_TABLE = "long_counts"
QUARANTINE_TABLE = "quarantine"

# A store's progress maps this prefix plus a delivery's signature to the number of the load that ingested it.
_DELIVERY_PREFIX = "delivery "


def rebuild_store(
    spark: SparkSession,
    delivery: str,
    store: str,
    delivery_format: str = "csv",
    allow_empty: bool = False,
    buckets: int | None = None,
) -> Outcome:
    """Overwrite the store with one delivery and return the full sample records."""
    with working_folder(spark) as scratch_dir:
        delivery_df = _load_delivery(spark, delivery, delivery_format, scratch_dir)
        if not allow_empty and delivery_df.isEmpty():
            raise FileNotFoundError(f"no delivered rows at {delivery}")
        target_store = Store(spark, store, buckets)
        target_store.replace(loading.normalize(delivery_df, scratch=scratch_dir).tables)

    row_counts = target_store.staged_rows
    report = [
        *(f"{table}: {row_counts[table]} rows" for table in TRIAL_SCHEMAS),
        _format_skipped_rows(row_counts[loading.REJECTED_TABLE]),
    ]
    return Outcome(get_sample_records(read_store_tables(target_store)), report)


def append_delivery(
    spark: SparkSession,
    delivery: str,
    store: str,
    delivery_format: str = "parquet",
    again: bool = False,
) -> Outcome:
    """Append a delivery's new keys to the store as one load and return each table's row counts before and after.

    The store tracks ingested files. By default, a rerun on the same files only returns the original report.
    """
    target_store = Store(spark, store)
    progress_key = (
        _DELIVERY_PREFIX
        + Location(spark, require_path(spark, delivery, "delivery")).signature()
    )
    if again or progress_key not in target_store.progress:
        with working_folder(spark) as scratch_dir:
            normalized = loading.normalize(
                _load_delivery(spark, delivery, delivery_format, scratch_dir),
                read_store_tables(target_store),
                None,
                scratch_dir,
            )
            target_store.append(normalized.tables, {progress_key: target_store.loads})

    load_number = target_store.progress[progress_key]
    row_counts_df = union_all(
        target_store.read(table).selectExpr(
            f"{literal(table)} AS table_name",
            f"count_if(load < {load_number}) AS rows_before",
            f"count_if(load = {load_number}) AS rows_added",
            f"count_if(load <= {load_number}) AS rows_after",
        )
        for table in TRIAL_SCHEMAS
    )
    skipped_count = target_store.staged_rows.get(loading.REJECTED_TABLE)
    if skipped_count is None:
        skipped_count = (
            target_store.read(loading.REJECTED_TABLE, since=load_number)
            .where(f"load = {load_number}")
            .count()
        )
    return Outcome(row_counts_df, [_format_skipped_rows(skipped_count)])


def quarantine_delivery(
    spark: SparkSession, delivery: str, output: str, delivery_format: str = "parquet"
) -> Outcome:
    """Write the rows that a load into an empty store would reject, without loading anything."""
    with working_folder(spark) as scratch_dir:
        validated_df = loading.judge_rows(
            _load_delivery(spark, delivery, delivery_format, scratch_dir),
            scratch=scratch_dir,
        )
        rejected_df = write_table(
            loading.rejected_rows(validated_df), output, loading.REJECTED_TABLE
        )
    return Outcome(rejected_df, [_format_skipped_rows(rejected_df.count())])


def _load_delivery(
    spark: SparkSession, delivery: str, delivery_format: str, scratch_dir: str
) -> DataFrame:
    if delivery_format not in DELIVERY_FORMATS:
        raise ValueError(f"a delivery's format must be one of {DELIVERY_FORMATS}")
    if delivery_format == "csv":
        return read_csv_delivery(spark, delivery, scratch=scratch_dir)
    return read_delivery(spark, delivery)


def _format_skipped_rows(row_count: int) -> str:
    return f"skipped: {row_count} rows"


def copy_store(
    spark: SparkSession, source: str, store: str, buckets: int | None = None
) -> Outcome:
    """Overwrite the store with the tables from another location as one load, and profile the written columns.

    If the source is a store, its rejected rows and its delivery and stream progress are copied too,
    so ingestion can resume on the copy.
    """
    if Location(spark, source).uri == Location(spark, store).uri:
        raise ValueError(f"cannot replace the store at {store} with rows read from it")
    source_store = Store(spark, source)
    target_store = Store(spark, store, buckets)
    extra_tables = {
        table: source_store.read(table).drop("load")
        for table in source_store.keys
        if table not in TRIAL_SCHEMAS
    }
    progress = {
        key: 0 if key.startswith(_DELIVERY_PREFIX) else value
        for key, value in source_store.progress.items()
    }
    target_store.replace(
        open_trial(spark, source).frames() | extra_tables,
        progress,
        source_store.keys | BUCKET_KEYS,
    )
    return Outcome(audit.column_profile(read_store_tables(target_store).frames()))


def quarantine_orphans(
    spark: SparkSession, store: str, output: str, panel_feed: str | None = None
) -> Outcome:
    """Write child rows with no matching parent to a quarantine table and count them per relationship."""
    tables = open_trial(spark, store).frames()
    if panel_feed is not None:
        tables["panel_counts"] = read_panel_feed(spark, panel_feed)
    return Outcome(
        audit.summarise_orphan_rows(
            tables, write_table(audit.find_orphan_rows(tables), output, "orphans")
        )
    )


def audit_store(spark: SparkSession, store: str, output: str) -> Outcome:
    """Run integrity checks on percentages, keys, missing counts and missed visits, and write the results."""
    return Outcome(
        write_table(
            audit.integrity_audit(open_trial(spark, store)), output, "integrity_audit"
        )
    )


def merge_panel_feed(
    spark: SparkSession, store: str, panel_feed: str, long_store: str
) -> Outcome:
    """Merge the stored counts, then a panel feed, into a long-format table.

    Each step inserts only new keys, so the job is idempotent. Rejected feed rows are written
    to ``quarantine`` alongside the table.
    """
    tables = open_trial(spark, store)
    feed_df = read_panel_feed(spark, panel_feed)
    target_store = Store(spark, long_store)

    def append_stored_counts() -> None:
        counts_df = panels.to_long_counts(tables.cell_counts)
        if target_store.has(LONG_TABLE):
            counts_df = counts_df.join(
                target_store.read(LONG_TABLE), panels.LONG_KEY, "left_anti"
            )
        target_store.append({LONG_TABLE: counts_df})

    rejected_df = panels.find_rejected_rows(feed_df, tables.samples)
    run_concurrently(
        spark,
        append_stored_counts,
        lambda: write_table(rejected_df, long_store, QUARANTINE_TABLE),
    )
    deduplicated_df = panels.deduplicate_feed(feed_df, tables.samples)
    target_store.append(
        {
            LONG_TABLE: panels.find_new_counts(
                deduplicated_df, target_store.read(LONG_TABLE)
            )
        }
    )
    return Outcome(target_store.read(LONG_TABLE).drop("load"))
