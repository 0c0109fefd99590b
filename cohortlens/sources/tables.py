"""Readers for the six trial tables and the raw feeds, and writers for result tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.runtime import run_concurrently
from cohortlens.schema import (
    CSV_LINES_SCHEMA,
    DELIVERY_SCHEMA,
    PANEL_FEED_SCHEMA,
    TRIAL_SCHEMAS,
)
from cohortlens.sources.files import require_path
from cohortlens.sources.store import Store
from cohortlens.trial import TrialTables


def read_store_tables(store: Store) -> TrialTables:
    """Return the six trial tables from a store written by the loader."""
    return TrialTables(lambda table: store.read(table).drop("load"))


def open_trial(spark: SparkSession, location: str) -> TrialTables:
    """Open a store written by the loader, or a plain directory with one ``<table>.parquet`` per table."""
    store = Store(spark, location)
    if store.exists:
        return read_store_tables(store)

    def open_table(table: str) -> DataFrame:
        path = require_path(
            spark, f"{location}/{table}.parquet", f"store and no {table} table"
        )
        return spark.read.schema(TRIAL_SCHEMAS[table]).parquet(path)

    return TrialTables(open_table)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet delivery with ``row_idx``, ``exported_at`` and the fifteen fields as raw strings."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        require_path(spark, path, "delivery")
    )


def read_panel_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a long-format feed of counts, with one row per sample and cell type."""
    return spark.read.schema(PANEL_FEED_SCHEMA).parquet(
        require_path(spark, path, "panel feed")
    )


def read_csv_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files archived as a table of ``file_name``, ``line_no`` and ``line``."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(
        require_path(spark, path, "archive of CSV lines")
    )


def write_table(df: DataFrame, location: str, table: str) -> DataFrame:
    """Overwrite ``<location>/<table>`` with ``df`` and read it back."""
    path = f"{location}/{table}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write independent tables concurrently. Pass a callable for any table whose construction triggers Spark jobs."""

    def write(table: str) -> DataFrame:
        source = tables[table]
        return write_table(
            source if isinstance(source, DataFrame) else source(), location, table
        )

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(write, table) for table in tables)),
        )
    )
