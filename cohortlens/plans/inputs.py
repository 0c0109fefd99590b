"""Input paths and loaders that the predefined queries use to read a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.composition import cohort_percentages
from cohortlens.runtime import new_scratch_path
from cohortlens.sources.csv_files import write_csv_files
from cohortlens.sources.store import Store
from cohortlens.sources.tables import open_trial, read_csv_archive, read_delivery


def delivery_path(data_dir: str) -> str:
    """Return the path of the Parquet delivery of unparsed rows."""
    return f"{data_dir}/intake_rows.parquet"


def panel_feed_path(data_dir: str) -> str:
    """Return the path of the long-format feed of fine-grained cell types."""
    return f"{data_dir}/panel_counts.parquet"


def unpack_csv_archive(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived CSV files into a new scratch directory and return its path."""
    csv_dir = new_scratch_path(spark, "csv")
    write_csv_files(read_csv_archive(spark, f"{data_dir}/csv_lines.parquet"), csv_dir)
    return csv_dir


def create_writable_store(spark: SparkSession, data_dir: str) -> str:
    """Copy the six trial tables into a new store that queries can write to, and return its path."""
    store = Store(spark, new_scratch_path(spark, "store"))
    store.replace(open_trial(spark, data_dir).frames())
    return store.location


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery that is pending ingestion."""
    return read_delivery(spark, delivery_path(data_dir))


def load_cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study cohort's samples with their covariates and one percentage column per population."""
    return cohort_percentages(open_trial(spark, data_dir))
