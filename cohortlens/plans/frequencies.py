"""Queries on the cell composition of all samples, regardless of cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from cohortlens.jobs import reports
from cohortlens.operators import browsing, composition, panels, summaries
from cohortlens.operators.cohorts import (
    COHORT_KEYS,
    get_samples_with_counts,
    with_dimension_names,
)
from cohortlens.plans import inputs
from cohortlens.runtime import new_scratch_path
from cohortlens.sources.tables import open_trial, read_panel_feed


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cell counts of every measured sample."""
    return composition.get_sample_counts(open_trial(spark, data_dir))


def wide_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measured sample with its total count and one percentage column per population."""
    return composition.with_percentage_columns(sample_counts(spark, data_dir))


def relative_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency table, with one row per sample and population, without writing it."""
    return composition.relative_frequencies(sample_counts(spark, data_dir))


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frequency table and its histogram, and return the table."""
    return reports.frequency_report(
        spark, data_dir, new_scratch_path(spark, "frequencies")
    ).logged()


def density_histogram(
    spark: SparkSession, data_dir: str, width: float = summaries.BIN_WIDTH
) -> DataFrame:
    """Compute a density histogram of each population's percentage across all samples."""
    return summaries.density_histogram(relative_frequencies(spark, data_dir), width)


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten rows of the frequency table."""
    return browsing.preview_frequencies(open_trial(spark, data_dir))


def browse_frequencies(
    spark: SparkSession,
    data_dir: str,
    where: str = "population = 'b_cell' AND total_count >= 1000",
    sort_by: str = "percentage",
    descending: bool = True,
    page: int = 3,
) -> DataFrame:
    """Return one page of the filtered, sorted frequency table (default: 1,000+ cells, highest B-cell share first)."""
    sort_order = desc_nulls_last(sort_by) if descending else asc_nulls_last(sort_by)
    return browsing.get_frequency_page(
        open_trial(spark, data_dir), page, where, [sort_order]
    )


def subject_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's percentages over time, with the change from baseline and from the previous visit."""
    return composition.subject_time_series(open_trial(spark, data_dir))


def approx_box_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each population's percentage for all cohorts in one pass."""
    tables = open_trial(spark, data_dir)
    shares = composition.as_percentages(
        with_dimension_names(get_samples_with_counts(tables), tables)
    )
    return summaries.estimate_quartiles(shares, COHORT_KEYS)


def panel_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative frequencies from the panel feed, where cell types vary by sample."""
    feed = read_panel_feed(spark, inputs.panel_feed_path(data_dir))
    return panels.panel_frequencies(
        panels.deduplicate_feed(feed, open_trial(spark, data_dir).samples)
    )
