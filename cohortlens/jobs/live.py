"""Streaming jobs over an inbox directory. They stop after processing available data unless ``interval`` is set."""

from functools import partial

from pyspark.sql import SparkSession

from cohortlens.jobs.outcome import Outcome
from cohortlens.operators.audit import row_counts
from cohortlens.operators.cohorts import STUDY_COHORT, Cohort
from cohortlens.sources.store import Store
from cohortlens.sources.tables import open_trial, read_store_tables
from cohortlens.streaming import loader, monitors
from cohortlens.streaming.inbox import read_inbox


def stream_load(
    spark: SparkSession,
    inbox: str,
    store: str,
    checkpoint: str,
    interval: str | None = None,
) -> Outcome:
    """Stream incoming rows into the store and return the row count of each table."""
    _require_tables(spark, store)
    loader.load_stream(
        read_inbox(spark, inbox, whole=True), store, checkpoint, interval
    ).awaitTermination()
    return Outcome(row_counts(open_trial(spark, store).frames()))


def stream_compare(
    spark: SparkSession,
    inbox: str,
    store: str,
    checkpoint: str,
    output: str,
    cohort: Cohort = STUDY_COHORT,
    interval: str | None = None,
) -> Outcome:
    """Stream incoming rows into the store and publish the responder comparison after each micro-batch."""
    _require_tables(spark, store)
    refresh = partial(loader.refresh_comparison, output=output, cohort=cohort)
    loader.load_stream(
        read_inbox(spark, inbox, whole=True), store, checkpoint, interval, refresh
    ).awaitTermination()
    refresh(Store(spark, store))
    return Outcome(loader.read_comparison(spark, output))


def _require_tables(spark: SparkSession, store: str) -> None:
    """Fail fast if the store is missing, rather than inside the stream's first micro-batch."""
    read_store_tables(Store(spark, store)).frames()


def stream_frequencies(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> Outcome:
    """Publish the relative frequencies of each incoming sample."""
    monitors.track_frequencies(
        read_inbox(spark, inbox), output, interval
    ).awaitTermination()
    return Outcome(monitors.read_frequencies(spark, output))


def stream_trend(
    spark: SparkSession,
    inbox: str,
    output: str,
    cohort: Cohort = STUDY_COHORT,
    interval: str | None = None,
) -> Outcome:
    """Maintain the cohort's running mean percentages by response and day."""
    monitors.track_time_trend(
        read_inbox(spark, inbox), output, cohort, interval
    ).awaitTermination()
    return Outcome(monitors.read_time_trend(spark, output))


def stream_quality(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> Outcome:
    """Count incoming rows and data quality issues by export day and project."""
    monitors.track_intake_quality(
        read_inbox(spark, inbox), output, interval
    ).awaitTermination()
    return Outcome(monitors.read_intake_quality(spark, output))


def stream_visits(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> Outcome:
    """Track which planned visits have been received for each subject."""
    monitors.track_visit_completion(
        read_inbox(spark, inbox), output, interval=interval
    ).awaitTermination()
    return Outcome(monitors.read_visit_completion(spark, output))


def stream_changes(
    spark: SparkSession,
    inbox: str,
    store: str,
    output: str,
    interval: str | None = None,
) -> Outcome:
    """Compare incoming follow-up samples with the stored baselines."""
    tables = open_trial(spark, store)
    monitors.track_change_from_baseline(
        read_inbox(spark, inbox), output, tables, interval
    ).awaitTermination()
    return Outcome(monitors.read_change_from_baseline(spark, output))
