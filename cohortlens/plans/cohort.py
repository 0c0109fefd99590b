"""Queries that select and describe the study cohort: PBMC samples of melanoma patients on the study drug."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions import literal
from cohortlens.jobs import reports
from cohortlens.operators import cohorts, composition, summaries
from cohortlens.operators.joins import union_all
from cohortlens.plans import inputs
from cohortlens.runtime import materialize, new_scratch_path
from cohortlens.schema import PANEL
from cohortlens.sources.tables import open_trial


def _materialize_shares(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return materialize(
        inputs.load_cohort_shares(spark, data_dir).selectExpr(*columns, *PANEL)
    )


def response_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's measured samples that have a known response, with covariates and raw counts."""
    return cohorts.response_cohort(open_trial(spark, data_dir))


def cohort_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format analysis table: one percentage per cohort sample and population, with covariates."""
    return composition.unpivot_populations(inputs.load_cohort_shares(spark, data_dir))


def slice_measurements(
    spark: SparkSession, data_dir: str, population: str = "b_cell", day: int = 0
) -> DataFrame:
    """Filter the long-format analysis table to one population and day, for use in a chart."""
    return composition.filter_measurements(
        cohort_percentages(spark, data_dir), population=[population], time=[day]
    )


def baseline_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's day 0 samples, including those with an unknown response."""
    return cohorts.baseline_cohort(open_trial(spark, data_dir))


def cohort_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples in the response cohort, including those without cell counts."""
    return cohorts.cohort_roster(open_trial(spark, data_dir))


def decoded_subjects(
    spark: SparkSession, data_dir: str, subject: str | None = None
) -> DataFrame:
    """Return all subjects with condition and treatment names or, given an ID, that subject with its visits."""
    tables = open_trial(spark, data_dir)
    return (
        cohorts.decoded_subjects(tables)
        if subject is None
        else cohorts.get_subject_record(tables, subject)
    )


def subject_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject with its condition name, treatment name and sorted visit days."""
    return cohorts.get_subject_profiles(open_trial(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects and samples before and after the cohort filter."""
    return cohorts.cohort_attrition(open_trial(spark, data_dir))


def time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's visit days in order, with sample and subject counts for each."""
    return cohorts.summarise_time_points(open_trial(spark, data_dir))


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort subjects by number of visits."""
    return cohorts.cluster_size_distribution(open_trial(spark, data_dir))


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with distinct counts of cohort subjects, responders, non-responders, samples and projects."""
    return cohorts.cohort_kpis(response_cohort(spark, data_dir))


def baseline_samples_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's baseline samples per project."""
    return cohorts.count_by(
        baseline_cohort(spark, data_dir), "project_id", "sample_id", "sample_count"
    )


def baseline_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's distinct baseline subjects by response and by sex."""
    baseline = materialize(
        baseline_cohort(spark, data_dir).select("subject_id", "response", "sex")
    )
    return union_all(
        cohorts.count_subjects_by(baseline, attribute).selectExpr(
            f"{literal(attribute)} AS attribute",
            f"{attribute} AS level",
            "subject_count",
        )
        for attribute in ("response", "sex")
    )


def male_responder_b_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw B-cell count over the baseline samples of male responders."""
    tables = open_trial(spark, data_dir)
    samples = cohorts.baseline_cohort(tables).where(cohorts.MALE_RESPONDER)
    return cohorts.mean_count(cohorts.with_counts(samples, tables))


def baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort's baseline summary and return it as (metric, level, value) rows."""
    return reports.baseline_report(
        spark, data_dir, new_scratch_path(spark, "baseline")
    ).logged()


def baseline_summary_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline summary grouped by condition, treatment and sample type."""
    return cohorts.baseline_summary_all_cohorts(open_trial(spark, data_dir))


def descriptive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation per population and response, across all time points."""
    return summaries.descriptive_summary(
        _materialize_shares(spark, data_dir, "response")
    )


def ordered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive summary numbered in report order: by panel position, non-responders first."""
    return summaries.add_chart_position(descriptive_summary(spark, data_dir))


def median_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median percentage per population and response."""
    return summaries.median_overview(_materialize_shares(spark, data_dir, "response"))


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each population's range, mean, median and skewness, to assess whether a Gaussian model is suitable."""
    return summaries.distribution_profile(_materialize_shares(spark, data_dir))


def time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean percentage and its standard error over time, per population and response, in chart order."""
    return summaries.time_trend(inputs.load_cohort_shares(spark, data_dir))


def population_trend(
    spark: SparkSession, data_dir: str, population: str = "b_cell"
) -> DataFrame:
    """Return one population's responder and non-responder trend series, each ordered by time."""
    return summaries.time_trend(
        inputs.load_cohort_shares(spark, data_dir), [population]
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and whiskers per population and response, for all time points and for baseline only."""
    return summaries.BoxPlots(
        _materialize_shares(spark, data_dir, "response", "time")
    ).summary()


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples whose percentage lies outside the 1.5 * IQR fences of their box plot."""
    return summaries.BoxPlots(
        _materialize_shares(spark, data_dir, "sample", "subject_id", "response", "time")
    ).outliers()


def subgroup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cohort's percentages by response over a cube of project, sex and age band."""
    return summaries.subgroup_summary(inputs.load_cohort_shares(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all datasets for the trial dashboard and return its overview metrics."""
    return reports.refresh_dashboard(
        spark, data_dir, new_scratch_path(spark, "dashboard")
    ).logged()
