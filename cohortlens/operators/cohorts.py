"""Cohort selection and summary counts over the trial tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, exact_mean, is_one_of, literal, quoted
from cohortlens.operators.joins import skew_join, filter_by_keys, union_all
from cohortlens.operators.ranking import add_row_number
from cohortlens.runtime import materialize
from cohortlens.schema import PANEL, RESPONSES, TIME
from cohortlens.trial import TrialTables

COHORT_KEYS = ("condition_name", "treatment_name", "sample_type")
COVARIATES = ("subject_id", "response", "sex", "age", "project_id", "time")

RESPONSE_KNOWN = is_one_of("response", RESPONSES)
MALE_RESPONDER = "sex = 'M' AND response = 'yes'"
_RESPONSE_COUNT_EXPRS = {
    "responders": "count_if(response = 'yes')",
    "non_responders": "count_if(response = 'no')",
}


@dataclass(frozen=True)
class Cohort:
    """A cohort defined by condition, treatment and sample type. Names must match exactly."""

    condition: str = "melanoma"
    treatment: str = "quorvanib"
    sample_type: str = "PBMC"

    @property
    def subject_filter(self) -> str:
        """SQL predicate for the cohort's subjects. Requires the condition and treatment name columns."""
        return f"condition_name = {literal(self.condition)} AND treatment_name = {literal(self.treatment)}"

    @property
    def sample_filter(self) -> str:
        """SQL predicate for the cohort's sample type."""
        return f"sample_type = {literal(self.sample_type)}"


STUDY_COHORT = Cohort()


def with_dimension_names(
    df: DataFrame, tables: TrialTables, how: str = "inner"
) -> DataFrame:
    """Add ``condition_name`` and ``treatment_name``. Apply this last so that only the ids are shuffled."""
    return df.join(tables.conditions, "condition_id", how).join(
        tables.treatments, "treatment_id", how
    )


def get_sample_metadata(tables: TrialTables, cohort: Cohort | None = None) -> DataFrame:
    """Return samples with their ``time`` and subject columns, optionally filtered to ``cohort``."""
    subjects_df = _filter_cohort_subjects(tables, cohort) if cohort else tables.subjects
    return skew_join(
        _filter_cohort_samples(tables, cohort),
        subjects_df,
        ["subject_id"],
        spread_by="sample_id",
        known_hot_keys=tables.hot_subjects,
    )


def get_samples_with_counts(
    tables: TrialTables, cohort: Cohort | None = None
) -> DataFrame:
    """Join ``get_sample_metadata`` to the cell counts, dropping samples without counts."""
    return get_sample_metadata(tables, cohort).join(tables.cell_counts, "sample_id")


def get_sample_records(tables: TrialTables) -> DataFrame:
    """Return a denormalised record for each sample, with null counts if it has none."""
    subject_columns = [
        "subject_id",
        "project_id",
        "condition_id",
        "condition_name",
        "treatment_id",
        "treatment_name",
    ]
    records_df = with_dimension_names(
        with_counts(get_sample_metadata(tables), tables), tables
    )
    return records_df.selectExpr(
        "sample_id",
        *subject_columns,
        "age",
        "sex",
        "response",
        "sample_type",
        f"time AS {TIME}",
        *PANEL,
    )


def _filter_cohort_subjects(tables: TrialTables, cohort: Cohort) -> DataFrame:
    condition_df = tables.conditions.where(
        f"condition_name = {literal(cohort.condition)}"
    )
    treatment_df = tables.treatments.where(
        f"treatment_name = {literal(cohort.treatment)}"
    )
    return tables.subjects.join(condition_df, "condition_id", "left_semi").join(
        treatment_df, "treatment_id", "left_semi"
    )


def _filter_cohort_samples(tables: TrialTables, cohort: Cohort | None) -> DataFrame:
    samples_df = tables.samples.withColumnRenamed(TIME, "time")
    return samples_df.where(cohort.sample_filter) if cohort else samples_df


def response_cohort(tables: TrialTables, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Return ``sample``, covariates and counts for the cohort's samples that have counts and a known response."""
    return _select_response_cohort(get_samples_with_counts(tables, cohort), tables)


def _select_response_cohort(
    sample_counts_df: DataFrame, tables: TrialTables
) -> DataFrame:
    count_columns = (
        quoted(column) for column in tables.cell_counts.columns if column != "sample_id"
    )
    return sample_counts_df.where(RESPONSE_KNOWN).selectExpr(
        "sample_id AS sample", *COVARIATES, *count_columns
    )


class CohortSnapshot:
    """A materialized join of a cohort's samples, subjects and any counts, for reuse across report queries.

    Attributes:
        response_cohort: equivalent to the result of the ``response_cohort`` function.
        roster: samples with a known response, with or without counts.
        baseline: day 0 samples, left-joined to their counts as in ``with_counts``.
    """

    def __init__(self, tables: TrialTables, cohort: Cohort = STUDY_COHORT):
        metadata_df = get_sample_metadata(tables, cohort).select(
            "sample_id", *COVARIATES
        )
        samples_df = materialize(
            metadata_df.join(
                tables.cell_counts.selectExpr("*", "true AS _measured"),
                "sample_id",
                "left",
            )
        )
        self.response_cohort = _select_response_cohort(
            samples_df.where("_measured"), tables
        )
        self.roster = samples_df.where(RESPONSE_KNOWN)
        self.baseline = samples_df.where("time = 0")


def cohort_roster(tables: TrialTables, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Return the cohort's samples with a known response, whether or not they have counts."""
    samples_df = get_sample_metadata(tables, cohort).where(RESPONSE_KNOWN)
    return samples_df.selectExpr(
        "subject_id", "response", "sample_id", f"time AS {TIME}"
    )


def baseline_cohort(tables: TrialTables, cohort: Cohort = STUDY_COHORT) -> DataFrame:
    """Return the cohort's day 0 samples, including those without counts or a known response."""
    samples_df = get_sample_metadata(tables, cohort).where("time = 0")
    return samples_df.selectExpr(
        "subject_id", "project_id", "response", "sex", "sample_id"
    )


def decoded_subjects(tables: TrialTables) -> DataFrame:
    """Return all subjects, with condition and treatment ids replaced by their names."""
    return with_dimension_names(tables.subjects, tables).selectExpr(
        "subject_id",
        "project_id",
        "condition_name",
        "treatment_name",
        "response",
        "sex",
        "age",
    )


def get_subject_record(tables: TrialTables, subject_id: str) -> DataFrame:
    """Return a subject's details with a row per sample in time order: one row if it has no samples, none if unknown."""
    subject_filter = f"subject_id = {literal(subject_id)}"
    samples_df = tables.samples.where(subject_filter)
    sample_counts_df = samples_df.join(
        filter_by_keys(tables.cell_counts, samples_df.select("sample_id")),
        "sample_id",
        "left",
    )
    return (
        decoded_subjects(tables)
        .where(subject_filter)
        .join(sample_counts_df, "subject_id", "left")
        .orderBy(TIME, "sample_id")
    )


def get_subject_profiles(tables: TrialTables) -> DataFrame:
    """Return ``decoded_subjects`` with each subject's sample count and visit days, such as ``0,7,14``."""
    visits_df = (
        tables.samples.groupBy("subject_id", TIME)
        .count()
        .groupBy("subject_id")
        .agg(
            *aggregates(
                n_samples="sum(count)", days=f"sort_array(collect_list({TIME}))"
            )
        )
        .selectExpr(
            "subject_id",
            "n_samples",
            "concat_ws(',', CAST(days AS array<string>)) AS visit_days",
        )
    )
    return (
        decoded_subjects(tables)
        .join(visits_df, "subject_id", "left")
        .fillna({"n_samples": 0, "visit_days": ""})
    )


def _aggregate_roster_subjects(
    tables: TrialTables, cohort: Cohort, roster: DataFrame | None, **agg_exprs: str
) -> DataFrame:
    """Aggregate the roster's samples per subject. If ``roster`` is not given, aggregate before joining to subjects."""
    if roster is not None:
        return roster.groupBy("subject_id", "response").agg(*aggregates(**agg_exprs))
    per_subject_df = (
        _filter_cohort_samples(tables, cohort)
        .groupBy("subject_id")
        .agg(*aggregates(**agg_exprs))
    )
    return per_subject_df.join(
        _filter_cohort_subjects(tables, cohort).where(RESPONSE_KNOWN), "subject_id"
    )


def cohort_attrition(
    tables: TrialTables, cohort: Cohort = STUDY_COHORT, roster: DataFrame | None = None
) -> DataFrame:
    """Count subjects, samples and responses in the whole store (``all``) and in the roster (``cohort``)."""
    all_df = union_all(
        [
            tables.subjects.selectExpr("response", "1L AS subjects"),
            tables.samples.selectExpr("1L AS samples"),
        ]
    )
    cohort_df = _aggregate_roster_subjects(
        tables, cohort, roster, samples="count(*)"
    ).selectExpr("*", "1L AS subjects")
    agg_exprs = {
        "subjects": "count(subjects)",
        "samples": "coalesce(sum(samples), 0)",
        **_RESPONSE_COUNT_EXPRS,
    }
    return union_all(
        df.agg(*aggregates(stage=literal(stage), **agg_exprs))
        for stage, df in {"all": all_df, "cohort": cohort_df}.items()
    )


def summarise_time_points(
    tables: TrialTables, cohort: Cohort = STUDY_COHORT, roster: DataFrame | None = None
) -> DataFrame:
    """Count the roster's samples and subjects per visit day, numbering the days in order."""
    if roster is None:
        roster = get_sample_metadata(tables, cohort).where(RESPONSE_KNOWN)
    per_day_df = roster.groupBy("time").agg(
        *aggregates(samples="count(*)", subjects="count(DISTINCT subject_id)")
    )
    numbered_df, _ = add_row_number(per_day_df, ["time"], "position")
    return numbered_df.selectExpr("time", "position", "samples", "subjects")


def cluster_size_distribution(
    tables: TrialTables, cohort: Cohort = STUDY_COHORT, roster: DataFrame | None = None
) -> DataFrame:
    """Count the roster's subjects by their number of distinct visit days."""
    subjects_df = _aggregate_roster_subjects(
        tables, cohort, roster, visits="count(DISTINCT time)"
    )
    return subjects_df.groupBy("visits").agg(*aggregates(subjects="count(*)"))


def cohort_kpis(samples_df: DataFrame) -> DataFrame:
    """Return one row with the distinct subject, response, sample and project counts of a ``response_cohort``."""
    subjects_df = samples_df.groupBy("subject_id", "response", "project_id").count()
    return subjects_df.agg(
        *aggregates(
            subjects="count(*)",
            **_RESPONSE_COUNT_EXPRS,
            samples="coalesce(sum(count), 0)",
            projects="count(DISTINCT project_id)",
        )
    )


def count_by(
    df: DataFrame, group_column: str, value_column: str, alias: str
) -> DataFrame:
    """Count the non-null values of ``value_column`` per non-null ``group_column``, sorted by group."""
    counts_df = (
        df.where(f"{group_column} IS NOT NULL")
        .groupBy(group_column)
        .agg(*aggregates(**{alias: f"count({value_column})"}))
    )
    return counts_df.orderBy(group_column)


def count_subjects_by(samples_df: DataFrame, group_column: str) -> DataFrame:
    """Count distinct subjects per non-null ``group_column``, sorted by group."""
    return count_by(
        samples_df.select("subject_id", group_column).distinct(),
        group_column,
        "subject_id",
        "subject_count",
    )


def mean_count(samples_df: DataFrame, population: str = "b_cell") -> DataFrame:
    """Return one row with ``avg_<population>``: the mean of the non-null raw counts, to 2 decimal places."""
    return samples_df.agg(
        *aggregates(**{f"avg_{population}": exact_mean(quoted(population), 2)})
    )


def with_counts(samples_df: DataFrame, tables: TrialTables) -> DataFrame:
    """Add each sample's counts, which are null if it has none."""
    return samples_df.join(tables.cell_counts, "sample_id", "left")


def build_baseline_tables(
    baseline_df: DataFrame, baseline_counts_df: DataFrame
) -> dict[str, DataFrame]:
    """Build four named summary tables from a ``baseline_cohort`` and the same cohort ``with_counts``."""
    avg_b_cell_df = mean_count(baseline_counts_df.where(MALE_RESPONDER))
    return {
        "samples_by_project": count_by(
            baseline_df, "project_id", "sample_id", "sample_count"
        ),
        "subjects_by_response": count_subjects_by(baseline_df, "response"),
        "subjects_by_sex": count_subjects_by(baseline_df, "sex"),
        "avg_b_cell": avg_b_cell_df.selectExpr("'male_responders' AS subgroup", "*"),
    }


def baseline_summary(baseline_tables: dict[str, DataFrame]) -> DataFrame:
    """Union the results of ``build_baseline_tables`` into rows of ``metric``, ``level`` and ``value``."""
    return union_all(
        df.toDF("level", "value").selectExpr(
            f"{literal(metric)} AS metric", "level", "double(value) AS value"
        )
        for metric, df in baseline_tables.items()
    )


def baseline_summary_all_cohorts(tables: TrialTables) -> DataFrame:
    """Return baseline summary statistics per condition, treatment and sample type."""
    subjects_df = (
        get_sample_metadata(tables)
        .where("time = 0")
        .join(tables.cell_counts, "sample_id", "left")
        .groupBy(
            "subject_id",
            "sample_type",
            "condition_id",
            "treatment_id",
            "project_id",
            "response",
            "sex",
        )
        .agg(
            *aggregates(
                samples="count(*)",
                measured="count(b_cell)",
                b_cells="sum(CAST(b_cell AS decimal(20, 0)))",
            )
        )
    )
    male_responder_filter = f"FILTER (WHERE {MALE_RESPONDER})"
    b_cell_sum = f"CAST(sum(b_cells) {male_responder_filter} AS decimal(30, 0))"
    by_cohort = with_dimension_names(subjects_df, tables).groupBy(*COHORT_KEYS)
    return by_cohort.agg(
        *aggregates(
            samples="sum(samples)",
            subjects="count(*)",
            projects="count(DISTINCT project_id)",
            **_RESPONSE_COUNT_EXPRS,
            males="count_if(sex = 'M')",
            females="count_if(sex = 'F')",
            avg_b_cell=f"double(round(try_divide({b_cell_sum}, sum(measured) {male_responder_filter}), 2))",
        )
    )
