"""Conversion of raw cell counts to per-sample population percentages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions import (
    aggregates,
    all_present,
    is_one_of,
    literal,
    percent_of,
    quoted,
    round_half_even,
    stacked,
    total_of,
)
from cohortlens.operators.cohorts import (
    STUDY_COHORT,
    Cohort,
    get_samples_with_counts,
    response_cohort,
)
from cohortlens.schema import PANEL, TIME
from cohortlens.trial import TrialTables


def get_sample_counts(tables: TrialTables) -> DataFrame:
    """Return ``sample`` and its counts for every stored sample that has counts."""
    return tables.cell_counts.join(
        tables.samples, "sample_id", "left_semi"
    ).withColumnRenamed("sample_id", "sample")


def with_total_count(counts_df: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Add ``total_count``, the sum of the panel's columns."""
    return counts_df.selectExpr(
        "*", f"{total_of([quoted(name) for name in panel])} AS total_count"
    )


def with_percentage_columns(
    counts_df: DataFrame, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Add ``total_count`` and one ``<population>_pct`` column per population."""
    pct_exprs = (
        f"{percent_of(quoted(name), 'total_count')} AS {quoted(f'{name}_pct')}"
        for name in panel
    )
    return with_total_count(counts_df, panel).selectExpr("*", *pct_exprs)


def as_percentages(counts_df: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Replace each count with its unrounded percentage of the sample total; a total of 0 gives nulls."""
    pct_exprs = {
        name: f"{percent_of(quoted(name), 'total_count')} AS {quoted(name)}"
        for name in panel
    }
    return with_total_count(counts_df, panel).selectExpr(
        *(pct_exprs.get(name, quoted(name)) for name in counts_df.columns)
    )


def without_failed_runs(shares: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Drop ``as_percentages`` rows with null percentages. A sample has all or none, so checking one column suffices."""
    return shares.where(f"{quoted(panel[0])} IS NOT NULL")


def unpivot_populations(
    wide_df: DataFrame, panel: Sequence[str] = PANEL, value: str = "percentage"
) -> DataFrame:
    """Unpivot the panel's columns into rows of ``population`` and ``value``, keeping nulls."""
    id_columns = [quoted(name) for name in wide_df.columns if name not in panel]
    return wide_df.unpivot(id_columns, list(map(quoted, panel)), "population", value)


def relative_frequencies(
    counts_df: DataFrame, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Return ``total_count``, ``count`` and ``percentage`` (to 4 decimal places) per sample and population."""
    long_df = unpivot_populations(with_total_count(counts_df, panel), panel, "count")
    return long_df.selectExpr(
        "*", f"{round_half_even(percent_of('count', 'total_count'))} AS percentage"
    )


def cohort_percentages(
    tables: TrialTables, cohort: Cohort = STUDY_COHORT, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Return the response cohort with counts converted to percentages, as input for summaries and models."""
    return as_percentages(response_cohort(tables, cohort), panel)


def filter_measurements(
    long_df: DataFrame, **allowed_values: Sequence[str | int]
) -> DataFrame:
    """Filter to rows where each named column has one of its allowed values, as in ``time=[0, 7]``."""
    for column, values in allowed_values.items():
        long_df = long_df.where(
            is_one_of(quoted(column), values) if values else "false"
        )
    return long_df


def build_visit_profiles(
    tables: TrialTables,
    days: Sequence[int],
    cohort: Cohort = STUDY_COHORT,
    panel: Sequence[str] = PANEL,
) -> DataFrame:
    """Return ``subject_id``, ``response`` and a mean percentage ``<population>_day<n>`` for each of ``days``.

    Only subjects with a usable sample on every requested day are included; their response may be null.
    """
    mean_exprs = {
        profile_column_name(
            population, day
        ): f"avg({quoted(population)}) FILTER (WHERE time = {day})"
        for day in days
        for population in panel
    }
    percentages_df = as_percentages(
        get_samples_with_counts(tables, cohort).where(is_one_of("time", days)), panel
    )
    return (
        percentages_df.groupBy("subject_id", "response")
        .agg(*aggregates(**mean_exprs))
        .where(all_present(mean_exprs))
    )


def profile_column_name(population: str, day: int) -> str:
    """Return the ``build_visit_profiles`` column name for a population and day."""
    return f"{population}_day{day}"


def subject_time_series(tables: TrialTables, panel: Sequence[str] = PANEL) -> DataFrame:
    """Return mean percentages per subject, sample type and day, with the change from day 0 and the previous visit.

    Samples are averaged per day first, so each window partition has one row per day rather than per sample.
    """
    samples_df = tables.samples.withColumnRenamed(TIME, "time").join(
        tables.cell_counts, "sample_id"
    )
    visits_df = (
        without_failed_runs(as_percentages(samples_df, panel), panel)
        .groupBy("subject_id", "sample_type", "time")
        .agg(
            *aggregates(
                n_samples="count(*)", **{name: f"avg({quoted(name)})" for name in panel}
            )
        )
    )
    window_spec = "PARTITION BY subject_id, sample_type ORDER BY time"
    cumulative_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    windowed_df = visits_df.selectExpr(
        "*",
        f"first(time) OVER ({cumulative_window}) = 0 AS has_baseline",
        *(
            f"first({quoted(name)}) OVER ({cumulative_window}) AS {quoted(f'{name}_first')}"
            for name in panel
        ),
        *(
            f"lag({quoted(name)}) OVER ({window_spec}) AS {quoted(f'{name}_previous')}"
            for name in panel
        ),
    )
    metric_columns = ["mean_pct", "change_from_baseline", "change_from_previous"]

    def build_population_row(name: str) -> list[str]:
        mean, first, previous = (
            quoted(name + suffix) for suffix in ("", "_first", "_previous")
        )
        return [
            literal(name),
            mean,
            f"if(has_baseline, {mean} - {first}, NULL)",
            f"{mean} - {previous}",
        ]

    long_df = windowed_df.selectExpr(
        "*", stacked(["population", *metric_columns], map(build_population_row, panel))
    )
    return long_df.selectExpr(
        "subject_id", "sample_type", "population", "time", "n_samples", *metric_columns
    )
