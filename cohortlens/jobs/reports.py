"""Jobs that analyse a trial store. Each writes its tables under ``output``, replacing previous versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens.jobs.ingest import rebuild_store
from cohortlens.jobs.outcome import Outcome
from cohortlens.operators import cohorts, comparison, composition, summaries
from cohortlens.operators.browsing import PREVIEW_ROWS
from cohortlens.operators.cohorts import STUDY_COHORT, Cohort
from cohortlens.runtime import run_concurrently, materialize
from cohortlens.schema import MIDPOINT_DAY
from cohortlens.sources.editions import get_current_version_path, new_edition
from cohortlens.sources.files import Location
from cohortlens.sources.tables import TrialTables, open_trial, write_table, write_tables


def frequency_report(spark: SparkSession, store: str, output: str) -> Outcome:
    """Write every sample's relative frequencies and their histogram."""
    frequencies_df = _write_frequencies(open_trial(spark, store), output)
    row_count, preview_rows = run_concurrently(
        spark,
        frequencies_df.count,
        frequencies_df.orderBy("sample", summaries.panel_sort_key())
        .limit(PREVIEW_ROWS)
        .collect,
    )
    preview_lines = [
        "\t".join(map(str, row)) for row in [frequencies_df.columns, *preview_rows]
    ]
    return Outcome(
        frequencies_df, [f"frequency_report: {row_count} rows", *preview_lines]
    )


def _write_frequencies(tables: TrialTables, output: str) -> DataFrame:
    frequencies_df = composition.relative_frequencies(
        composition.get_sample_counts(tables)
    )
    written_df = write_table(frequencies_df, output, "frequency_report")
    write_table(summaries.density_histogram(written_df), output, "density_histogram")
    return written_df


def baseline_report(
    spark: SparkSession, store: str, output: str, cohort: Cohort = STUDY_COHORT
) -> Outcome:
    """Write the cohort's baseline counts by project, response and sex, and the mean B cell count of male responders."""
    tables = open_trial(spark, store)
    baseline_df = materialize(cohorts.baseline_cohort(tables, cohort))
    baseline_tables = cohorts.build_baseline_tables(
        baseline_df, cohorts.with_counts(baseline_df, tables)
    )
    return Outcome(
        cohorts.baseline_summary(write_tables(spark, output, baseline_tables))
    )


def responder_report(
    spark: SparkSession, store: str, output: str, cohort: Cohort = STUDY_COHORT
) -> Outcome:
    """Compare responders with non-responders and write the results and underlying data."""
    percentages_df = materialize(
        composition.cohort_percentages(open_trial(spark, store), cohort)
    )
    tables = {
        "compare_responders": lambda: comparison.compare_responders(
            comparison.fit_full_model(percentages_df)
        ),
        "cohort_percentages": lambda: composition.unpivot_populations(percentages_df),
        "descriptive_summary": lambda: summaries.descriptive_summary(percentages_df),
    }
    written_tables, _ = run_concurrently(
        spark,
        lambda: write_tables(spark, output, tables),
        lambda: _write_box_plots(percentages_df, output, ["all"]),
    )
    results_df = written_tables["compare_responders"]
    return Outcome(results_df, _format_conclusions(results_df.collect()))


def _write_box_plots(
    percentages_df: DataFrame, output: str, scopes: Sequence[str]
) -> dict[str, DataFrame]:
    plots = summaries.BoxPlots(percentages_df, scopes)
    return write_tables(
        percentages_df.sparkSession,
        output,
        {"box_summary": plots.summary, "box_outliers": plots.outliers},
    )


def _format_conclusions(results: Sequence[Row]) -> list[str]:
    """Format the significant findings, then each population's effect direction at the midpoint, as report lines."""
    lines = []
    for term, suffix in comparison.COLUMN_SUFFIXES.items():
        findings = [
            f"{row.population}: significant {term} difference, "
            f"coefficient {row[f'coef_{suffix}']:+.3f}, adjusted p {row[f'p_adj_{suffix}']:.3f}"
            for row in results
            if row[f"sig_{suffix}"]
        ]
        lines += findings or [
            f"no significant {term} difference after false-discovery control"
        ]
    for row in results:
        effect = row[f"coef_at_day{MIDPOINT_DAY}"]
        conclusion = (
            "no estimate"
            if effect is None
            else f"responders {'higher' if effect > 0 else 'lower'} ({effect:+.3f} points)"
        )
        lines.append(f"{row.population} on day {MIDPOINT_DAY}: {conclusion}")
    return lines


def refresh_dashboard(
    spark: SparkSession, store: str, output: str, cohort: Cohort = STUDY_COHORT
) -> Outcome:
    """Publish all dashboard datasets from a single snapshot of the store and return the overview.

    The datasets form one version under ``output``, which replaces the previous one only after all are written.
    """
    trial = open_trial(spark, store)
    with new_edition(spark, output) as version_path:
        overview_df = _write_dashboard(trial, version_path, cohort)
    return Outcome(overview_df, [f"published {version_path}"])


def read_dashboard(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the datasets from the last completed refresh, keyed by name."""
    version_path = get_current_version_path(spark, output)
    if version_path is None:
        raise FileNotFoundError(f"no published dashboard at {output}")
    return {
        table: spark.read.parquet(f"{version_path}/{table}")
        for table in Location(spark, version_path).subfolders()
    }


def _write_dashboard(trial: TrialTables, output: str, cohort: Cohort) -> DataFrame:
    spark = trial.samples.sparkSession

    def write_cohort_tables() -> DataFrame:
        snapshot = cohorts.CohortSnapshot(trial, cohort)
        percentages_df = composition.as_percentages(snapshot.response_cohort)

        def build_overview() -> DataFrame:
            box_summary_df = _write_box_plots(
                percentages_df, output, list(summaries.SCOPES)
            )["box_summary"]
            medians_df = summaries.median_overview(
                percentages_df, quartiles=box_summary_df.where("scope = 'all'")
            )
            return summaries.dashboard_overview(
                cohorts.cohort_kpis(percentages_df), medians_df
            )

        def build_results() -> DataFrame:
            return comparison.results_display(
                comparison.compare_responders(comparison.fit_full_model(percentages_df))
            )

        tables = {
            "overview": build_overview,
            "results_display": build_results,
            "time_trend": lambda: summaries.time_trend(percentages_df),
            "baseline_summary": cohorts.baseline_summary(
                cohorts.build_baseline_tables(snapshot.baseline, snapshot.baseline)
            ),
        }
        return write_tables(spark, output, tables)["overview"]

    overview_df, _ = run_concurrently(
        spark, write_cohort_tables, lambda: _write_frequencies(trial, output)
    )
    return overview_df


def run_study(
    spark: SparkSession,
    delivery: str,
    store: str,
    output: str,
    cohort: Cohort = STUDY_COHORT,
    delivery_format: str = "parquet",
    allow_empty: bool = False,
) -> Outcome:
    """Rebuild the store from a raw delivery, then write the frequency, baseline and responder reports."""
    load_result = rebuild_store(spark, delivery, store, delivery_format, allow_empty)
    frequency_result, _, responder_result = run_concurrently(
        spark,
        lambda: frequency_report(spark, store, output),
        lambda: write_table(
            baseline_report(spark, store, output, cohort).result,
            output,
            "baseline_summary",
        ),
        lambda: responder_report(spark, store, output, cohort),
    )
    return Outcome(
        responder_result.result,
        [*load_result.report, *frequency_result.report, *responder_result.report],
    )
