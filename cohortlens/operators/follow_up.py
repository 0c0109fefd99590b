"""Compare incoming follow-up samples with their subjects' stored baselines."""

from pyspark.sql import DataFrame

from cohortlens.functions import aggregates, literal, stacked
from cohortlens.operators.composition import as_percentages, without_failed_runs
from cohortlens.operators.joins import skew_join, filter_by_keys
from cohortlens.operators.validation import measurements
from cohortlens.schema import PANEL, TIME
from cohortlens.trial import TrialTables

_BASELINE_COLUMNS = {population: f"{population}_baseline" for population in PANEL}
_SERIES_KEY = ["subject", "sample_type"]


def compute_baselines(tables: TrialTables) -> DataFrame:
    """Return each population's mean day-0 percentage per ``subject`` and ``sample_type``."""
    return (
        as_percentages(
            tables.samples.where(f"{TIME} = 0").join(tables.cell_counts, "sample_id")
        )
        .transform(without_failed_runs)
        .withColumnRenamed("subject_id", "subject")
        .groupBy(*_SERIES_KEY)
        .agg(
            *aggregates(
                **{
                    column: f"avg({population})"
                    for population, column in _BASELINE_COLUMNS.items()
                }
            )
        )
    )


def get_first_follow_ups(
    batch: DataFrame, subject_baselines: DataFrame, tables: TrialTables
) -> DataFrame:
    """Return the first valid measurement after day 0 that has a baseline, for each sample not already stored."""
    # Join before parsing, because most rows belong to subjects without a stored baseline.
    joined = skew_join(
        batch.fillna("", _SERIES_KEY),
        subject_baselines,
        _SERIES_KEY,
        spread_by="row_idx",
    )
    existing_samples = filter_by_keys(
        tables.samples, batch.selectExpr("coalesce(sample, '') AS sample_id")
    )
    struct_fields = ", ".join(
        [*_SERIES_KEY, "time", "row_idx", *PANEL, *_BASELINE_COLUMNS.values()]
    )
    return (
        without_failed_runs(as_percentages(measurements(joined)))
        .where("time > 0")
        .groupBy("sample")
        .agg(*aggregates(winner=f"min_by(struct({struct_fields}), row_idx)"))
        .join(existing_samples.selectExpr("sample_id AS sample"), "sample", "left_anti")
        .selectExpr("sample", "winner.*")
    )


def change_from_baseline(follow_ups: DataFrame) -> DataFrame:
    """Unpivot ``get_first_follow_ups`` output by population into ``percentage``, ``baseline_pct`` and ``change``."""
    value_columns = [*PANEL, *_BASELINE_COLUMNS.values()]
    rows = (
        [literal(name), name, baseline, f"{name} - {baseline}"]
        for name, baseline in _BASELINE_COLUMNS.items()
    )
    return follow_ups.selectExpr(
        *(column for column in follow_ups.columns if column not in value_columns),
        stacked(["population", "percentage", "baseline_pct", "change"], rows),
    )
