"""Streaming monitors over incoming rows. Results are independent of batch boundaries and arrival order.

Each ``track_*`` function starts a query that maintains a table and its checkpoint under ``output``.
The matching ``read_*`` function returns that table. Use a separate ``output`` for each query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions import aggregates, centred_sums, is_one_of
from cohortlens.operators.cohorts import RESPONSE_KNOWN, STUDY_COHORT, Cohort
from cohortlens.operators.composition import (
    as_percentages,
    unpivot_populations,
    relative_frequencies,
    without_failed_runs,
)
from cohortlens.operators.follow_up import (
    compute_baselines,
    change_from_baseline,
    get_first_follow_ups,
)
from cohortlens.operators.joins import filter_by_keys, union_all
from cohortlens.operators.summaries import pool_moments
from cohortlens.operators.validation import (
    PARSE_FAILURE_CONDITIONS,
    rule_violation_sql,
    measurements,
    parse_delivery,
)
from cohortlens.runtime import (
    broadcast_if_small,
    fits_broadcast_limit,
    materialize,
    materialize_with_size,
    new_scratch_path,
)
from cohortlens.schema import PANEL, PLANNED_VISITS, TIME
from cohortlens.sources.store import Store
from cohortlens.streaming.sink import (
    MicroBatch,
    Stage,
    read_current_rows,
    earliest_per_key,
    write_to_store,
)
from cohortlens.trial import TrialTables


def _start_monitor(
    stream: DataFrame,
    output: str,
    stage: Stage,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    return write_to_store(
        stream, output, f"{output}/_checkpoint", stage, mode, interval
    )


def _make_table_stage(table: str) -> Stage:
    return lambda batch: batch.store.stage({table: batch.rows})


def track_frequencies(
    stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each sample's relative frequencies, computed from its earliest row with five integer counts."""
    deduplicated = earliest_per_key(
        measurements(stream), "sample", {"row_idx": "row_idx"}, PANEL
    )
    return _start_monitor(
        relative_frequencies(deduplicated),
        output,
        _make_table_stage("frequencies"),
        interval,
    )


def read_frequencies(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per sample and population, with the ``row_idx`` of its source row."""
    df = read_current_rows(Store(spark, output), "frequencies", "sample")
    return df.select(
        "sample", "total_count", "population", "count", "percentage", "row_idx"
    )


def track_time_trend(
    stream: DataFrame,
    output: str,
    cohort: Cohort = STUDY_COHORT,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the mean percentage and its standard error per population, response and day.

    Rows are filtered on their own fields and deduplicated by sample. Each batch adds its samples to running
    centred sums and retracts the previous values of the few samples for which it contains an earlier row.
    """
    cohort_df = measurements(stream).where(
        f"{cohort.subject_filter} AND {cohort.sample_filter} AND {RESPONSE_KNOWN}"
    )
    percentages = without_failed_runs(as_percentages(cohort_df)).where("time >= 0")
    percentages = percentages.selectExpr("*", "response = 'yes' AS responded")
    deduplicated = earliest_per_key(
        percentages, "sample", {"row_idx": "row_idx"}, ["responded", "time", *PANEL]
    )
    return _start_monitor(deduplicated, output, _stage_trend, interval)


def _stage_trend(batch: MicroBatch) -> dict[str, DataFrame]:
    def compute_moments(samples: DataFrame, sign: int = 1) -> DataFrame:
        daily = samples.groupBy("responded", "time").agg(
            *aggregates(**{name: centred_sums(name) for name in PANEL})
        )
        return unpivot_populations(daily, value="sums").selectExpr(
            "population",
            "if(responded, 'yes', 'no') AS response",
            "time",
            f"{sign} * sums.count AS count",
            "sums.mean",
            f"{sign} * sums.squares AS squares",
        )

    store = batch.store
    group_cols = ["population", "response", "time"]
    staged = store.stage({"counted_samples": batch.rows})
    incoming = staged["counted_samples"]
    moments = [
        compute_moments(incoming),
        *([store.read_latest("time_trend")] if store.has("time_trend") else []),
    ]
    if (
        store.has("time_trend")
        and not (updated_keys := incoming.where("replaces").select("sample")).isEmpty()
    ):
        existing = read_current_rows(store, "counted_samples", "sample")
        moments.append(
            materialize(
                compute_moments(
                    filter_by_keys(existing, updated_keys).join(
                        updated_keys, "sample", "left_semi"
                    ),
                    -1,
                )
            )
        )
        # Retracting an outlier can cause catastrophic cancellation in the variance. If so, recompute from the samples.
        pooled = pool_moments(union_all(moments), group_cols, gross="sum(abs(squares))")
        if not pooled.where("count > 1 AND squares < 1e-4 * gross").isEmpty():
            moments[1:] = [
                compute_moments(existing.join(updated_keys, "sample", "left_anti"))
            ]
    trend = pool_moments(union_all(moments), group_cols).selectExpr(
        "*", "std / sqrt(count) AS sem"
    )
    return staged | store.stage({"time_trend": trend})


def read_time_trend(spark: SparkSession, output: str) -> DataFrame:
    """Return the time trend as of the last committed batch."""
    trend = Store(spark, output).read_latest("time_trend")
    return trend.select("population", "response", "time", "mean", "std", "count", "sem")


def track_intake_quality(
    stream: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count rows, parse failures and rule violations per UTC export day and project, including all late data."""
    counts = (
        parse_delivery(stream.where("exported_at IS NOT NULL"))
        .selectExpr(
            "date_from_unix_date(int(floor(unix_seconds(exported_at) / 86400))) AS export_day",
            "project",
            " OR ".join(
                f"({condition})" for condition in PARSE_FAILURE_CONDITIONS.values()
            )
            + " AS unparsed",
            f"{rule_violation_sql()} AS violating",
        )
        .groupBy("export_day", "project")
        .agg(
            *aggregates(
                n_rows="count(*)",
                unparsed_rows="count_if(unparsed)",
                violating_rows="count_if(violating)",
                clean_rows="count_if(NOT unparsed AND NOT violating)",
            )
        )
    )
    return _start_monitor(
        counts, output, _make_table_stage("intake_quality"), interval, mode="complete"
    )


def read_intake_quality(spark: SparkSession, output: str) -> DataFrame:
    """Return the data quality counts as of the last committed batch."""
    return Store(spark, output).read_latest("intake_quality")


def track_visit_completion(
    stream: DataFrame,
    output: str,
    cohort: Cohort = STUDY_COHORT,
    interval: str | None = None,
) -> StreamingQuery:
    """Track, per subject, the first row of each planned visit and the row that completed the visit schedule.

    Only the cohort's sample type filter is applied.
    """
    visits = parse_delivery(stream).where(
        f"{cohort.sample_filter} AND {is_one_of(f'{TIME}_int', PLANNED_VISITS)}"
    )
    visit_exprs = {
        f"day{day}_row_idx": f"if({TIME}_int = {day}, row_idx, NULL)"
        for day in PLANNED_VISITS
    }
    progress = (
        earliest_per_key(visits, "subject", visit_exprs)
        .selectExpr(
            "*",
            " + ".join(f"bigint({column} IS NOT NULL)" for column in visit_exprs)
            + " AS visits",
        )
        .selectExpr(
            "*",
            f"if(visits = {len(visit_exprs)}, greatest({', '.join(visit_exprs)}), NULL) AS completed_row_idx",
        )
    )
    return _start_monitor(
        progress, output, _make_table_stage("visit_completion"), interval
    )


def read_visit_completion(spark: SparkSession, output: str) -> DataFrame:
    """Return the current visit completion record for each subject."""
    return read_current_rows(Store(spark, output), "visit_completion", "subject")


def track_change_from_baseline(
    stream: DataFrame, output: str, tables: TrialTables, interval: str | None = None
) -> StreamingQuery:
    """Compare each new follow-up sample with its subject's baseline in ``tables``.

    The join key (subject) can be skewed, and Spark optimizes skewed joins only in batch plans. The join
    therefore runs inside each micro-batch, and the output table serves as the deduplication state.
    """
    stored_baselines, metrics = materialize_with_size(compute_baselines(tables))
    if not fits_broadcast_limit(metrics["size"]):
        bucketed_store = Store(
            stream.sparkSession, new_scratch_path(stream.sparkSession, "baselines")
        )
        bucketed_store.replace(
            {"baselines": stored_baselines}, keys={"baselines": "subject"}
        )
        stored_baselines = bucketed_store.read_latest("baselines")

    def stage_changes(batch: MicroBatch) -> dict[str, DataFrame]:
        batch_df = batch.rows.fillna("", ["subject", "sample"])
        if fits_broadcast_limit(metrics["size"]):
            lookup = broadcast_if_small(stored_baselines, metrics["size"])
        else:
            lookup = filter_by_keys(stored_baselines, batch_df.select("subject"))
        follow_ups = get_first_follow_ups(batch_df, lookup, tables)
        if batch.store.has("changes"):
            existing = filter_by_keys(
                batch.store.read("changes"), batch_df.select("sample")
            )
            first_seen = existing.groupBy("sample").agg(
                *aggregates(seen_at="min(row_idx)")
            )
            follow_ups = follow_ups.join(first_seen, "sample", "left").where(
                "(seen_at <= row_idx) IS NOT TRUE"
            )
            follow_ups = follow_ups.selectExpr(
                "* EXCEPT (seen_at)", "seen_at IS NOT NULL AS replaces"
            )
        else:
            follow_ups = follow_ups.selectExpr("*", "false AS replaces")
        return batch.store.stage(
            {"changes": change_from_baseline(follow_ups)}, keys={"changes": "sample"}
        )

    return _start_monitor(stream, output, stage_changes, interval, mode="append")


def read_change_from_baseline(spark: SparkSession, output: str) -> DataFrame:
    """Return the change from baseline for each follow-up sample and population."""
    return read_current_rows(Store(spark, output), "changes", "sample").drop("row_idx")
