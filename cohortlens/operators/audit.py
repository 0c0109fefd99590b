"""Data quality checks for a stored trial. Parquet enforces no primary or foreign keys, so these queries check them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortlens.functions import (
    aggregates,
    constant_rows,
    is_one_of,
    literal,
    percent_of,
    round_half_even,
    stacked,
    total_of,
)
from cohortlens.operators.joins import skew_join, union_all
from cohortlens.schema import PANEL, PLANNED_VISITS, TIME
from cohortlens.trial import TrialTables

# (child table, foreign key column, parent table). The parent's key column has the same name.
FOREIGN_KEYS = (
    ("subjects", "project_id", "projects"),
    ("subjects", "condition_id", "conditions"),
    ("subjects", "treatment_id", "treatments"),
    ("samples", "subject_id", "subjects"),
    ("cell_counts", "sample_id", "samples"),
    ("panel_counts", "sample_id", "samples"),
)

SHARE_TOLERANCE = 0.01


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_all(
        df.selectExpr(f"{literal(table)} AS table_name", "count(*) AS row_count")
        for table, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact distinct count for every column of each table."""
    columns = [(table, column) for table, df in tables.items() for column in df.columns]

    def build_unpivot_row(table: str, column: str, dtype: str) -> list[str]:
        """Return SQL for a column's index and value. Bigints use a separate field to avoid a cast to string."""
        value_exprs = (
            [column, "NULL"] if dtype == "bigint" else ["NULL", f"string({column})"]
        )
        return [literal(columns.index((table, column))), *value_exprs]

    values_df = union_all(
        df.selectExpr(
            stacked(
                ["place", "number", "text"],
                (build_unpivot_row(table, *column) for column in df.dtypes),
            )
        )
        for table, df in tables.items()
    )
    is_null = "(number IS NULL AND text IS NULL)"
    agg_exprs = aggregates(
        row_count="sum(count)",
        null_count=f"sum(if({is_null}, count, 0))",
        distinct_count=f"count_if(NOT {is_null})",
    )
    profile_df = (
        values_df.groupBy("place", "number", "text")
        .count()
        .groupBy("place")
        .agg(*agg_exprs)
    )
    table_names, column_names = zip(*columns)
    names_df = constant_rows(
        values_df.sparkSession,
        place=range(len(columns)),
        table_name=table_names,
        column_name=column_names,
    )
    return names_df.join(profile_df, "place", "left").drop("place").fillna(0)


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return child rows without a parent: the ``relation``, the unmatched ``key`` and the full ``row`` as JSON."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        child_df = tables[child]
        orphans_df = skew_join(
            child_df,
            tables[parent].select(column),
            [column],
            "left_anti",
            spread_by=child_df.columns[0],
        )
        return orphans_df.selectExpr(
            f"'{child}.{column}' AS relation",
            f"string({column}) AS key",
            "to_json(struct(*)) AS row",
        )

    return union_all(
        find_orphans(child, column, parent)
        for child, column, parent in FOREIGN_KEYS
        if child in tables
    )


def summarise_orphan_rows(
    tables: Mapping[str, DataFrame], orphans_df: DataFrame
) -> DataFrame:
    """Count the child rows, orphan rows and distinct orphan keys for each foreign key relation."""
    child_counts = [
        tables[child].selectExpr(f"'{child}.{column}' AS relation", "count(*) AS rows")
        for child, column, _ in FOREIGN_KEYS
        if child in tables
    ]
    return (
        union_all(
            [*child_counts, orphans_df.selectExpr("relation", "true AS orphan", "key")]
        )
        .groupBy("relation")
        .agg(
            *aggregates(
                child_rows="sum(rows)",
                orphan_rows="count(orphan)",
                orphan_keys="count(DISTINCT key)",
            )
        )
    )


def integrity_audit(tables: TrialTables) -> DataFrame:
    """Run six integrity checks and return the ``checked`` and ``violations`` counts for each."""

    def evaluate_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
        result_structs = ", ".join(
            f"struct('{name}' AS check_name, {checked} AS checked, {violations} AS violations)"
            for name, (checked, violations) in checks.items()
        )
        return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
            "inline(results)"
        )

    def build_uniqueness_check(key: str) -> tuple[str, str]:
        return "count(*)", f"count(*) - count(DISTINCT {key})"

    percentage_sum = " + ".join(
        round_half_even(percent_of(population, "total")) for population in PANEL
    )
    sum_check_df = tables.cell_counts.selectExpr(
        "*", f"{total_of(PANEL)} AS total"
    ).selectExpr(
        "sample_id",
        f"(abs({percentage_sum} - 100) < {literal(SHARE_TOLERANCE)}) IS TRUE AS adds_up",
    )
    # The audit cannot assume unique keys, so aggregate to one row per join key before joining.
    sum_check_df = sum_check_df.groupBy("sample_id").agg(
        *aggregates(adds_up="min(adds_up)")
    )
    visit_check_df = (
        tables.samples.where(is_one_of(TIME, PLANNED_VISITS))
        .groupBy("subject_id")
        .agg(
            *aggregates(
                complete=" AND ".join(f"max({TIME} = {day})" for day in PLANNED_VISITS)
            )
        )
    )
    return union_all(
        [
            evaluate_checks(
                tables.samples.join(sum_check_df, "sample_id", "left"),
                shares_sum_to_100=("count(adds_up)", "count_if(NOT adds_up)"),
                sample_has_counts=("count(*)", "count_if(adds_up IS NULL)"),
                unique_samples=build_uniqueness_check("sample_id"),
            ),
            evaluate_checks(
                tables.subjects.join(visit_check_df, "subject_id", "left"),
                planned_visits=("count(*)", "count_if(complete IS NOT TRUE)"),
                unique_subjects=build_uniqueness_check("subject_id"),
            ),
            evaluate_checks(
                tables.cell_counts,
                unique_cell_counts=build_uniqueness_check("sample_id"),
            ),
        ]
    )
