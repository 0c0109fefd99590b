"""Raw delivery validation: parsing, value constraints, and conflicts that a load would resolve silently."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortlens.functions import (
    aggregates,
    constant_rows,
    is_one_of,
    literal,
    stacked,
    to_integer,
)
from cohortlens.operators.joins import find_hot_key_hashes, skew_join
from cohortlens.runtime import materialize, materialize_lookup
from cohortlens.schema import (
    DELIVERY_FIELDS,
    INTEGER_FIELDS,
    MAX_AGE,
    MIN_AGE,
    PANEL,
    RESPONSES,
    SAMPLE_TYPES,
    SEXES,
    SUBJECT_FIELDS,
    TIME,
)
from cohortlens.trial import TrialTables


class ValidationRule(NamedTuple):
    """A value constraint of the store. ``broken`` is a never-null SQL predicate on ``parse_delivery`` output."""

    field: str
    name: str
    broken: str


VALIDATION_RULES = (
    ValidationRule(
        "age", "range", f"(age_int NOT BETWEEN {MIN_AGE} AND {MAX_AGE}) IS TRUE"
    ),
    ValidationRule("sex", "allowed", f"NOT {is_one_of('sex', ('', *SEXES))}"),
    ValidationRule(
        "response", "allowed", f"NOT {is_one_of('response', ('', *RESPONSES))}"
    ),
    ValidationRule(
        "sample_type", "allowed", f"NOT {is_one_of('sample_type', SAMPLE_TYPES)}"
    ),
    ValidationRule(TIME, "range", f"({TIME}_int < 0) IS TRUE"),
    *(
        ValidationRule(field, "required", f"{field}_int IS NULL")
        for field in (TIME, *PANEL)
    ),
)

# Parse failure predicate for each integer field, evaluated on ``parse_delivery`` output. Only age may be empty.
PARSE_FAILURE_CONDITIONS = {
    field: "age_int IS NULL AND age != ''" if field == "age" else f"{field}_int IS NULL"
    for field in INTEGER_FIELDS
}

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def rule_violation_sql(*fields: str) -> str:
    """Build a SQL predicate matching parsed rows that violate a rule on any of ``fields`` (default: all fields)."""
    return (
        "("
        + " OR ".join(
            f"({rule.broken})"
            for rule in VALIDATION_RULES
            if not fields or rule.field in fields
        )
        + ")"
    )


def parse_delivery(delivery: DataFrame) -> DataFrame:
    """Replace null delivery fields with ``''`` and add a parsed ``<field>_int`` column for each integer field."""
    coalesce_exprs = (
        f"coalesce({name}, '') AS {name}" if name in DELIVERY_FIELDS else name
        for name in delivery.columns
    )
    integer_exprs = (f"{to_integer(field)} AS {field}_int" for field in INTEGER_FIELDS)
    return delivery.selectExpr(*coalesce_exprs).selectExpr("*", *integer_exprs)


def measurements(delivery: DataFrame) -> DataFrame:
    """Return the parsed rows whose five counts are all integers, with columns renamed to match the analysis tables."""
    return (
        parse_delivery(delivery)
        .where(f"NOT {rule_violation_sql(*PANEL)}")
        .selectExpr(
            *(
                f"{name}_int AS {name}" if name in INTEGER_FIELDS else name
                for name in delivery.columns
            )
        )
        .withColumnsRenamed(
            {"condition": "condition_name", "treatment": "treatment_name", TIME: "time"}
        )
    )


def parse_rows(delivery: DataFrame) -> DataFrame:
    """Return typed rows with a ``bad_fields`` column listing the integer fields that failed to parse."""
    parsed_exprs = {field: f"{field}_int" for field in INTEGER_FIELDS}
    parsed_exprs |= {field: f"nullif({field}, '')" for field in ("sex", "response")}
    failures_sql = ", ".join(
        f"if({condition}, {literal(field)}, NULL)"
        for field, condition in PARSE_FAILURE_CONDITIONS.items()
    )
    return parse_delivery(delivery).selectExpr(
        "row_idx",
        *(f"{parsed_exprs.get(field, field)} AS {field}" for field in DELIVERY_FIELDS),
        f"concat_ws(',', {failures_sql}) AS bad_fields",
    )


def broken_rules(delivery: DataFrame) -> DataFrame:
    """Return one row per validation rule violation, with the field, rule name and raw value."""
    rule_exprs = (
        [literal(rule.field), literal(rule.name), rule.field, rule.broken]
        for rule in VALIDATION_RULES
    )
    return (
        parse_delivery(delivery)
        .where(rule_violation_sql())
        .selectExpr(
            "row_idx", stacked(["field", "rule", "value", "broken"], rule_exprs)
        )
        .where("broken")
        .drop("broken")
    )


def find_subject_conflicts(delivery: DataFrame) -> DataFrame:
    """Return the subject-level fields whose raw values differ between rows of the same subject."""
    by_variant = parse_delivery(delivery).groupBy("subject", *SUBJECT_FIELDS)
    variants = materialize(
        by_variant.agg(*aggregates(rows="count(*)", first_row="min(row_idx)"))
    )
    # Nearly every subject has a single combination of values, so only unpivot the subjects that have several.
    conflicting_subjects = materialize_lookup(
        variants.groupBy("subject").count().where("count > 1").select("subject")
    )
    unpivot_expr = stacked(
        ["field", "value"], ([literal(field), field] for field in SUBJECT_FIELDS)
    )
    value_counts = materialize(
        skew_join(
            variants,
            conflicting_subjects,
            ["subject"],
            "left_semi",
            spread_by="first_row",
        )
        .selectExpr("subject", "rows", "first_row", unpivot_expr)
        .groupBy("subject", "field", "value")
        .agg(*aggregates(rows="sum(rows)", first_row="min(first_row)"))
    )
    field_totals = value_counts.groupBy("subject", "field").agg(
        *aggregates(n_values="count(*)", all_rows="sum(rows)")
    )
    # Spark also applies the row_number limit before the shuffle, so a hot subject does not skew one partition.
    first_two_values = (
        value_counts.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY subject, field ORDER BY first_row) AS place",
        )
        .where("place <= 2")
        .groupBy("subject", "field")
        .agg(
            *aggregates(
                first="min_by(struct(value, rows), place)", second_row="max(first_row)"
            )
        )
    )
    return first_two_values.join(
        field_totals.where("n_values > 1"), ["subject", "field"]
    ).selectExpr(
        "subject",
        "field",
        "n_values",
        "first.value AS first_value",
        "all_rows - first.rows AS differing_rows",
        "second_row AS first_differing_row_idx",
    )


def find_redelivery_changes(delivery: DataFrame, tables: TrialTables) -> DataFrame:
    """Return the delivered values that differ from the stored values for the same sample."""
    stored_samples = tables.samples.selectExpr(
        "sample_id",
        "subject_id AS stored_subject",
        "sample_type AS stored_sample_type",
        f"{TIME} AS stored_{TIME}",
    )
    stored_counts = tables.cell_counts.selectExpr(
        "sample_id", *(f"{name} AS stored_{name}" for name in PANEL)
    )
    delivered_columns = {"subject": "subject", "sample_type": "sample_type"} | {
        name: f"{name}_int" for name in (TIME, *PANEL)
    }
    comparison_exprs = (
        [literal(field), f"string(stored_{field})", f"string({column})"]
        for field, column in delivered_columns.items()
    )
    # Join before parsing, because few delivered rows match a stored sample.
    keyed_delivery = delivery.selectExpr("*", "coalesce(sample, '') AS sample_id")
    salting_options = {
        "spread_by": "row_idx",
        "known_hot_keys": cache(
            lambda: find_hot_key_hashes(keyed_delivery, ["sample_id"])
        ),
    }
    redelivered_rows = skew_join(
        keyed_delivery, stored_samples, ["sample_id"], **salting_options
    )
    return (
        parse_delivery(
            skew_join(
                redelivered_rows,
                stored_counts,
                ["sample_id"],
                "left",
                **salting_options,
            )
        )
        .selectExpr(
            "row_idx",
            "sample",
            stacked(["field", "stored_value", "delivered_value"], comparison_exprs),
        )
        .where("stored_value != delivered_value")
    )


def estimate_delivery_size(delivery: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct subject and sample counts, per project and overall.

    HyperLogLog sketches are built once per project, then merged for the overall estimates.
    """
    # Sketches ignore empty strings, which count as IDs here, so hash the values first.
    sketches = (
        parse_delivery(delivery)
        .groupBy("project")
        .agg(
            *aggregates(
                n_rows="count(*)",
                subjects=f"hll_sketch_agg(xxhash64(subject), {_HLL_LG_CONFIG_K})",
                samples=f"hll_sketch_agg(xxhash64(sample), {_HLL_LG_CONFIG_K})",
            )
        )
    )
    scope_expr = stacked(
        ["scope", "project"], [["'project'", "project"], ["'all'", "''"]]
    )
    zero_total_row = constant_rows(
        delivery.sparkSession, scope=["all"], project=[""], n_rows=[0]
    )
    return (
        sketches.selectExpr(scope_expr, "n_rows", "subjects", "samples")
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("scope", "project")
        .agg(
            *aggregates(
                n_rows="sum(n_rows)",
                subjects="hll_sketch_estimate(hll_union_agg(subjects, true))",
                samples="hll_sketch_estimate(hll_union_agg(samples, true))",
            )
        )
    )
