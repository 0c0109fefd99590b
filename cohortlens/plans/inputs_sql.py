"""DuckDB common table expressions (CTEs) and SQL helpers shared by the other ``*_sql`` modules."""

from cohortlens.schema import DELIVERY_FIELDS, INTEGER_FIELDS, PANEL

POPULATION_COLUMNS = ", ".join(PANEL)
POPULATIONS_SUBQUERY = f"(SELECT unnest({list(PANEL)}) AS population)"
PANEL_POSITION = f"list_position({list(PANEL)}, population)"


def unpivot_counts_sql(source: str) -> str:
    """Build SQL to unpivot ``source`` to one row per population, with ``count``, ``total_count`` and ``percentage``."""
    return f"""
        SELECT *, 100 * count::DOUBLE / nullif(total_count, 0) AS percentage
        FROM (SELECT * EXCLUDE ({POPULATION_COLUMNS}), {" + ".join(PANEL)} AS total_count,
                     unnest({list(PANEL)}) AS population, unnest([{POPULATION_COLUMNS}]) AS count
              FROM {source})"""


def round_half_even_sql(expr: str, decimals: int = 4) -> str:
    """Build SQL to round ``expr`` to ``decimals`` places using half-even rounding."""
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def typed_rows_ctes(source: str) -> str:
    """Build the CTEs ``raw`` (nulls as empty strings) and ``typed`` (adds ``<field>_int`` and ``has_counts``)."""
    string_exprs = ", ".join(
        f"""coalesce("{field}", '') AS "{field}\"""" for field in DELIVERY_FIELDS
    )
    integer_exprs = ", ".join(
        rf"try_cast(regexp_extract({field}, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT) AS {field}_int"
        for field in INTEGER_FIELDS
    )
    has_counts = " AND ".join(f"{population}_int IS NOT NULL" for population in PANEL)
    return f"""
        raw AS (SELECT * REPLACE ({string_exprs}) FROM {source}),
        typed AS (SELECT *, time_from_treatment_start_int AS time, {has_counts} AS has_counts
                  FROM (SELECT *, {integer_exprs} FROM raw))"""


TYPED_CTES = typed_rows_ctes("intake_rows")
PARSED_COUNTS = ", ".join(f"{population}_int AS {population}" for population in PANEL)

# Join samples to their subject attributes, filter to the study cohort and compute population percentages.
COHORT_CTES = f"""
    described AS (
        SELECT *, time_from_treatment_start AS time
        FROM samples JOIN subjects USING (subject_id)
        JOIN conditions USING (condition_id) JOIN treatments USING (treatment_id)),
    treated AS (
        SELECT * FROM described
        WHERE condition_name = 'melanoma' AND treatment_name = 'quorvanib' AND sample_type = 'PBMC'),
    roster AS (SELECT * FROM treated WHERE response IN ('yes', 'no')),
    baseline AS (SELECT * FROM treated WHERE time = 0),
    cohort AS (
        SELECT sample_id AS "sample", subject_id, response, sex, age, project_id, time, {POPULATION_COLUMNS}
        FROM roster JOIN cell_counts USING (sample_id)),
    percentages AS (SELECT * EXCLUDE (total_count, count) FROM ({unpivot_counts_sql("cohort")}))"""

# Deduplicate the panel feed, keeping the first valid row for each stored sample and cell type.
DEDUPLICATED_PANEL_CTE = """
    winners AS (
        SELECT sample_id, cell_type, cell_count FROM panel_counts
        WHERE sample_id IN (SELECT sample_id FROM samples) AND cell_type IS NOT NULL AND cell_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sample_id, cell_type ORDER BY row_idx) = 1)"""
