"""DuckDB reference SQL for the queries in ``ingestion``."""

from cohortlens.plans.inputs_sql import (
    DEDUPLICATED_PANEL_CTE,
    PARSED_COUNTS,
    POPULATION_COLUMNS,
    TYPED_CTES,
    unpivot_counts_sql,
    round_half_even_sql,
    typed_rows_ctes,
)
from cohortlens.schema import (
    DELIVERY_FIELDS,
    PANEL,
    SUBJECT_FIELDS,
    TIME,
    TRIAL_COLUMNS,
    TRIAL_SCHEMAS,
)

_UNION = " UNION ALL "


def new_rows_ctes(into_store: bool) -> str:
    """Build the ``new_<table>`` CTEs: the rows that loading ``typed`` inserts into the existing or an empty store."""
    existing_ctes = ", ".join(
        f"old_{table} AS (SELECT * FROM {table} WHERE {into_store})"
        for table in TRIAL_SCHEMAS
    )
    lookup_ctes = ", ".join(
        f"""new_{field}s AS (
            SELECT (SELECT coalesce(max({field}_id), 0) FROM old_{field}s)
                       + row_number() OVER (ORDER BY min(row_idx)) AS {field}_id,
                   {field} AS {field}_name
            FROM raw WHERE {field} NOT IN (SELECT {field}_name FROM old_{field}s) GROUP BY {field}),
        all_{field}s AS (FROM old_{field}s UNION ALL FROM new_{field}s)"""
        for field in ("condition", "treatment")
    )
    return f"""
        {existing_ctes},
        new_projects AS (SELECT project AS project_id FROM raw EXCEPT FROM old_projects),
        {lookup_ctes},
        deciding AS (
            SELECT * FROM typed WHERE age = '' OR age_int IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY subject ORDER BY row_idx) = 1),
        new_subjects AS (
            SELECT subject AS subject_id, project AS project_id, condition AS condition_name,
                   treatment AS treatment_name, age_int AS age, nullif(sex, '') AS sex,
                   nullif(response, '') AS response, row_idx
            FROM deciding d
            WHERE (d.age = '' OR age_int BETWEEN 1 AND 149) AND d.sex IN ('', 'M', 'F', 'O')
              AND d.response IN ('', 'yes', 'no') AND subject NOT IN (SELECT subject_id FROM old_subjects)),
        judged AS (
            SELECT t.*, coalesce(t.row_idx >= d.row_idx, false) AS decided,
                   t.sample_type IN ('PBMC', 'WB') AND t.time >= 0 AS well_formed,
                   t.subject IN (SELECT subject_id FROM old_subjects
                                 UNION ALL SELECT subject_id FROM new_subjects) AS has_subject
            FROM typed t LEFT JOIN deciding d USING (subject)),
        new_samples AS (
            SELECT "sample" AS sample_id, subject AS subject_id, sample_type, time AS {TIME},
                   row_idx AS sample_row_idx
            FROM judged
            WHERE decided AND well_formed AND has_subject AND "sample" NOT IN (SELECT sample_id FROM old_samples)
            QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY row_idx) = 1),
        new_cell_counts AS (
            SELECT "sample" AS sample_id, {PARSED_COUNTS}, row_idx AS counts_row_idx
            FROM judged LEFT JOIN new_samples n ON "sample" = n.sample_id
            WHERE decided AND time IS NOT NULL AND has_counts
              AND (row_idx >= sample_row_idx OR "sample" IN (SELECT sample_id FROM old_samples))
              AND "sample" NOT IN (SELECT sample_id FROM old_cell_counts)
            QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY row_idx) = 1)"""


_FRESH_LOAD = f"WITH {TYPED_CTES}, {new_rows_ctes(into_store=False)}"

_BOUND_FIELDS = ", ".join(
    f"""coalesce(cells[list_position(header, '{field}')], '') AS "{field}\""""
    for field in DELIVERY_FIELDS
)

CSV_SCAN = f"""
    WITH split AS (
        SELECT *, [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                   FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
        FROM csv_lines),
    headers AS (SELECT file_name, min(line_no) AS header_no, arg_min(cells, line_no) AS header FROM split GROUP BY 1)
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_idx, file_name, {_BOUND_FIELDS}
    FROM split JOIN headers USING (file_name) WHERE line_no > header_no AND line != ''"""

REBUILD_STORE_FROM_CSV = f"""
    WITH scanned AS ({CSV_SCAN}), {typed_rows_ctes("scanned")}, {new_rows_ctes(into_store=False)}
    SELECT sample_id, subject_id, project_id, condition_id, condition_name, treatment_id, treatment_name,
           age, sex, response, sample_type, {TIME}, {POPULATION_COLUMNS}
    FROM new_samples JOIN new_subjects USING (subject_id) JOIN new_conditions USING (condition_name)
    JOIN new_treatments USING (treatment_name) LEFT JOIN new_cell_counts USING (sample_id)"""

_GROWTH = _UNION.join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, count(*) AS rows_added
        FROM new_{table}"""
    for table in TRIAL_SCHEMAS
)

APPEND_DELIVERY = f"""
    WITH {TYPED_CTES}, {new_rows_ctes(into_store=True)}
    SELECT *, rows_before + rows_added AS rows_after FROM ({_GROWTH})"""

# A second load can backfill a sample's missing counts from a row earlier than the one that created the sample.
IDEMPOTENT_APPEND = f"""
    WITH {TYPED_CTES}, {new_rows_ctes(into_store=True)},
    unmeasured AS (
        (SELECT sample_id FROM samples UNION ALL SELECT sample_id FROM new_samples)
        EXCEPT (SELECT sample_id FROM cell_counts UNION ALL SELECT sample_id FROM new_cell_counts)),
    filled AS (
        SELECT DISTINCT "sample" FROM judged
        WHERE decided AND time IS NOT NULL AND has_counts AND "sample" IN (FROM unmeasured)),
    second_load AS (
        SELECT table_name, g.rows_before + g.rows_added AS rows_before,
               if(table_name = 'cell_counts', (SELECT count(*) FROM filled), 0) AS rows_added
        FROM ({_GROWTH}) g)
    SELECT *, rows_before + rows_added AS rows_after FROM second_load"""

LOAD_SUBJECTS = f"{_FRESH_LOAD} SELECT * FROM new_subjects"

LOAD_SAMPLES = f"{_FRESH_LOAD} SELECT * FROM new_samples LEFT JOIN new_cell_counts USING (sample_id)"

FIRST_WINS_DEDUP = f"""{_FRESH_LOAD}
    SELECT 'subjects' AS table_name, subject_id AS key, row_idx FROM new_subjects
    UNION ALL SELECT 'samples', sample_id, sample_row_idx FROM new_samples
    UNION ALL SELECT 'cell_counts', sample_id, counts_row_idx FROM new_cell_counts"""

_REJECTED = """
    SELECT row_idx, subject, "sample",
           CASE WHEN NOT decided THEN 'bad_age'
                WHEN time IS NULL THEN 'bad_time'
                WHEN well_formed AND NOT has_subject AND NOT coalesce(sample_row_idx < row_idx, false)
                    THEN 'no_subject'
                WHEN NOT has_counts THEN 'bad_count'
                WHEN NOT coalesce(sample_row_idx <= row_idx, false) THEN 'no_sample'
           END AS reason
    FROM judged LEFT JOIN new_samples ON "sample" = sample_id WHERE reason IS NOT NULL"""

REJECTED_ROWS = f"{_FRESH_LOAD} {_REJECTED}"

NORMALIZE_TRIAL = f"""{_FRESH_LOAD}
    SELECT 'rejected_rows' AS table_name, count(*) AS row_count FROM ({_REJECTED})
    UNION ALL {_UNION.join(f"SELECT '{table}', count(*) FROM new_{table}" for table in TRIAL_SCHEMAS)}"""

_FAILURES = ", ".join(
    f"if({field}_int IS NULL, '{field}', NULL)" for field in (TIME, *PANEL)
)

PARSE_ROWS = f"""
    WITH {TYPED_CTES}
    SELECT row_idx, project, subject, condition, age_int AS age, nullif(sex, '') AS sex, treatment,
           nullif(response, '') AS response, "sample", sample_type, time AS {TIME}, {PARSED_COUNTS},
           concat_ws(',', if(typed.age != '' AND age_int IS NULL, 'age', NULL), {_FAILURES}) AS bad_fields
    FROM typed"""

_BROKEN_RULES = (
    *((field, "required", f"{field}_int IS NULL") for field in (TIME, *PANEL)),
    ("age", "range", "age_int < 1 OR age_int > 149"),
    (TIME, "range", "time < 0"),
    ("sex", "allowed", "sex NOT IN ('', 'M', 'F', 'O')"),
    ("response", "allowed", "response NOT IN ('', 'yes', 'no')"),
    ("sample_type", "allowed", "sample_type NOT IN ('PBMC', 'WB')"),
)

CHECK_CONSTRAINTS = f"WITH {TYPED_CTES} " + _UNION.join(
    f"SELECT row_idx, '{field}' AS field, '{rule}' AS rule, {field} AS value FROM typed WHERE {violation_predicate}"
    for field, rule, violation_predicate in _BROKEN_RULES
)

DISTINCT_DIMENSION = """
    SELECT coalesce(project, '') AS project_id, min(row_idx) AS first_row_idx FROM intake_rows GROUP BY 1"""

_ENCODED = _UNION.join(
    f"""SELECT '{field}' AS dimension, {field}_name AS name, {field}_id AS lookup_id,
               {field}_name IN (SELECT {field}_name FROM new_{field}s) AS is_new,
               (SELECT min(row_idx) FROM raw WHERE {field} = {field}_name) AS first_row_idx
        FROM all_{field}s""" for field in ("condition", "treatment")
)

ENCODE_DIMENSION = f"{_FRESH_LOAD} SELECT * EXCLUDE (is_new) FROM ({_ENCODED})"

ENCODE_LOOKUPS = f"""
    WITH {TYPED_CTES}, {new_rows_ctes(into_store=True)}
    {_ENCODED}
    UNION ALL
    SELECT 'project', project_id, NULL, project_id IN (FROM new_projects),
           (SELECT min(row_idx) FROM raw WHERE project = project_id)
    FROM (FROM projects UNION ALL FROM new_projects)"""

SUBJECT_CONFLICTS = f"""
    WITH {TYPED_CTES},
    cells AS (
        SELECT subject, row_idx, unnest({list(SUBJECT_FIELDS)}) AS field, unnest([{", ".join(SUBJECT_FIELDS)}]) AS value
        FROM raw),
    compared AS (SELECT *, arg_min(value, row_idx) OVER (PARTITION BY subject, field) AS earliest FROM cells)
    SELECT subject, field, count(DISTINCT value) AS n_values, earliest AS first_value,
           count(*) FILTER (value != earliest) AS differing_rows,
           min(row_idx) FILTER (value != earliest) AS first_differing_row_idx
    FROM compared GROUP BY subject, field, earliest HAVING n_values > 1"""

_COMPARED_FIELDS = {
    "subject": ("s.subject_id", "t.subject"),
    "sample_type": ("s.sample_type", "t.sample_type"),
    TIME: (f"s.{TIME}", "t.time"),
    **{population: (f"c.{population}", f"t.{population}_int") for population in PANEL},
}

RESENT_SAMPLE_CHANGES = f"WITH {TYPED_CTES} " + _UNION.join(
    f"""SELECT row_idx, "sample", '{field}' AS field, {stored_col}::VARCHAR AS stored_value,
               {delivered_col}::VARCHAR AS delivered_value
        FROM typed t JOIN samples s ON t."sample" = s.sample_id LEFT JOIN cell_counts c USING (sample_id)
        WHERE {stored_col} != {delivered_col}"""
    for field, (stored_col, delivered_col) in _COMPARED_FIELDS.items()
)

TABLE_ROW_COUNTS = _UNION.join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in TRIAL_SCHEMAS
)

STORE_ROUNDTRIP = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table, columns in TRIAL_COLUMNS.items()
    for column in columns
)

_PARENTS = {
    ("subjects", "project_id"): "projects",
    ("subjects", "condition_id"): "conditions",
    ("subjects", "treatment_id"): "treatments",
    ("samples", "subject_id"): "subjects",
    ("cell_counts", "sample_id"): "samples",
    ("panel_counts", "sample_id"): "samples",
}

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""SELECT '{child}.{key}' AS relation, count(*) AS child_rows, count(*) - count(p.{key}) AS orphan_rows,
               count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
        FROM {child} c LEFT JOIN {parent} p ON c.{key} = p.{key}"""
    for (child, key), parent in _PARENTS.items()
)

INTEGRITY_AUDIT = f"""
    WITH sums AS (
        SELECT sample_id, sum({round_half_even_sql("percentage")}) AS total
        FROM ({unpivot_counts_sql("samples JOIN cell_counts USING (sample_id)")}) GROUP BY 1),
    attendance AS (
        SELECT subject_id, count(DISTINCT {TIME}) FILTER ({TIME} IN (0, 7, 14)) AS visits
        FROM subjects LEFT JOIN samples USING (subject_id) GROUP BY 1)
    SELECT 'shares_sum_to_100' AS check_name, count(*) AS checked,
           count(*) FILTER (total IS NULL OR abs(total - 100) >= 0.01) AS violations FROM sums
    UNION ALL SELECT 'unique_subjects', count(*), count(*) - count(DISTINCT subject_id) FROM subjects
    UNION ALL SELECT 'unique_samples', count(*), count(*) - count(DISTINCT sample_id) FROM samples
    UNION ALL SELECT 'unique_cell_counts', count(*), count(*) - count(DISTINCT sample_id) FROM cell_counts
    UNION ALL SELECT 'sample_has_counts', count(*), count(*) - count(b_cell)
              FROM samples LEFT JOIN cell_counts USING (sample_id)
    UNION ALL SELECT 'planned_visits', count(*), count(*) FILTER (visits < 3) FROM attendance"""

LONG_STORE_MERGE = f"""
    WITH {DEDUPLICATED_PANEL_CTE},
    kept AS (SELECT sample_id, population AS cell_type, count AS cell_count FROM ({unpivot_counts_sql("cell_counts")}))
    SELECT *, 'store' AS source FROM kept
    UNION ALL SELECT *, 'panel' FROM winners ANTI JOIN kept USING (sample_id, cell_type)"""
