"""DuckDB reference SQL for the results of the queries in ``streams`` after all input has been processed."""

from cohortlens.plans.ingestion_sql import CHECK_CONSTRAINTS, PARSE_ROWS, new_rows_ctes
from cohortlens.plans.inputs_sql import (
    PARSED_COUNTS,
    POPULATION_COLUMNS,
    TYPED_CTES,
    unpivot_counts_sql,
    round_half_even_sql,
)
from cohortlens.schema import PANEL, TIME

_FIRST_PER_SAMPLE = (
    'QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY row_idx) = 1'
)
_HAS_NONZERO_TOTAL = " + ".join(f"{population}_int" for population in PANEL) + " != 0"

STREAM_APPEND_DELIVERY = f"""
    WITH {TYPED_CTES}, {new_rows_ctes(into_store=True)},
    changed AS (
        SELECT 'added' AS change, * FROM new_samples
        UNION ALL BY NAME SELECT 'counts_filled' AS change, * FROM samples SEMI JOIN new_cell_counts USING (sample_id)),
    all_subjects AS (
        FROM subjects UNION ALL BY NAME
        FROM new_subjects JOIN all_conditions USING (condition_name) JOIN all_treatments USING (treatment_name)),
    all_counts AS (FROM cell_counts UNION ALL BY NAME FROM new_cell_counts)
    SELECT sample_id, change, subject_id, project_id, condition_id, treatment_id, sample_type, {TIME}, {POPULATION_COLUMNS}
    FROM changed LEFT JOIN all_subjects USING (subject_id) LEFT JOIN all_counts USING (sample_id)"""

STREAM_SAMPLE_FREQUENCIES = f"""
    WITH {TYPED_CTES},
    winners AS (SELECT "sample", row_idx, {PARSED_COUNTS} FROM typed WHERE has_counts {_FIRST_PER_SAMPLE})
    SELECT "sample", total_count, population, count, {round_half_even_sql("percentage")} AS percentage, row_idx
    FROM ({unpivot_counts_sql("winners")})"""

STREAM_TIME_TREND = f"""
    WITH {TYPED_CTES},
    winners AS (
        SELECT response, time, {PARSED_COUNTS} FROM typed
        WHERE condition = 'melanoma' AND treatment = 'quorvanib' AND sample_type = 'PBMC'
          AND response IN ('yes', 'no') AND time >= 0 AND {_HAS_NONZERO_TOTAL} {_FIRST_PER_SAMPLE})
    SELECT population, response, time, avg(percentage) AS mean, stddev_samp(percentage) AS std,
           count(*) AS count, std / sqrt(count(*)) AS sem
    FROM ({unpivot_counts_sql("winners")}) GROUP BY 1, 2, 3"""

STREAM_INTAKE_QUALITY = f"""
    SELECT DATE '1970-01-01' + floor(epoch(exported_at) / 86400)::INT AS export_day, coalesce(project, '') AS project,
           count(*) AS n_rows, count(*) FILTER (unparsed) AS unparsed_rows,
           count(*) FILTER (violating) AS violating_rows, count(*) FILTER (NOT unparsed AND NOT violating) AS clean_rows
    FROM (SELECT *, row_idx IN (SELECT row_idx FROM ({PARSE_ROWS}) WHERE bad_fields != '') AS unparsed,
                 row_idx IN (SELECT row_idx FROM ({CHECK_CONSTRAINTS})) AS violating
          FROM intake_rows WHERE exported_at IS NOT NULL)
    GROUP BY 1, 2"""

STREAM_VISIT_COMPLETION = f"""
    WITH {TYPED_CTES}
    SELECT subject, min(row_idx) FILTER (time = 0) AS day0_row_idx, min(row_idx) FILTER (time = 7) AS day7_row_idx,
           min(row_idx) FILTER (time = 14) AS day14_row_idx, count(DISTINCT time) AS visits,
           if(visits = 3, greatest(day0_row_idx, day7_row_idx, day14_row_idx), NULL) AS completed_row_idx
    FROM typed WHERE sample_type = 'PBMC' AND time IN (0, 7, 14) GROUP BY subject"""

STREAM_CHANGE_FROM_BASELINE = f"""
    WITH {TYPED_CTES},
    baselines AS (
        SELECT subject_id AS subject, sample_type, population, avg(percentage) AS baseline_pct
        FROM ({unpivot_counts_sql("samples JOIN cell_counts USING (sample_id)")})
        WHERE {TIME} = 0 AND total_count != 0 GROUP BY ALL),
    winners AS (
        SELECT "sample", subject, sample_type, time, {PARSED_COUNTS}
        FROM typed SEMI JOIN baselines USING (subject, sample_type)
        WHERE "sample" NOT IN (SELECT sample_id FROM samples) AND time > 0 AND {_HAS_NONZERO_TOTAL} {_FIRST_PER_SAMPLE})
    SELECT "sample", subject, sample_type, time, population, percentage, baseline_pct,
           percentage - baseline_pct AS change
    FROM ({unpivot_counts_sql("winners")}) JOIN baselines USING (subject, sample_type, population)"""
