"""DuckDB reference SQL for ``baseline_marker_auc``, the only query in ``profiles`` with an exact result."""

from cohortlens.plans.inputs_sql import (
    COHORT_CTES,
    POPULATIONS_SUBQUERY,
    unpivot_counts_sql,
)

BASELINE_MARKER_AUC = f"""
    WITH {COHORT_CTES},
    profiles AS (
        SELECT population, subject_id, response, avg(percentage) AS value
        FROM ({unpivot_counts_sql("roster JOIN cell_counts USING (sample_id)")})
        WHERE time = 0 AND total_count != 0 GROUP BY ALL),
    beaten AS (
        SELECT *, count(*) FILTER (response = 'no') OVER (PARTITION BY population ORDER BY value)
                  - count(*) FILTER (response = 'no') OVER (PARTITION BY population, value) / 2 AS wins
        FROM profiles)
    SELECT population, count(*) FILTER (response = 'yes') AS responders,
           count(*) FILTER (response = 'no') AS non_responders,
           sum(wins) FILTER (response = 'yes') / nullif(responders * non_responders, 0) AS auc
    FROM {POPULATIONS_SUBQUERY} LEFT JOIN beaten USING (population) GROUP BY 1"""
