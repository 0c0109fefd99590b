"""DuckDB reference SQL for the queries in ``frequencies``."""

from cohortlens.plans.inputs_sql import (
    PANEL_POSITION,
    DEDUPLICATED_PANEL_CTE,
    POPULATION_COLUMNS,
    unpivot_counts_sql,
    round_half_even_sql,
)
from cohortlens.schema import PANEL

SAMPLE_COUNTS = f'SELECT sample_id AS "sample", {POPULATION_COLUMNS} FROM samples JOIN cell_counts USING (sample_id)'

_SHARE_COLUMNS = ", ".join(
    f"100 * {name}::DOUBLE / nullif(total_count, 0) AS {name}_pct" for name in PANEL
)

WIDE_SHARES = f"SELECT *, {' + '.join(PANEL)} AS total_count, {_SHARE_COLUMNS} FROM ({SAMPLE_COUNTS})"

RELATIVE_FREQUENCIES = f"""
    SELECT * REPLACE ({round_half_even_sql("percentage")} AS percentage) FROM ({unpivot_counts_sql(f"({SAMPLE_COUNTS})")})"""

DENSITY_HISTOGRAM = f"""
    SELECT population, bin, bin::DOUBLE / 2 AS bin_start, (bin::DOUBLE + 1) / 2 AS bin_end, count(*) AS count,
           2 * count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY population) AS density
    FROM (SELECT population, floor(percentage * 2)::BIGINT AS bin FROM ({RELATIVE_FREQUENCIES}))
    WHERE bin IS NOT NULL GROUP BY population, bin"""

HEAD_TAIL = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (ORDER BY "sample", {PANEL_POSITION}) AS place,
               greatest(count(*) OVER () - 10, 0) AS before_tail
        FROM ({RELATIVE_FREQUENCIES}))
    SELECT 'head' AS side, place AS position, * EXCLUDE (place, before_tail) FROM ordered WHERE place <= 10
    UNION ALL
    SELECT 'tail', place - before_tail, * EXCLUDE (place, before_tail) FROM ordered WHERE place > before_tail"""

BROWSE_FREQUENCIES = f"""
    SELECT row_number() OVER (ORDER BY percentage DESC, "sample") AS position, * FROM ({RELATIVE_FREQUENCIES})
    WHERE population = 'b_cell' AND total_count >= 1000 QUALIFY position BETWEEN 31 AND 45"""

SUBJECT_TIME_SERIES = f"""
    WITH visits AS (
        SELECT subject_id, sample_type, population, time_from_treatment_start AS time,
               count(*) AS n_samples, avg(percentage) AS mean_pct
        FROM ({unpivot_counts_sql("samples JOIN cell_counts USING (sample_id)")}) WHERE total_count != 0 GROUP BY ALL)
    SELECT *, mean_pct - max(mean_pct) FILTER (time = 0) OVER series AS change_from_baseline,
           mean_pct - lag(mean_pct) OVER (series ORDER BY time) AS change_from_previous
    FROM visits WINDOW series AS (PARTITION BY subject_id, sample_type, population)"""

PANEL_FREQUENCIES = f"""
    WITH {DEDUPLICATED_PANEL_CTE},
    totals AS (SELECT sample_id, sum(cell_count)::BIGINT AS total_count FROM winners GROUP BY 1)
    SELECT sample_id AS "sample", total_count, cell_type AS population, cell_count AS count,
           100 * cell_count::DOUBLE / nullif(total_count, 0) AS percentage
    FROM winners JOIN totals USING (sample_id)"""
