"""DuckDB reference SQL for the queries in ``cohort``."""

from cohortlens.plans.inputs_sql import (
    COHORT_CTES,
    POPULATIONS_SUBQUERY,
    PANEL_POSITION,
    round_half_even_sql,
)

RESPONSE_COHORT = f"WITH {COHORT_CTES} SELECT * FROM cohort"

COHORT_PERCENTAGES = f"WITH {COHORT_CTES} SELECT * FROM percentages"

SLICE_MEASUREMENTS = f"{COHORT_PERCENTAGES} WHERE population = 'b_cell' AND time = 0"

BASELINE_COHORT = f"WITH {COHORT_CTES} SELECT subject_id, project_id, response, sex, sample_id FROM baseline"

COHORT_ROSTER = f"WITH {COHORT_CTES} SELECT subject_id, response, sample_id, time_from_treatment_start FROM roster"

DECODED_SUBJECTS = """
    SELECT subject_id, project_id, condition_name, treatment_name, response, sex, age
    FROM subjects JOIN conditions USING (condition_id) JOIN treatments USING (treatment_id)"""

SUBJECT_PROFILES = """
    SELECT subject_id, project_id, condition_name, treatment_name, response, sex, age, count(sample_id) AS n_samples,
           coalesce(array_to_string(list_sort(list(DISTINCT time_from_treatment_start)), ','), '') AS visit_days
    FROM subjects JOIN conditions USING (condition_id) JOIN treatments USING (treatment_id)
    LEFT JOIN samples USING (subject_id) GROUP BY ALL"""

_BY_RESPONSE = """
    count(DISTINCT subject_id) FILTER (response = 'yes') AS responders,
    count(DISTINCT subject_id) FILTER (response = 'no') AS non_responders"""

COHORT_ATTRITION = f"""
    WITH {COHORT_CTES}
    SELECT 'all' AS stage, count(*) AS subjects, (SELECT count(*) FROM samples) AS samples, {_BY_RESPONSE} FROM subjects
    UNION ALL SELECT 'cohort', count(DISTINCT subject_id), count(*), {_BY_RESPONSE} FROM roster"""

TIME_POINTS = f"""
    WITH {COHORT_CTES}
    SELECT time, row_number() OVER (ORDER BY time) AS position, count(*) AS samples,
           count(DISTINCT subject_id) AS subjects
    FROM roster GROUP BY time"""

CLUSTER_SIZE_DISTRIBUTION = f"""
    WITH {COHORT_CTES}
    SELECT visits, count(*) AS subjects
    FROM (SELECT count(DISTINCT time) AS visits FROM roster GROUP BY subject_id) GROUP BY visits"""

COHORT_KPIS = f"""
    WITH {COHORT_CTES}
    SELECT count(DISTINCT subject_id) AS subjects, {_BY_RESPONSE}, count(*) AS samples,
           count(DISTINCT project_id) AS projects
    FROM cohort"""

BASELINE_SAMPLES_BY_PROJECT = f"WITH {COHORT_CTES} SELECT project_id, count(*) AS sample_count FROM baseline GROUP BY 1"

BASELINE_SUBJECT_COUNTS = f"""
    WITH {COHORT_CTES}
    SELECT attribute, level, count(DISTINCT subject_id) AS subject_count
    FROM (SELECT subject_id, unnest(['response', 'sex']) AS attribute, unnest([response, sex]) AS level FROM baseline)
    WHERE level IS NOT NULL GROUP BY ALL"""

# Compute the mean in integer hundredths so that exact ties round away from zero.
_B_CELLS = "if(sex = 'M' AND response = 'yes', b_cell, NULL)"
_AVG_B_CELL = f"""
    (sign(sum({_B_CELLS})) * ((200 * abs(sum({_B_CELLS})) + count({_B_CELLS})) // nullif(2 * count({_B_CELLS}), 0))
    )::DOUBLE / 100 AS avg_b_cell"""

MALE_RESPONDER_B_CELLS = f"WITH {COHORT_CTES} SELECT {_AVG_B_CELL} FROM baseline JOIN cell_counts USING (sample_id)"

BASELINE_SUMMARY = f"""
    SELECT 'avg_b_cell' AS metric, 'male_responders' AS level, avg_b_cell AS value FROM ({MALE_RESPONDER_B_CELLS})
    UNION ALL SELECT 'samples_by_project', project_id, sample_count FROM ({BASELINE_SAMPLES_BY_PROJECT})
    UNION ALL SELECT 'subjects_by_' || attribute, level, subject_count FROM ({BASELINE_SUBJECT_COUNTS})"""

BASELINE_SUMMARY_ALL_COHORTS = f"""
    WITH {COHORT_CTES}
    SELECT condition_name, treatment_name, sample_type, count(*) AS samples, count(DISTINCT subject_id) AS subjects,
           count(DISTINCT project_id) AS projects, {_BY_RESPONSE},
           count(DISTINCT subject_id) FILTER (sex = 'M') AS males,
           count(DISTINCT subject_id) FILTER (sex = 'F') AS females, {_AVG_B_CELL}
    FROM described LEFT JOIN cell_counts USING (sample_id) WHERE time = 0 GROUP BY 1, 2, 3"""

DESCRIPTIVE_SUMMARY = f"""
    WITH {COHORT_CTES}
    SELECT population, response, {round_half_even_sql("avg(percentage)", 2)} AS mean, {round_half_even_sql("median(percentage)", 2)} AS median,
           {round_half_even_sql("stddev_samp(percentage)", 2)} AS std
    FROM percentages GROUP BY 1, 2"""

ORDERED_SUMMARY = f"""
    SELECT row_number() OVER (ORDER BY {PANEL_POSITION}, response) AS position, * FROM ({DESCRIPTIVE_SUMMARY})"""

MEDIAN_OVERVIEW = f"""
    WITH {COHORT_CTES} SELECT population, response, median(percentage) AS median_pct FROM percentages GROUP BY 1, 2"""

DISTRIBUTION_PROFILE = f"""
    WITH {COHORT_CTES}
    SELECT population, count(percentage) AS n, min(percentage) AS min, max(percentage) AS max,
           avg(percentage) AS mean, median(percentage) AS median,
           if(n > 2 AND min = max, 0, skewness(percentage)) AS skewness
    FROM {POPULATIONS_SUBQUERY} LEFT JOIN percentages USING (population) GROUP BY 1"""

TIME_TREND = f"""
    WITH {COHORT_CTES}
    SELECT row_number() OVER (ORDER BY {PANEL_POSITION}, response, time) AS position, population, response, time,
           avg(percentage) AS mean, stddev_samp(percentage) AS std, count(percentage) AS count, std / sqrt(count) AS sem
    FROM percentages GROUP BY population, response, time"""

POPULATION_TREND = f"SELECT * FROM ({TIME_TREND}) WHERE population = 'b_cell'"


def _quantile_sql(q: float) -> str:
    rank = f"least(greatest(n * {q}::DOUBLE + 0.5, 1), n)"
    lower = f"sorted[floor({rank})::BIGINT]"
    upper = f"sorted[ceil({rank})::BIGINT]"
    return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"


_BOXES = f"""
    scoped AS (
        SELECT 'all' AS scope, * FROM percentages WHERE percentage IS NOT NULL
        UNION ALL SELECT 'baseline', * FROM percentages WHERE percentage IS NOT NULL AND time = 0),
    quartiles AS (
        SELECT * EXCLUDE (sorted), {_quantile_sql(0.25)} AS q1, {_quantile_sql(0.5)} AS median, {_quantile_sql(0.75)} AS q3
        FROM (SELECT scope, population, response, count(*) AS n, list(percentage ORDER BY percentage) AS sorted
              FROM scoped GROUP BY ALL)),
    placed AS (
        SELECT *, CASE WHEN percentage < q1 - 1.5 * (q3 - q1) THEN 'low'
                       WHEN percentage > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
        FROM scoped JOIN quartiles USING (scope, population, response))"""

BOX_SUMMARY = f"""
    WITH {COHORT_CTES}, {_BOXES}
    SELECT scope, population, response, n, q1, median, q3, min(percentage) FILTER (side IS NULL) AS lower_whisker,
           max(percentage) FILTER (side IS NULL) AS upper_whisker, count(side) AS outliers
    FROM placed GROUP BY ALL"""

BOX_OUTLIERS = f"""
    WITH {COHORT_CTES}, {_BOXES}
    SELECT scope, population, response, "sample", subject_id, time, percentage, side
    FROM placed WHERE side IS NOT NULL"""

SUBGROUP_SUMMARY = f"""
    WITH {COHORT_CTES},
    labelled AS (
        SELECT * EXCLUDE (project_id, sex), project_id AS project, coalesce(sex, 'unknown') AS known_sex,
               coalesce((10 * floor(age / 10))::BIGINT::VARCHAR, 'unknown') AS band
        FROM percentages WHERE percentage IS NOT NULL)
    SELECT population, response, coalesce(project, 'all') AS project_id, coalesce(known_sex, 'all') AS sex,
           coalesce(band, 'all') AS age_band, count(*) AS samples, count(DISTINCT subject_id) AS subjects,
           avg(percentage) AS mean, stddev_samp(percentage) AS std
    FROM labelled GROUP BY population, response, CUBE (project, known_sex, band)"""

DASHBOARD_OVERVIEW = f"""
    SELECT 'median_pct' AS metric, population, response, median_pct AS value FROM ({MEDIAN_OVERVIEW})
    UNION ALL
    SELECT unnest(['subjects', 'responders', 'non_responders', 'samples', 'projects']), 'all', 'all',
           unnest([subjects, responders, non_responders, samples, projects])
    FROM ({COHORT_KPIS})"""
