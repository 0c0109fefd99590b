"""DuckDB reference SQL for the design matrix in ``responders``. The iterative model fits have no SQL equivalent."""

from cohortlens.plans.inputs_sql import COHORT_CTES
from cohortlens.schema import PANEL

DESIGN_MATRIX = f"""
    WITH {COHORT_CTES},
    kept AS (
        SELECT *, response != min(response) OVER () AS other_response, sex != min(sex) OVER () AS other_sex,
               project_id != min(project_id) OVER () AS other_project
        FROM cohort WHERE age IS NOT NULL AND sex IS NOT NULL AND {" + ".join(PANEL)} != 0),
    entries AS (
        SELECT "sample", subject_id,
               unnest(['Intercept', 'time', 'age', 'response[T.yes]', 'response[T.yes]:time',
                       'sex[T.' || sex || ']', 'C(project_id)[T.' || project_id || ']']) AS term,
               unnest([1, time, age, other_response::INT, other_response::INT * time,
                       other_sex::INT, other_project::INT])::DOUBLE AS value
        FROM kept)
    SELECT * FROM entries WHERE value != 0"""
