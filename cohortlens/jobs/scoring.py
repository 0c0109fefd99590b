"""Jobs that train a response classifier on baseline composition and score subjects with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.outcome import Outcome
from cohortlens.operators import prediction
from cohortlens.operators.cohorts import RESPONSE_KNOWN, STUDY_COHORT, Cohort
from cohortlens.operators.composition import build_visit_profiles
from cohortlens.runtime import materialize
from cohortlens.sources.files import require_path
from cohortlens.sources.tables import open_trial, write_table

MODEL_TABLE = "response_model"
_BASELINE_DAYS = [0]


def train_response_model(
    spark: SparkSession, store: str, model: str, cohort: Cohort = STUDY_COHORT
) -> Outcome:
    """Fit and save the baseline classifier, then score all subjects, including those with an unknown response."""
    profiles_df = materialize(
        build_visit_profiles(open_trial(spark, store), _BASELINE_DAYS, cohort)
    )
    coefficients_df = prediction.fit_response_classifier(
        profiles_df, prediction.get_feature_columns(_BASELINE_DAYS)
    )
    scores_df = _score_profiles(
        profiles_df, write_table(coefficients_df, model, MODEL_TABLE)
    )
    in_training_sql = f"({RESPONSE_KNOWN}) IS TRUE AS in_training"
    return Outcome(
        scores_df.selectExpr("subject_id", "response", in_training_sql, "probability")
    )


def score_subjects(
    spark: SparkSession,
    store: str,
    model: str,
    output: str,
    cohort: Cohort = STUDY_COHORT,
) -> Outcome:
    """Write each subject's response probability, as predicted by a saved classifier."""
    coefficients_df = spark.read.parquet(
        require_path(spark, f"{model}/{MODEL_TABLE}", "saved model")
    )
    profiles_df = build_visit_profiles(open_trial(spark, store), _BASELINE_DAYS, cohort)
    return Outcome(
        write_table(
            _score_profiles(profiles_df, coefficients_df), output, "response_scores"
        )
    )


def _score_profiles(profiles_df: DataFrame, coefficients_df: DataFrame) -> DataFrame:
    return prediction.score_response(profiles_df, coefficients_df).select(
        "subject_id", "response", "probability"
    )
