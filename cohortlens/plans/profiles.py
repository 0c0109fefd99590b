"""Queries that relate a subject's immune profile to treatment response."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import scoring
from cohortlens.operators import clustering, prediction
from cohortlens.operators.composition import profile_column_name, build_visit_profiles
from cohortlens.runtime import materialize, new_scratch_path
from cohortlens.schema import MIDPOINT_DAY, PANEL
from cohortlens.sources.tables import open_trial


def baseline_marker_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each population's baseline percentage as a univariate predictor of response."""
    return prediction.marker_auc(build_visit_profiles(open_trial(spark, data_dir), [0]))


def predict_response_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a response model on baseline composition, save it and score every treated subject."""
    return scoring.train_response_model(
        spark, data_dir, new_scratch_path(spark, "model")
    ).logged()


def predict_response_early_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated response probabilities based on the composition on days 0 and 7."""
    days = [0, MIDPOINT_DAY]
    profiles_df = build_visit_profiles(open_trial(spark, data_dir), days)
    scored_df = prediction.cross_validate_response(
        profiles_df, prediction.get_feature_columns(days)
    )
    return scored_df.select("subject_id", "response", "fold", "probability")


def baseline_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the treated subjects to four clusters by baseline composition."""
    profiles_df = materialize(build_visit_profiles(open_trial(spark, data_dir), [0]))
    clustered_df = clustering.cluster_profiles(
        profiles_df, [profile_column_name(population, 0) for population in PANEL]
    )
    return clustered_df.select("subject_id", "response", "cluster", "distance")
