"""Response prediction from cell composition. ``profiles`` is always the output of ``build_visit_profiles``."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cohortlens.functions import aggregates, constant_rows, literal, quoted, stacked
from cohortlens.operators.cohorts import RESPONSE_KNOWN
from cohortlens.operators.composition import profile_column_name
from cohortlens.operators.joins import union_all
from cohortlens.operators.ranking import add_row_number
from cohortlens.runtime import run_concurrently
from cohortlens.schema import PANEL

NUM_FOLDS = 5
INTERCEPT = "Intercept"

_IS_RESPONDER = "response = 'yes'"


def marker_auc(
    profiles: DataFrame, day: int = 0, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Compute each population's AUC: the fraction of responder/non-responder pairs where the responder is higher.

    The AUC is derived from the responders' rank sum (Mann-Whitney U), using average ranks for ties, so no
    pairwise join is needed.
    """
    unpivot_sql = stacked(
        ["population", "value"],
        ([literal(name), quoted(profile_column_name(name, day))] for name in panel),
    )
    long_df = profiles.where(RESPONSE_KNOWN).selectExpr(
        "subject_id", f"{_IS_RESPONDER} AS responded", unpivot_sql
    )
    ranked, row_count = add_row_number(
        long_df, ["population", "value", "subject_id"], "position"
    )
    tie_groups = ranked.groupBy("population", "value").agg(
        *aggregates(
            below=f"(min(position) - 1) % {max(row_count // len(panel), 1)}",
            subjects="count(*)",
            responders="count_if(responded)",
        )
    )
    zero_counts = constant_rows(profiles.sparkSession, population=panel).selectExpr(
        "*", "0 AS subjects", "0 AS responders"
    )
    agg_exprs = aggregates(
        responders="sum(responders)",
        non_responders="sum(subjects - responders)",
        rank_sum="sum(responders * (below + (subjects + 1) / 2D))",
    )
    auc_sql = "try_divide(rank_sum - responders * (responders + 1D) / 2, double(responders) * non_responders)"
    per_population = (
        union_all([tie_groups, zero_counts]).groupBy("population").agg(*agg_exprs)
    )
    return per_population.selectExpr(
        "population", "responders", "non_responders", f"{auc_sql} AS auc"
    )


def get_feature_columns(days: Sequence[int], panel: Sequence[str] = PANEL) -> list[str]:
    """Return the feature column names. The last population is omitted as collinear: it is 100 minus the others."""
    return [
        profile_column_name(population, day)
        for day in days
        for population in panel[:-1]
    ]


def _fit_logistic(
    subjects: DataFrame, features: Sequence[str]
) -> dict[str, float] | None:
    """Return unpenalised maximum-likelihood coefficients by term, or None if a class is missing or any is non-finite."""
    aliased_features = (
        f"{quoted(name)} AS x{index}" for index, name in enumerate(features)
    )
    labelled = subjects.where(RESPONSE_KNOWN).selectExpr(
        f"double({_IS_RESPONDER}) AS label", *aliased_features
    )
    if not labelled.selectExpr("min(label) < max(label)").first()[0]:
        return None
    training_df = VectorAssembler(
        inputCols=labelled.columns[1:], outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(family="binomial", tol=1e-7, maxIter=50).fit(
        training_df
    )
    coefficients = dict(
        zip([INTERCEPT, *features], map(float, [model.intercept, *model.coefficients]))
    )
    return coefficients if all(map(math.isfinite, coefficients.values())) else None


def _probability_sql(coefficients: Mapping[str, float | None]) -> str:
    values = {term: 1 if term == INTERCEPT else quoted(term) for term in coefficients}
    terms = (
        f"double({literal(coef)}) * {values[term]}"
        for term, coef in coefficients.items()
    )
    return f"1 / (1 + exp(-({' + '.join(terms)})))"


def fit_response_classifier(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a logistic regression of response, returning ``term`` and ``coef``. Materialize ``profiles`` first."""
    coefficients = _fit_logistic(profiles, features) or dict.fromkeys(
        [INTERCEPT, *features]
    )
    coefficients_df = constant_rows(
        profiles.sparkSession, term=coefficients, coef=coefficients.values()
    )
    return coefficients_df.selectExpr("term", "double(coef) AS coef")


def score_response(profiles: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add each subject's ``probability`` of responding, using coefficients from ``fit_response_classifier``."""
    coef_by_term = dict(coefficients.select("term", "coef").collect())
    missing_terms = set(coef_by_term) - {INTERCEPT, *profiles.columns}
    if missing_terms:
        raise ValueError(f"the profiles lack the model's terms {sorted(missing_terms)}")
    return profiles.selectExpr("*", f"{_probability_sql(coef_by_term)} AS probability")


def cross_validate_response(
    profiles: DataFrame, features: Sequence[str], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold`` and ``probability``, the out-of-fold predicted probability of response.

    Subjects with a known response are assigned to folds round-robin, ordered by hashed id. If the
    training folds contain only one class, no model can be fitted and the probability defaults to 0.5.
    """
    numbered, _ = add_row_number(
        profiles.where(RESPONSE_KNOWN), [xxhash64("subject_id"), "subject_id"], "turn"
    )
    subjects = numbered.selectExpr(
        "* EXCEPT (turn)", f"(turn - 1) % {num_folds} AS fold"
    )
    fit_tasks = (
        partial(_fit_logistic, subjects.where(f"fold != {fold}"), features)
        for fold in range(num_folds)
    )
    when_clauses = (
        f"WHEN {fold} THEN {_probability_sql(coefficients or {INTERCEPT: 0.0})}"
        for fold, coefficients in enumerate(
            run_concurrently(profiles.sparkSession, *fit_tasks)
        )
    )
    return subjects.selectExpr(
        "*", f"CASE fold {' '.join(when_clauses)} END AS probability"
    )
