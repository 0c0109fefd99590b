"""Reference estimators that use dense design matrices and explicitly enumerate clusters and pairs."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

BASELINE = "response[T.yes]"
TRAJECTORY = "response[T.yes]:time"


@dataclass
class DenseFit:
    coef: dict[str, float]
    robust_se: dict[str, float]
    naive_se: dict[str, float]
    rho: float
    scale: float
    fitted: np.ndarray
    residuals: np.ndarray

    def p_value(self, term: str) -> float:
        return math.erfc(abs(self.coef[term] / self.robust_se[term]) / math.sqrt(2))


def build_design_matrix(df: pd.DataFrame, full: bool = True) -> pd.DataFrame:
    """Build the full model's design matrix, or only the intercept and response columns if ``full`` is false."""
    columns = {"Intercept": np.ones(len(df))}
    if df.response.nunique() == 2:
        columns[BASELINE] = df.response == "yes"
    if full:
        columns |= {"time": df.time, "age": df.age}
        if BASELINE in columns:
            columns[TRAJECTORY] = columns[BASELINE] * df.time
        for factor, label in (("sex", "sex"), ("project_id", "C(project_id)")):
            columns |= {
                f"{label}[T.{level}]": df[factor] == level
                for level in sorted(set(df[factor]))[1:]
            }
    return pd.DataFrame(columns).astype(float)


def fit(
    terms: pd.DataFrame,
    y,
    clusters,
    correlation: str = "Exchangeable",
    gamma: bool = False,
) -> DenseFit | None:
    """Fit a GEE by Fisher scoring with explicit correlation matrices.

    Return None if there is no unique, converged solution with a valid rho.
    """
    x, y = terms.to_numpy(), np.asarray(y, dtype=float)
    n, p = x.shape
    if n <= p or np.linalg.matrix_rank(x) < p:
        return None
    cluster_rows = list(
        pd.Series(range(n)).groupby(np.asarray(clusters)).indices.values()
    )
    by_size = {
        size: np.array([rows for rows in cluster_rows if len(rows) == size])
        for size in set(map(len, cluster_rows))
    }
    pairs = [
        (rows[a], rows[b], b - a)
        for rows in cluster_rows
        for a, b in combinations(range(len(rows)), 2)
    ]
    earlier, later, lag = np.array(pairs, dtype=int).reshape(-1, 3).T

    def build_correlation_matrix(size: int, rho: float) -> np.ndarray:
        lag_matrix = abs(np.subtract.outer(np.arange(size), np.arange(size)))
        return rho ** (
            lag_matrix if correlation == "AR(1)" else np.minimum(lag_matrix, 1)
        )

    def compute_residuals(beta: np.ndarray) -> np.ndarray:
        return y * np.exp(-x @ beta) - 1 if gamma else y - x @ beta

    def compute_bread_and_scores(
        beta: np.ndarray, rho: float
    ) -> tuple[np.ndarray, np.ndarray]:
        resid = compute_residuals(beta)
        information = 0
        scores = []
        for size, rows in by_size.items():
            weighted = x[rows].transpose(0, 2, 1) @ _pseudo_inverse(
                build_correlation_matrix(size, rho)
            )
            information = information + (weighted @ x[rows]).sum(axis=0)
            scores.append((weighted @ resid[rows][:, :, None])[:, :, 0])
        return _pseudo_inverse(information), np.vstack(scores)

    beta, rho = np.eye(p)[0] * (np.log(y.mean()) if gamma else 0), 0.0
    for _ in range(300):
        bread, scores = compute_bread_and_scores(beta, rho)
        step = bread @ scores.sum(axis=0)
        beta, previous_rho = beta + step, rho
        resid = compute_residuals(beta)
        scale = resid @ resid / (n - p)
        if correlation == "Exchangeable" and len(pairs) > p:
            rho = resid[earlier] @ resid[later] / (scale * (len(pairs) - p))
        elif correlation == "AR(1)" and pairs:
            rho = _estimate_ar1_correlation(resid[earlier], resid[later], lag, rho)
        if abs(rho - previous_rho) < 1e-12 and abs(step).max() < 1e-10:
            break
    else:
        return None
    if np.linalg.eigvalsh(build_correlation_matrix(max(by_size), rho))[0] <= 0:
        return None

    bread, scores = compute_bread_and_scores(beta, rho)
    robust_se = np.sqrt(((scores @ bread) ** 2).sum(axis=0))
    naive_se = np.sqrt(scale * np.diag(bread))
    return DenseFit(
        *(dict(zip(terms, values)) for values in (beta, robust_se, naive_se)),
        rho,
        scale,
        x @ beta,
        resid,
    )


def _pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked to start Spark.
    return np.linalg.pinv(matrix, hermitian=True)


def _estimate_ar1_correlation(
    earlier: np.ndarray, later: np.ndarray, lag: np.ndarray, rho: float
) -> float:
    weights = 1 / (1 - rho ** (2 * lag))
    best_rho = min(
        np.arange(0, 1, 0.02), key=lambda r: weights @ (later - r**lag * earlier) ** 2
    )
    low = max(best_rho - 0.02, 0.0)
    high = best_rho + 0.02
    for _ in range(45):
        r = (low + high) / 2
        is_loss_decreasing = (
            weights @ ((later - r**lag * earlier) * lag * r ** (lag - 1) * earlier) > 0
        )
        low, high = (r, high) if is_loss_decreasing else (low, r)
    return low


def fit_logistic(x: np.ndarray, outcome: np.ndarray):
    """Fit a maximum-likelihood logistic regression by Newton's method and return its probability function."""

    def predict_proba(features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-beta[0] - features @ beta[1:]))

    design, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        probs = predict_proba(x)
        beta += np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design, design.T @ (outcome - probs)
        )
    return predict_proba


def auc(scores, is_positive) -> float:
    score_diffs = np.subtract.outer(
        np.asarray(scores)[is_positive], np.asarray(scores)[~is_positive]
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Run k-means++ once to convergence and return the within-cluster sum of squared distances."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]

    def squared_distances() -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    while len(centroids) < k:
        weights = squared_distances().min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
        )
    labels = None
    while not np.array_equal(labels, labels := squared_distances().argmin(axis=1)):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances().min(axis=1).sum()
