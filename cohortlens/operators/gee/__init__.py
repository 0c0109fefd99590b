"""Generalized estimating equations (Liang and Zeger, 1986) for clustered observations.

Spark aggregates the observations in two stages: to sums per cluster, then to moments per *cell*
(the clusters with the same factor levels and size). The coefficients, correlation and robust
covariance are all functions of those moments, so a Gaussian fit scans its input once and iterates
on a table whose size depends on the model rather than the row count. All outcomes and groups are
fitted in the same pass.
"""

from cohortlens.operators.gee.autoregressive import fit_ar1
from cohortlens.operators.gee.exchangeable import fit_gee, fit_leaving_out, fit_moments
from cohortlens.operators.gee.fits import Fits
from cohortlens.operators.gee.gamma import fit_gamma_log
from cohortlens.operators.gee.model import (
    AR1,
    EXCHANGEABLE,
    INDEPENDENCE,
    Model,
    complete_rows,
    design_matrix,
)
from cohortlens.operators.gee.moments import cell_moments, cluster_sums, revised_moments

__all__ = [
    "AR1",
    "EXCHANGEABLE",
    "INDEPENDENCE",
    "Fits",
    "Model",
    "cell_moments",
    "cluster_sums",
    "complete_rows",
    "design_matrix",
    "fit_ar1",
    "fit_gamma_log",
    "fit_gee",
    "fit_leaving_out",
    "fit_moments",
    "revised_moments",
]
