"""Expected model query results for a data directory, computed with the dense reference estimators."""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pandas as pd

from cohortlens.plans import frequencies_sql
from cohortlens.plans.inputs_sql import COHORT_CTES
from cohortlens.schema import PANEL
from tests.support import dense
from tests.support.compare import create_duckdb_connection
from tests.support.dense import BASELINE, TRAJECTORY

KEY_TERMS = {"baseline": BASELINE, "trajectory": TRAJECTORY}
CORRELATIONS = ("Independence", "Exchangeable", "AR(1)")


def reference_fdr_adjust(
    p_values: Sequence[float | None],
) -> list[tuple[float | None, bool]]:
    """Return the Benjamini-Hochberg adjusted value and significance flag for each p-value.

    Applies the definition directly, using exact fractions of the p-values rounded to 4 decimal places.
    """
    sorted_p_values = sorted(Fraction(f"{p:.4f}") for p in p_values if p is not None)

    def adjust(p: float) -> tuple[float, bool]:
        p_adj = min(
            q * len(sorted_p_values) / rank
            for rank, q in enumerate(sorted_p_values, 1)
            if q >= Fraction(f"{p:.4f}")
        )
        return float(round(p_adj, 4)), p_adj < Fraction(5, 100)

    return [(None, False) if p is None else adjust(p) for p in p_values]


def fit_full_reference_model(
    df: pd.DataFrame, outcome: str, **options
) -> dense.DenseFit | None:
    return dense.fit(
        dense.build_design_matrix(df), df[outcome], df.subject_id, **options
    )


def _screen_groups(groups: Iterable[tuple[tuple, pd.DataFrame, str]]) -> list[tuple]:
    tests = []
    for key, df, outcome in groups:
        n_subjects = df.subject_id.nunique()
        fit = (
            fit_full_reference_model(df, outcome)
            if n_subjects >= 40 and df.response.nunique() == 2
            else None
        )
        for name, term in KEY_TERMS.items():
            stats = (
                (round(fit.coef[term], 4), round(fit.p_value(term), 4))
                if fit
                else (None, None)
            )
            tests.append((*key, name, n_subjects, *stats))
    return [
        (*test, *adjusted)
        for test, adjusted in zip(
            tests, reference_fdr_adjust([test[-1] for test in tests])
        )
    ]


class ExpectedModels:
    """Reference results for the model queries. A method named after a query returns that query's expected rows."""

    def __init__(self, data_dir: str):
        self._database = create_duckdb_connection(data_dir)

    def _shares(self, samples_cte: str) -> pd.DataFrame:
        df = self._database.sql(
            f"""WITH {COHORT_CTES} SELECT * FROM {samples_cte} JOIN cell_counts USING (sample_id)
                WHERE {" + ".join(PANEL)} != 0 ORDER BY subject_id, time, sample_id"""
        ).df()
        df[list(PANEL)] = (100 * df[list(PANEL)]).div(
            df[list(PANEL)].sum(axis=1), axis=0
        )
        return df

    @cached_property
    def measured(self) -> pd.DataFrame:
        return self._shares("roster")

    @cached_property
    def complete(self) -> pd.DataFrame:
        return self.measured.dropna(subset=["age", "sex"])

    @cached_property
    def fits(self) -> dict[str, dense.DenseFit]:
        return {
            population: fit_full_reference_model(self.complete, population)
            for population in PANEL
        }

    @cached_property
    def _b_cell_fits(self) -> dict[str, dense.DenseFit]:
        return {name: self.response_fit("b_cell", name) for name in CORRELATIONS}

    @cached_property
    def _centered_fits(self) -> dict[str, dense.DenseFit]:
        df = self.complete.assign(time=self.complete.time - 7)
        return {
            name: fit_full_reference_model(df, "b_cell", correlation=name)
            for name in CORRELATIONS[:2]
        }

    def response_fit(self, population: str, correlation: str) -> dense.DenseFit:
        df = self.measured
        return dense.fit(
            dense.build_design_matrix(df, full=False),
            df[population],
            df.subject_id,
            correlation,
        )

    def profiles(self, day: int) -> pd.DataFrame:
        """Return each subject's mean percentages and response on the given day."""
        df = self._shares("treated")
        return (
            df[df.time == day]
            .groupby("subject_id")
            .agg({**dict.fromkeys(PANEL, "mean"), "response": "first"})
        )

    def gee_exchangeable(self) -> list[tuple]:
        return [
            (name, term, f.coef[term], f.rho, f.scale, True)
            for name, f in self.fits.items()
            for term in f.coef
        ]

    def gee_independence(self) -> list[tuple]:
        fits = {
            name: fit_full_reference_model(
                self.complete, name, correlation="Independence"
            )
            for name in PANEL
        }
        return [
            (name, t, f.coef[t], f.robust_se[t], f.naive_se[t])
            for name, f in fits.items()
            for t in f.coef
        ]

    def gee_ar1(self) -> list[tuple]:
        fits = {name: self.response_fit(name, "AR(1)") for name in PANEL}
        return [
            (name, t, f.coef[t], f.robust_se[t], f.rho)
            for name, f in fits.items()
            for t in f.coef
        ]

    def gee_gamma_log(self) -> list[tuple]:
        fits = {
            name: fit_full_reference_model(
                self.complete[self.complete[name] > 0], name, gamma=True
            )
            for name in PANEL
        }
        return [
            (name, t, f.coef[t], f.robust_se[t], f.rho, f.scale)
            for name, f in fits.items()
            for t in f.coef
        ]

    def coefficient_table(self) -> list[tuple]:
        return [
            (
                name,
                term,
                coef,
                se,
                coef / se,
                round(fit.p_value(term), 4),
                coef - 1.959964 * se,
                coef + 1.959964 * se,
            )
            for name, fit in self.fits.items()
            for term, coef, se in zip(
                fit.coef, fit.coef.values(), fit.robust_se.values()
            )
        ]

    def adjusted_tests(self) -> list[tuple]:
        tests = [
            (population, name, round(fit.coef[term], 4), round(fit.p_value(term), 4))
            for population, fit in self.fits.items()
            for name, term in KEY_TERMS.items()
        ]
        return [
            (*test, *adjusted)
            for test, adjusted in zip(
                tests, reference_fdr_adjust([test[-1] for test in tests])
            )
        ]

    def compare_responders(self) -> list[tuple]:
        tests = self.adjusted_tests()
        effects = self.effect_direction()
        return [
            (
                effect[0],
                *baseline[2:4],
                *trajectory[2:4],
                effect[1],
                baseline[4],
                trajectory[4],
                baseline[5],
                trajectory[5],
            )
            for baseline, trajectory, effect in zip(tests[::2], tests[1::2], effects)
        ]

    def significant_findings(self) -> list[tuple]:
        return [
            (name, term, coef, p_adj)
            for name, term, coef, _, p_adj, significant in self.adjusted_tests()
            if significant
        ]

    def results_display(self) -> list[tuple]:
        numeric_labels = (
            "Coef (day 0)",
            "p",
            "Coef x time",
            "p (x time)",
            "Coef (day 7)",
            "p_adj",
            "p_adj (x time)",
        )
        flag_labels, rows = ("Sig", "Sig (x time)"), []
        for position, (population, *values) in enumerate(self.compare_responders(), 1):
            rows += [
                (position, population, label, value, None)
                for label, value in zip(numeric_labels, values)
            ]
            rows += [
                (position, population, label, None, str(value))
                for label, value in zip(flag_labels, values[7:])
            ]
        return rows

    def effect_at_time(self) -> list[tuple]:
        effects = [
            (population, day, round(fit.coef[BASELINE] + day * fit.coef[TRAJECTORY], 4))
            for population, fit in self.fits.items()
            for day in (0, 7, 14)
        ]
        return [
            (*effect, "higher" if effect[-1] > 0 else "lower") for effect in effects
        ]

    def effect_direction(self) -> list[tuple]:
        return [
            (population, *rest)
            for population, day, *rest in self.effect_at_time()
            if day == 7
        ]

    def cross_project_comparison(self) -> list[tuple]:
        projects = self.complete.groupby("project_id")
        return _screen_groups(
            ((project, name), df, name) for project, df in projects for name in PANEL
        )

    def all_cohorts_screen(self) -> list[tuple]:
        complete_df = self._shares("described").dropna(
            subset=["age", "sex", "response"]
        )
        cohorts = complete_df.groupby(
            ["condition_name", "treatment_name", "sample_type"]
        )
        return _screen_groups(
            ((*cohort, name), df, name) for cohort, df in cohorts for name in PANEL
        )

    def panel_compare_responders(self) -> list[tuple]:
        sql = f'WITH {COHORT_CTES} SELECT * FROM ({frequencies_sql.PANEL_FREQUENCIES}) JOIN roster ON "sample" = sample_id'
        complete_df = (
            self._database.sql(sql).df().dropna(subset=["age", "sex", "percentage"])
        )
        return _screen_groups(
            ((name,), df, "percentage")
            for name, df in complete_df.groupby("population")
        )

    def model_summary(self) -> list[tuple]:
        sizes = self.complete.groupby("subject_id").size()
        cluster_stats = (
            sizes.sum(),
            len(sizes),
            sizes.min(),
            sizes.mean(),
            sizes.max(),
            len(sizes) >= 40,
        )
        rows = []
        for population, fit in self.fits.items():
            z = (fit.residuals - fit.residuals.mean()) / fit.residuals.std()
            rows.append(
                (
                    population,
                    *cluster_stats,
                    fit.scale,
                    fit.rho,
                    (z**3).mean(),
                    (z**4).mean() - 3,
                )
            )
        return rows

    def residuals_by_fitted_bin(self) -> list[tuple]:
        return [
            (
                population,
                int(bin_index),
                len(values),
                values.mean(),
                values.std() if len(values) > 1 else None,
            )
            for population, fit in self.fits.items()
            for bin_index, values in pd.Series(fit.residuals).groupby(
                np.floor(fit.fitted * 2)
            )
        ]

    @staticmethod
    def _errors(fit: dense.DenseFit, term: str) -> tuple:
        coef = fit.coef[term]
        robust_se = fit.robust_se[term]
        naive_se = fit.naive_se[term]
        return (
            round(coef, 4),
            round(robust_se, 4),
            round(naive_se, 4),
            round(robust_se / naive_se, 3),
        )

    def robust_vs_naive_se(self) -> list[tuple]:
        fit = self._b_cell_fits["Exchangeable"]
        return [(term, *self._errors(fit, term)) for term in fit.coef]

    def correlation_comparison(self) -> list[tuple]:
        fits = self._b_cell_fits.items()
        return [
            (name, *self._errors(fit, BASELINE), round(fit.p_value(BASELINE), 4))
            for name, fit in fits
        ]

    def working_correlation(self) -> list[tuple]:
        return [
            (
                name,
                7 * row,
                7 * col,
                round(
                    fit.rho ** (abs(row - col) if name == "AR(1)" else int(row != col)),
                    4,
                ),
            )
            for name, fit in self._b_cell_fits.items()
            for row in range(3)
            for col in range(3)
        ]

    def fitted_residuals(self) -> list[tuple]:
        df = self.measured
        fit = self._b_cell_fits["Exchangeable"]
        return list(
            zip(
                df.sample_id,
                df.subject_id,
                df.response,
                df.b_cell,
                fit.fitted,
                fit.residuals,
            )
        )

    def qq_normal(self) -> list[tuple]:
        residuals = np.sort(self._b_cell_fits["Exchangeable"].residuals)
        n = len(residuals)
        positions = [
            1 - 0.5 ** (1 / n),
            *((rank - 0.3175) / (n + 0.365) for rank in range(2, n)),
            0.5 ** (1 / n),
        ]
        quantiles = [NormalDist().inv_cdf(position) for position in positions]
        line_coefs = np.polyfit(quantiles, residuals, 1)
        return [
            (rank, *point, *line_coefs)
            for rank, point in enumerate(zip(quantiles, residuals), 1)
        ]

    def centered_sensitivity(self) -> list[tuple]:
        return [
            (
                name,
                *(
                    round(v, 4)
                    for t in KEY_TERMS.values()
                    for v in (fit.coef[t], fit.robust_se[t], fit.p_value(t))
                ),
            )
            for name, fit in self._centered_fits.items()
        ]

    def leave_one_project_out(self) -> list[tuple]:
        rows = []
        for project in set(self.complete.project_id):
            remaining_df = self.complete[self.complete.project_id != project]
            for population in PANEL:
                fit = fit_full_reference_model(remaining_df, population)
                estimates = (
                    value
                    for term in KEY_TERMS.values()
                    for value in (fit.coef[term], fit.robust_se[term])
                )
                rows.append(
                    (project, population, remaining_df.subject_id.nunique(), *estimates)
                )
        return rows

    def model_validation_report(self) -> list[tuple]:
        sizes = self._database.sql(
            f"WITH {COHORT_CTES} SELECT count(DISTINCT subject_id), count(*) FROM roster"
        ).fetchall()
        return [
            *(
                ("cohort", item, float(size))
                for item, size in zip(("subjects", "samples"), sizes[0])
            ),
            *(("skewness", name, self.measured[name].skew()) for name in PANEL),
            *(("rho", name, fit.rho) for name, fit in self.fits.items()),
            *(
                ("se_ratio", n, f.robust_se[BASELINE] / f.naive_se[BASELINE])
                for n, f in self._b_cell_fits.items()
            ),
            ("qq_line", "slope", self.qq_normal()[0][3]),
            *(
                ("centered_coef", name, fit.coef[BASELINE])
                for name, fit in self._centered_fits.items()
            ),
        ]
