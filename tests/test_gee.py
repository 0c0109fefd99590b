"""Test the GEE fitting operators on models and data independent of the study."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import gee
from cohortlens.operators.gee import autoregressive, gamma
from cohortlens.operators.gee.lag_sums import compute_lag_sums
from cohortlens.plans import responders
from cohortlens.schema import RESPONSES
from tests.support import dense, made_up
from tests.support.compare import assert_same_rows

ARM_ONLY_MODEL = gee.Model("plot", factors=("arm",))
FULL_MODEL = gee.Model(
    "plot",
    factors=("arm", "site"),
    fixed=("depth",),
    varying=("week", "rain"),
    interactions=(("arm", "week"), ("site", "depth")),
)


def simulate_field_trial(
    sizes, seed: int = 0, persistence: float = 0.6
) -> pd.DataFrame:
    """Simulate one plot (cluster) per entry in `sizes`, with AR(1) errors within each plot."""
    rng, plots = np.random.default_rng(seed), []
    for plot_idx, size in enumerate(sizes):
        errors = rng.normal(size=size)
        for week in range(1, size):
            errors[week] += persistence * errors[week - 1]
        plot_attrs = {
            "plot": f"plot{plot_idx}",
            "arm": "abc"[plot_idx % 3],
            "site": str(rng.choice(["hill", "vale"])),
        }
        covariates = {
            "depth": rng.uniform(1, 9),
            "week": np.arange(size),
            "rain": rng.gamma(2, size=size),
        }
        plots.append(
            pd.DataFrame({**plot_attrs, **covariates, "y": 20 + plot_idx % 3 + errors})
        )
    return pd.concat(plots, ignore_index=True)


def build_arm_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {"Intercept": 1.0, **{f"arm[T.{arm}]": 1.0 * (pdf.arm == arm) for arm in "bc"}}
    )


def assert_same_fit(fits: gee.Fits, expected: dense.DenseFit) -> None:
    expected_rows = [
        (
            term,
            coef,
            expected.robust_se[term],
            expected.naive_se[term],
            expected.rho,
            expected.scale,
            True,
        )
        for term, coef in expected.coef.items()
    ]
    select_exprs = (
        "term",
        "coef",
        "robust_se",
        "naive_se",
        "rho",
        "scale",
        "converged AND well_posed",
    )
    assert_same_rows(
        fits.coefficients().selectExpr(*select_exprs), expected_rows, tolerance=1e-7
    )


def test_fits_multiple_varying_covariates_and_interactions(spark, many_partitions):
    pdf = simulate_field_trial([1, 2, 3, 4, 6] * 12 + [25])
    design = build_arm_design_matrix(pdf).join(pdf[["depth", "week", "rain"]])
    design["site[T.vale]"] = 1.0 * (pdf.site == "vale")
    for indicator, variable in [
        ("arm[T.b]", "week"),
        ("arm[T.c]", "week"),
        ("site[T.vale]", "depth"),
    ]:
        design[f"{indicator}:{variable}"] = design[indicator] * design[variable]
    df = spark.createDataFrame(pdf).repartition(5)
    expected = dense.fit(design, pdf.y, pdf["plot"])

    fits = gee.fit_gee(df, FULL_MODEL, ["y"]).pinned()

    assert_same_fit(fits, expected)
    residuals_df = fits.residuals(df).select("plot", "week", "residual")
    assert_same_rows(
        residuals_df, zip(pdf["plot"], pdf.week, expected.residuals), tolerance=1e-7
    )


def test_supports_high_cardinality_factor(spark):
    df = spark.range(200_000).selectExpr(
        "id div 2 AS plot", "string(id div 4) AS arm", "id % 2 AS week", "id"
    )
    df = df.selectExpr("*", "id div 4 + 3 * week + randn(1) / 100 AS y")
    fits = gee.fit_gee(
        df, gee.Model("plot", factors=("arm",), varying=("week",)), ["y"]
    )
    coefficients = dict(fits.coefficients().select("term", "coef").collect())
    true_coefficients = {
        "Intercept": 0,
        "week": 3,
        **{f"arm[T.{arm}]": arm for arm in range(1, 50_000)},
    }
    assert coefficients == pytest.approx(true_coefficients, abs=0.05)


def test_solver_input_size_is_independent_of_row_count(spark):
    def count_cells(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr(
            "id div 4 AS plot", "string(id div 4 % 3) AS arm", "rand(1) AS y"
        )
        return gee.cell_moments(
            gee.cluster_sums(df, ARM_ONLY_MODEL, ["y"]), ARM_ONLY_MODEL, ["y"]
        ).count()

    assert count_cells(120) == count_cells(120_000) == 3


def test_incremental_moment_update_matches_full_refit(spark):
    df = spark.createDataFrame(simulate_field_trial([1, 2, 3, 4, 6] * 12))
    batch_filters = (
        "week = 0 AND arm != 'c'",
        "week = 1 AND arm != 'c'",
        "week > 1 OR arm = 'c'",
    )
    first_sums, second_sums, new_sums = (
        gee.cluster_sums(df.where(condition), FULL_MODEL, ["y"])
        for condition in batch_filters
    )
    previous_moments = gee.cell_moments(
        gee.cluster_sums(df.where(f"NOT ({batch_filters[2]})"), FULL_MODEL, ["y"]),
        FULL_MODEL,
        ["y"],
    )

    updated_moments = gee.revised_moments(
        previous_moments, first_sums.union(second_sums), new_sums, FULL_MODEL, ["y"]
    )

    expected = gee.fit_gee(df, FULL_MODEL, ["y"]).coefficients()
    assert_same_rows(
        gee.fit_moments(updated_moments, FULL_MODEL, ["y"]).coefficients(),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.parametrize("tuning", [{}, {"block_rows": 100}])
def test_ar1_includes_all_pairs_when_cluster_spans_blocks(
    spark, many_partitions, tuning
):
    pdf = simulate_field_trial([1, 2, 3, 5] * 30 + [400])
    fits = gee.fit_ar1(
        spark.createDataFrame(pdf.sample(frac=1, random_state=0)),
        ARM_ONLY_MODEL,
        ["y"],
        ["week"],
        **tuning,
    )
    assert_same_fit(
        fits, dense.fit(build_arm_design_matrix(pdf), pdf.y, pdf["plot"], "AR(1)")
    )


def test_lag_sums_cover_all_lags_of_large_cluster(spark):
    pdf = (
        simulate_field_trial([30_000, 3, 700], persistence=0.99)
        .assign(arm="a")
        .rename_axis("_position")
        .reset_index()
    )
    lag_sums_pdf = (
        compute_lag_sums(
            spark.createDataFrame(pdf), len(pdf), ARM_ONLY_MODEL, ["y"], 8192
        )
        .toPandas()
        .sort_values("lag")
    )
    assert list(lag_sums_pdf.lag) == list(range(1, 30_000))

    expected = np.zeros((30_000, 5))
    for _, plot in pdf.groupby("plot"):
        y, ones = plot.y.to_numpy(), np.ones(len(plot))
        for col_idx, (current, lagged) in enumerate(
            [(ones, ones), (y, ones), (ones, y), (ones, y * y), (y, y)]
        ):
            expected[1 : len(y), col_idx] += np.correlate(current, lagged, "full")[
                len(y) :
            ]
    np.testing.assert_allclose(np.stack(lag_sums_pdf.moments), expected[1:], rtol=1e-9)


def test_ar1_query_is_exact_for_subject_with_5000_samples(spark, tmp_path):
    pdf = simulate_field_trial([3] * 40 + [5000], persistence=0.9).assign(
        y=lambda pdf: (pdf.y * 1000).round() / 1000
    )
    counts = [(round(y * 1000), 100_000 - round(y * 1000), 0, 0, 0) for y in pdf.y]
    trial = made_up.make_single_cohort_trial(
        list(zip(pdf["plot"], pdf.week.tolist(), counts))
    )
    trial["subjects"] = [
        (*subject[:-1], RESPONSES[subject_idx % 2])
        for subject_idx, subject in enumerate(trial["subjects"])
    ]
    result_df = responders.gee_ar1(
        spark, made_up.write_data_dir(tmp_path, trial)
    ).where("population = 'b_cell'")
    (intercept, rho), (gap, _) = (
        result_df.orderBy("term").select("coef", "rho").collect()
    )

    # Check both fixed-point conditions: the coefficient score equations (using dense matrices)
    # and the estimating equation for rho (using all within-cluster pairs).
    scores = np.zeros(2)
    gradient = 0.0
    curvature = 0.0
    for plot_idx, (_, plot) in enumerate(pdf.groupby("plot", sort=False)):
        residuals = plot.y.to_numpy() - intercept - gap * (plot_idx % 2)
        positions = np.arange(len(plot))
        inverse_row_sums = 1 - rho * ((positions > 0) & (positions < len(plot) - 1))
        assert rho ** np.abs(
            positions[:, None] - positions
        ) @ inverse_row_sums == pytest.approx(1 + rho)
        scores[plot_idx % 2] += inverse_row_sums @ residuals
        for lag in positions[1:]:
            weight = lag * rho ** (lag - 1) / (1 - rho ** (2 * lag))
            lagged = residuals[:-lag]
            gradient += weight * lagged @ (residuals[lag:] - rho**lag * lagged)
            curvature += weight * lag * rho ** (lag - 1) * lagged @ lagged
    assert (
        0.8 < rho < 1
        and abs(gradient / curvature) < 1e-10
        and np.abs(scores).max() < 1e-7
    )


def test_leave_one_site_out_refits_use_all_cores_and_match_dense_fit(spark):
    pdf = simulate_field_trial([3] * 720).assign(
        site=lambda pdf: (pdf.index // 9).map("{:03}".format)
    )
    fits = gee.fit_leaving_out(
        spark.createDataFrame(pdf),
        gee.Model("plot", factors=("arm", "site")),
        ["y"],
        "site",
    )
    refits_pdf = (
        fits.coefficients()
        .selectExpr("*", "spark_partition_id() AS task")
        .where("term = 'arm[T.b]'")
        .toPandas()
    )
    assert len(refits_pdf) == 240 and refits_pdf.task.nunique() == min(
        spark.sparkContext.defaultParallelism, 240
    )
    for site in ("000", "137"):
        subset_pdf = pdf[pdf.site != site]
        design = build_arm_design_matrix(subset_pdf).join(
            pd.get_dummies(subset_pdf.site, drop_first=True, dtype=float)
        )
        expected = dense.fit(design, subset_pdf.y, subset_pdf["plot"])
        refit = refits_pdf[refits_pdf.left_out == site].iloc[0]
        assert refit.coef == pytest.approx(expected.coef[refit.term])
        assert refit.robust_se == pytest.approx(expected.robust_se[refit.term])


@pytest.mark.parametrize("by", [(), ("site",)])
def test_group_below_min_clusters_reports_only_counts(spark, by):
    df = spark.createDataFrame(simulate_field_trial([2, 3, 5]).assign(site="hill"))
    fits_df = gee.fit_gee(df, ARM_ONLY_MODEL, ["y"], by, min_clusters=4).frame
    stats_df = fits_df.select(
        "n_obs",
        "n_clusters",
        "min_cluster_size",
        "max_cluster_size",
        "well_posed",
        "rho",
    )
    assert_same_rows(stats_df, [(10, 3, 2, 5, False, None)])


def test_non_convergence_is_logged(spark, monkeypatch, caplog):
    df = spark.createDataFrame(simulate_field_trial([3] * 20))
    gee.fit_ar1(df, ARM_ONLY_MODEL, ["y"], ["week"]).pinned()
    assert not caplog.text
    monkeypatch.setattr(gamma, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(autoregressive, "MAX_ITERATIONS", 1)
    gee.fit_gamma_log(df, ARM_ONLY_MODEL, ["y"])
    gee.fit_ar1(df, ARM_ONLY_MODEL, ["y"], ["week"]).pinned()
    assert (
        "not settled for y under Exchangeable" in caplog.text
        and "not settled for y under AR(1)" in caplog.text
    )


@pytest.mark.parametrize(("sizes", "persistence"), [([1] * 30, 0.6), ([2] * 60, -0.8)])
def test_ar1_reduces_to_ols_without_positive_correlation(spark, sizes, persistence):
    pdf = simulate_field_trial(sizes, persistence=persistence)
    fits = gee.fit_ar1(spark.createDataFrame(pdf), ARM_ONLY_MODEL, ["y"], ["week"])
    assert_same_fit(
        fits,
        dense.fit(build_arm_design_matrix(pdf), pdf.y, pdf["plot"], "Independence"),
    )


def test_rho_is_zero_with_too_few_pairs(spark):
    pdf = simulate_field_trial([2, 2, 2] + [1] * 20)
    fits = gee.fit_gee(spark.createDataFrame(pdf), ARM_ONLY_MODEL, ["y"])
    assert_same_fit(
        fits,
        dense.fit(build_arm_design_matrix(pdf), pdf.y, pdf["plot"], "Independence"),
    )


def test_degenerate_groups_are_flagged_instead_of_failing(spark):
    balanced_pdf = simulate_field_trial([3] * 20)
    skewed_pdf = simulate_field_trial([1] * 200 + [20])
    groups = {
        "sound": balanced_pdf,
        "too few rows": balanced_pdf.iloc[[0, 3, 6]],
        "collinear": balanced_pdf.assign(depth=5.0),
        "perfect": balanced_pdf.assign(y=12.3),
        "impossible rho": skewed_pdf.assign(
            y=skewed_pdf.y + 500 * (skewed_pdf["plot"] == "plot200")
        ),
    }
    df = spark.createDataFrame(
        pd.concat(pdf.assign(name=name) for name, pdf in groups.items())
    )
    model = gee.Model("plot", factors=("arm",), fixed=("depth",))
    fits = {
        fit.name: fit
        for fit in gee.fit_gee(df, model, ["y"], by=["name"]).frame.collect()
    }

    assert {name for name, fit in fits.items() if fit.well_posed} == {
        "sound",
        "perfect",
    }
    assert [term.coef for term in fits["too few rows"].terms] == [None] * 4
    assert [term.term for term in fits["collinear"].terms if term.coef is None] == [
        "Intercept",
        "depth",
    ]
    assert {(term.robust_se, term.p_value) for term in fits["perfect"].terms} == {
        (0.0, None)
    }


def test_gamma_fit_filters_non_positive_values_per_outcome(spark):
    pdf = simulate_field_trial([3] * 40)
    pdf = pdf.assign(
        y=np.exp(pdf.y / 3).where(pdf.index % 9 > 0, 0.0),
        never=-1.0,
        once=1.0 * (pdf.index == 0),
    )
    fits = gee.fit_gamma_log(
        spark.createDataFrame(pdf), ARM_ONLY_MODEL, ["y", "never", "once"]
    )

    positive_pdf = pdf[pdf.y > 0]
    expected = dense.fit(
        build_arm_design_matrix(positive_pdf),
        positive_pdf.y,
        positive_pdf["plot"],
        gamma=True,
    )
    expected_rows = [
        ("y", term, coef, expected.robust_se[term])
        for term, coef in expected.coef.items()
    ]
    result_df = fits.coefficients().select("outcome", "term", "coef", "robust_se")
    assert_same_rows(
        result_df, [*expected_rows, ("once", "Intercept", None, None)], tolerance=1e-7
    )


def test_rejects_unsupported_models(spark):
    df = spark.createDataFrame(simulate_field_trial([2, 2]))
    with pytest.raises(ValueError, match="main effects"):
        gee.Model("plot", interactions=(("arm", "week"),))
    with pytest.raises(ValueError, match="working correlation"):
        gee.fit_gee(df, ARM_ONLY_MODEL, ["y"], correlations=[gee.AR1])
    with pytest.raises(ValueError, match="factors only"):
        gee.fit_ar1(df, FULL_MODEL, ["y"], ["week"])
