"""Descriptive statistics and chart data.

``shares`` always has the shape returned by ``cohort_percentages``: one row per sample, one percentage column per
population. Summaries with exact quantiles read it more than once, so callers should materialize it.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions import (
    aggregates,
    centred_sums,
    constant_rows,
    literal,
    position_in,
    quoted,
    round_half_even,
    stacked,
)
from cohortlens.operators.composition import unpivot_populations, without_failed_runs
from cohortlens.operators.joins import skew_join, union_all
from cohortlens.operators.ranking import exact_quantiles, add_row_number
from cohortlens.runtime import materialize, materialize_lookup
from cohortlens.schema import PANEL

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
BIN_WIDTH = 0.5

# Box plot scopes and the SQL predicate that selects the samples for each.
SCOPES = {"all": "true", "baseline": "time = 0"}

# At this accuracy, the quantile sketch's rank error is at most 0.025% of the rows.
SKETCH_ACCURACY = 4000

_GROUP_KEYS = ["population", "response"]
_BOX_PLOT_KEYS = ["scope", *_GROUP_KEYS]


def panel_sort_key(panel: Sequence[str] = PANEL) -> Column:
    """Return a sort key that puts ``population`` in panel order."""
    return expr(position_in(panel, "population"))


def add_chart_position(
    df: DataFrame, panel: Sequence[str] = PANEL, then_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``position`` column that numbers rows in panel order, then non-responders before responders."""
    numbered, _ = add_row_number(
        df, [panel_sort_key(panel), "response", *then_by], "position"
    )
    return numbered.selectExpr("position", *map(quoted, df.columns))


def compute_medians(
    shares: DataFrame,
    by: Sequence[str],
    panel: Sequence[str] = PANEL,
    **extra_aggs: str,
) -> DataFrame:
    """Compute the exact ``median``, ``n`` and any extra aggregates of ``percentage`` per group."""
    long_df = unpivot_populations(shares, panel)
    group_stats = long_df.groupBy(*by).agg(
        *aggregates(n="count(percentage)", **extra_aggs)
    )
    return group_stats.join(
        exact_quantiles(long_df, by, "percentage", {"median": 0.5}).drop("n"),
        list(by),
        "left",
    )


def median_overview(
    shares: DataFrame, panel: Sequence[str] = PANEL, quartiles: DataFrame | None = None
) -> DataFrame:
    """Return the unrounded ``median_pct`` per population and response, reusing box plot ``quartiles`` if given."""
    if quartiles is None:
        medians = compute_medians(shares, _GROUP_KEYS, panel)
    else:
        medians = (
            unpivot_populations(shares, panel)
            .select(*_GROUP_KEYS)
            .distinct()
            .join(quartiles, _GROUP_KEYS, "left")
        )
    return medians.selectExpr(*_GROUP_KEYS, "median AS median_pct")


def descriptive_summary(shares: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Compute the mean, median and sample standard deviation per population and response, to 2 decimal places."""
    summary = compute_medians(
        shares,
        _GROUP_KEYS,
        panel,
        mean="avg(percentage)",
        std="stddev_samp(percentage)",
    )
    return summary.selectExpr(
        *_GROUP_KEYS,
        *(
            f"{round_half_even(name, 2)} AS {name}"
            for name in ("mean", "median", "std")
        ),
    )


def distribution_profile(shares: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Compute each population's range, mean, median and bias-corrected skewness, for assessing normality."""
    agg_exprs = {
        name: f"{name}(percentage)" for name in ("min", "max", "mean", "skewness")
    }
    populations = constant_rows(shares.sparkSession, population=panel)
    skewness_sql = "if(min = max, 0D, skewness * sqrt(n * (n - 1D)) / (n - 2))"
    return populations.join(
        compute_medians(shares, ["population"], panel, **agg_exprs),
        "population",
        "left",
    ).selectExpr(
        "population",
        "coalesce(n, 0) AS n",
        "min",
        "max",
        "mean",
        "median",
        f"if(n > 2, {skewness_sql}, NULL) AS skewness",
    )


def time_trend(shares: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Compute the mean percentage and its standard error per population, response and day, numbered in chart order."""
    stat_funcs = {"mean": "avg", "std": "stddev_samp", "count": "count"}
    agg_exprs = {
        f"{name}_{stat}": f"{func}({quoted(name)})"
        for name in panel
        for stat, func in stat_funcs.items()
    }
    daily_stats = shares.groupBy("response", "time").agg(*aggregates(**agg_exprs))
    per_population = (
        [literal(name), *(quoted(f"{name}_{stat}") for stat in stat_funcs)]
        for name in panel
    )
    long_df = daily_stats.selectExpr(
        "response", "time", stacked(["population", *stat_funcs], per_population)
    )
    trend = long_df.selectExpr(
        *_GROUP_KEYS, "time", *stat_funcs, "try_divide(std, sqrt(count)) AS sem"
    )
    return add_chart_position(trend, panel, then_by=["time"])


def subgroup_summary(shares: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Compute counts, mean and standard deviation by response, cubed over project, sex and age band.

    Rolled-up dimensions are labelled ``all``. Samples are aggregated once at the finest grain, and only those
    aggregates are cubed. Each subject belongs to one finest-grain subgroup, so even distinct counts are additive.
    """
    dimensions = ["project_id", "sex", "age_band"]
    sum_exprs = {name: centred_sums(quoted(name)) for name in panel}
    base_aggregates = (
        without_failed_runs(shares, panel)
        .selectExpr(
            "subject_id",
            "response",
            "project_id",
            "coalesce(sex, 'unknown') AS sex",
            "coalesce(string(age - pmod(age, 10)), 'unknown') AS age_band",
            *map(quoted, panel),
        )
        .groupBy("response", *dimensions)
        .agg(*aggregates(subjects="count(DISTINCT subject_id)", **sum_exprs))
    )
    cube_sql = stacked(
        dimensions, product(*([dim, "string(NULL)"] for dim in dimensions))
    )
    partials = unpivot_populations(base_aggregates, panel, "sums").selectExpr(
        *_GROUP_KEYS, cube_sql, "subjects", "sums.*"
    )
    return pool_moments(
        partials, [*_GROUP_KEYS, *dimensions], subjects="sum(subjects)"
    ).selectExpr(
        *_GROUP_KEYS,
        *(f"coalesce({dim}, 'all') AS {dim}" for dim in dimensions),
        "count AS samples",
        "subjects",
        "mean",
        "std",
    )


def pool_moments(
    partials: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Merge a small number of partial ``centred_sums`` per group into ``count``, ``mean``, ``squares`` and ``std``.

    A partial with negated count and squares is subtracted. Only differences of means are squared (Chan, Golub
    and LeVeque, 1983), which stays numerically stable when the variance is tiny relative to the mean.
    """
    window = f"(PARTITION BY {', '.join(map(quoted, by))})"
    mean_offset_sql = f"try_divide(sum(count * (mean - _lowest)) OVER {window}, sum(count) OVER {window})"
    squares_sql = (
        "greatest(sum(squares + count * pow(mean - _lowest - _excess, 2)), 0D)"
    )
    return (
        partials.selectExpr("*", f"min(mean) OVER {window} AS _lowest")
        .selectExpr("*", f"{mean_offset_sql} AS _excess")
        .groupBy(*by)
        .agg(
            *aggregates(
                count="sum(count)",
                mean="max(_lowest + _excess)",
                squares=squares_sql,
                **extra_aggs,
            )
        )
        .where("count > 0")
        .selectExpr("*", "sqrt(try_divide(squares, count - 1)) AS std")
    )


def density_histogram(
    frequencies: DataFrame, bin_width: float = BIN_WIDTH
) -> DataFrame:
    """Return the non-empty histogram bins of each population's percentages, normalized to a total area of 1."""
    width_sql = literal(float(bin_width))
    bins = materialize(
        frequencies.selectExpr("population", f"floor(percentage / {width_sql}) AS bin")
        .groupBy("population", "bin")
        .agg(*aggregates(count="count(bin)"))
        .where("count > 0")
    )
    totals = bins.groupBy("population").agg(*aggregates(total="sum(count)"))
    return skew_join(bins, totals, ["population"]).selectExpr(
        "population",
        "bin",
        f"bin * {width_sql} AS bin_start",
        f"(bin + 1D) * {width_sql} AS bin_end",
        "count",
        f"count / ({width_sql} * total) AS density",
    )


class BoxPlots:
    """Box plots per scope, population and response. The quartiles are computed once, on construction."""

    def __init__(
        self,
        shares: DataFrame,
        scopes: Sequence[str] = tuple(SCOPES),
        panel: Sequence[str] = PANEL,
    ):
        scopes_sql = stacked(
            ["scope", "in_scope"], ([literal(scope), SCOPES[scope]] for scope in scopes)
        )
        long_df = unpivot_populations(
            shares.selectExpr("*", scopes_sql).where("in_scope"), panel
        )
        quartiles = materialize_lookup(
            exact_quantiles(long_df, _BOX_PLOT_KEYS, "percentage", QUARTILES)
        )
        fence_offset = f"{literal(IQR_MULTIPLIER)} * (q3 - q1)"
        side_sql = f"CASE WHEN percentage < q1 - {fence_offset} THEN 'low' WHEN percentage > q3 + {fence_offset} THEN 'high' END"
        self._placed = skew_join(long_df, quartiles, _BOX_PLOT_KEYS).selectExpr(
            "*", f"{side_sql} AS side"
        )

    def summary(self) -> DataFrame:
        """Return the quartiles, whiskers (the outermost values within the fences) and outlier count."""
        return self._placed.groupBy(*_BOX_PLOT_KEYS, "n", *QUARTILES).agg(
            *aggregates(
                lower_whisker="min(percentage) FILTER (WHERE side IS NULL)",
                upper_whisker="max(percentage) FILTER (WHERE side IS NULL)",
                outliers="count(side)",
            )
        )

    def outliers(self) -> DataFrame:
        """Return the samples outside the fences, with ``side`` set to low or high."""
        outliers_df = self._placed.where("side IS NOT NULL")
        return outliers_df.selectExpr(
            *_BOX_PLOT_KEYS, "sample", "subject_id", "time", "percentage", "side"
        )


def estimate_quartiles(
    shares: DataFrame, by: Sequence[str], panel: Sequence[str] = PANEL
) -> DataFrame:
    """Compute exact ``n``, ``min`` and ``max``, and quartiles from one mergeable sketch, per group and population."""
    quantiles_sql = f"array({', '.join(map(literal, QUARTILES.values()))})"
    agg_exprs = {
        name: f"""struct(count({column}) AS n, min({column}) AS min, max({column}) AS max,
                         percentile_approx({column}, {quantiles_sql}, {SKETCH_ACCURACY}) AS quartiles)"""
        for name, column in zip(panel, map(quoted, panel))
    }
    return (
        unpivot_populations(
            shares.groupBy(*by).agg(*aggregates(**agg_exprs)), panel, "box"
        )
        .where("box.n > 0")
        .selectExpr(
            *by,
            "population",
            "box.n",
            "box.min",
            *(
                f"box.quartiles[{index}] AS {name}"
                for index, name in enumerate(QUARTILES)
            ),
            "box.max",
        )
    )


def dashboard_overview(kpis: DataFrame, median_pcts: DataFrame) -> DataFrame:
    """Union ``cohort_kpis`` and ``median_overview`` in long format: metric, population, response and value."""
    unpivot_sql = stacked(
        ["metric", "value"],
        ([literal(name), f"double({name})"] for name in kpis.columns),
    )
    return union_all(
        [
            median_pcts.selectExpr(
                "'median_pct' AS metric", *_GROUP_KEYS, "median_pct AS value"
            ),
            kpis.selectExpr(unpivot_sql, "'all' AS population", "'all' AS response"),
        ]
    )
