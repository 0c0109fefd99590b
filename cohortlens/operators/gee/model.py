"""GEE model specification and design matrix construction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortlens.functions import all_present, literal, quoted, stacked
from cohortlens.runtime import materialize_with_metrics

INDEPENDENCE = "Independence"
EXCHANGEABLE = "Exchangeable"
AR1 = "AR(1)"


class Effect(NamedTuple):
    """A numeric variable, or the constant 1, optionally split by the levels of a factor.

    With a factor, it expands to one term per level except the reference level, which is the first
    in code point order. Each term is named ``prefix + level + suffix``.
    """

    factor: str | None
    variable: str | None
    prefix: str
    suffix: str = ""


@dataclass(frozen=True)
class Model:
    """Specification of the columns a model uses. An intercept is always included.

    Fits are computed from power sums. Centre any numeric column whose mean is many hundreds of times
    its spread, such as a date, or the robust standard errors lose precision.

    Attributes:
        cluster: column that groups correlated observations, such as one subject's samples.
        factors: categorical string columns, each constant within a cluster.
        fixed: numeric columns, each constant within a cluster.
        varying: numeric columns that may change within a cluster.
        interactions: (factor, numeric column) pairs, both of which must be main effects.
        labels: display names for factors in term names. Defaults to the column name.
    """

    cluster: str
    factors: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    varying: tuple[str, ...] = ()
    interactions: tuple[tuple[str, str], ...] = ()
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for factor, variable in self.interactions:
            if factor not in self.factors or variable not in self.variables:
                raise ValueError(
                    f"the interaction {factor}:{variable} needs both as main effects"
                )

    @property
    def variables(self) -> tuple[str, ...]:
        """All numeric columns."""
        return (*self.fixed, *self.varying)

    @property
    def effects(self) -> list[Effect]:
        """The intercept, the main effects and the interactions."""

        def make_factor_effect(factor: str, variable: str | None = None) -> Effect:
            label = self.labels.get(factor, factor)
            return Effect(
                factor,
                variable,
                prefix=f"{label}[T.",
                suffix=f"]:{variable}" if variable else "]",
            )

        return [
            Effect(None, None, "Intercept"),
            *(make_factor_effect(factor) for factor in self.factors),
            *(Effect(None, variable, variable) for variable in self.variables),
            *(make_factor_effect(*interaction) for interaction in self.interactions),
        ]


def complete_rows(
    observations: DataFrame, model: Model, outcomes: Sequence[str]
) -> DataFrame:
    """Drop observations with a missing value in any outcome or model column."""
    return observations.where(
        all_present([model.cluster, *model.factors, *model.variables, *outcomes])
    )


def design_matrix(
    observations: DataFrame,
    model: Model,
    outcomes: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Build the sparse design matrix: one row of ``keep_cols``, ``term`` and ``value`` per non-zero entry."""
    complete_cases = complete_rows(observations, model, outcomes)
    rows, reference_levels = materialize_with_metrics(
        complete_cases.selectExpr(
            *map(quoted, dict.fromkeys([*keep_cols, *model.factors, *model.variables]))
        ),
        _rows="count(*)",
        **{factor: f"min({quoted(factor)})" for factor in model.factors},
    )

    def entry_sql(effect: Effect) -> list[str]:
        value = f"double({quoted(effect.variable) if effect.variable else 1})"
        if effect.factor is None:
            return [literal(effect.prefix), value]
        return [
            f"concat({literal(effect.prefix)}, {quoted(effect.factor)}, {literal(effect.suffix)})",
            f"if({quoted(effect.factor)} = {literal(reference_levels[effect.factor])}, 0D, {value})",
        ]

    return rows.selectExpr(
        *keep_cols, stacked(["term", "value"], map(entry_sql, model.effects))
    ).where("value != 0")
