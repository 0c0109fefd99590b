"""The standard normal quantile function (inverse CDF) as column arithmetic, since Spark has no built-in."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cohortlens.functions.sql import literal

# Coefficients of the three rational approximations in Wichura (1988), Algorithm AS 241,
# as (numerator, denominator) pairs in ascending order of degree.
_CENTRAL_COEFFICIENTS = (
    (3.3871328727963666080e0, 1.0),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (2.5090809287301226727e3, 5.2264952788528545610e3),
)
_NEAR_TAIL_COEFFICIENTS = (
    (1.42343711074968357734e0, 1.0),
    (4.63033784615654529590e0, 2.05319162663775882187e0),
    (5.76949722146069140550e0, 1.67638483018380384940e0),
    (3.64784832476320460504e0, 6.89767334985100004550e-1),
    (1.27045825245236838258e0, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.65790464350110377720e0, 1.0),
    (5.46378491116411436990e0, 5.99832206555887937690e-1),
    (1.78482653991729133580e0, 1.36929880922735805310e-1),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    return reduce(
        lambda acc, coef: f"({acc} * {x} + {coef})",
        map(literal, reversed(coefficients)),
    )


def _rational_function_sql(
    coefficient_pairs: Sequence[tuple[float, float]], x: str
) -> str:
    numerator, denominator = zip(*coefficient_pairs)
    return f"{_polynomial_sql(numerator, x)} / {_polynomial_sql(denominator, x)}"


def with_normal_quantile(df: DataFrame, probability: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the normal quantile of the SQL expression ``probability``, accurate to 16 digits.

    The result is exactly 0 for 0.5, and null outside the open interval (0, 1).
    """
    quantile_sql = f"""
        CASE WHEN abs(_offset) <= 0.425D THEN _offset * {_rational_function_sql(_CENTRAL_COEFFICIENTS, "_inner")}
             WHEN _depth <= 5D THEN signum(_offset) * {_rational_function_sql(_NEAR_TAIL_COEFFICIENTS, "(_depth - 1.6D)")}
             ELSE signum(_offset) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, "(_depth - 5D)")}
        END"""
    return (
        df.selectExpr("*", f"double({probability}) AS _probability")
        .selectExpr(
            "*",
            "_probability - 0.5D AS _offset",
            "0.180625D - (_probability - 0.5D) * (_probability - 0.5D) AS _inner",
            "sqrt(-ln(least(_probability, 1D - _probability))) AS _depth",
        )
        .selectExpr(*df.columns, f"{quantile_sql} AS {output_col}")
    )
