from statistics import NormalDist

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortlens.functions import (
    exact_mean,
    literal,
    percent_of,
    round_half_even,
    to_integer,
    total_of,
)
from cohortlens.functions.normal import with_normal_quantile
from tests.support.row_by_row import parse_integer

INTEGER_LIKE_STRINGS = st.text(
    "0123456789+- \t\n\x0b\x00\x1f\xa0._e٣", max_size=6
) | st.integers(-(2**64), 2**64).map(str)
few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def evaluate(spark, *expressions: str) -> list:
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


@few_examples
@given(st.lists(INTEGER_LIKE_STRINGS, min_size=30, max_size=60))
@example(
    [
        " +007 ",
        "7.0",
        "1e4",
        "1_000",
        " ",
        "",
        "7\n",
        "7\x85",
        "-0",
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "1",
    ]
)
def test_integers_parse_strictly(spark, texts):
    assert evaluate(spark, *(to_integer(literal(text)) for text in texts)) == [
        parse_integer(text) for text in texts
    ]


@few_examples
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        min_size=20,
        max_size=40,
    )
)
@example(
    ["it's", "\\", "\\'", "\\u0041", "\\%", "${spark.app.name}", "' OR true --", None]
)
def test_sql_literals_round_trip(spark, values):
    assert evaluate(spark, *map(literal, values)) == values


def test_division_by_zero_and_overflow_return_null(spark):
    assert evaluate(
        spark, percent_of("0", "0"), total_of([literal(2**63 - 1), "1L"])
    ) == [None, None]


def test_rounds_half_to_even_and_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark, *(round_half_even(literal(value), 2) for value in (0.125, 0.375, -0.001))
    )
    assert list(map(str, rounded)) == ["0.12", "0.38", "0.0"]


@pytest.mark.parametrize(
    ("total", "expected"), [(201, 1.01), (-201, -1.01), (2**62, 2**62 / 200)]
)
def test_exact_mean_rounds_half_away_from_zero(spark, total, expected):
    df = spark.range(200).selectExpr(f"if(id = 0, {literal(total)}, 0) AS value")
    assert df.selectExpr(exact_mean("value", 2)).first()[0] == expected


def test_normal_quantiles_are_accurate_in_centre_and_tails(spark):
    valid_probabilities = [
        1e-300,
        1e-15,
        1e-9,
        0.001,
        0.074,
        0.076,
        0.3,
        0.5,
        0.7,
        0.93,
        1 - 1e-6,
        1 - 1e-15,
    ]
    df = spark.createDataFrame(
        [(p,) for p in [*valid_probabilities, 0.0, 1.0, None]], "p double"
    )
    quantiles = dict(with_normal_quantile(df, "p", "z").collect())
    for p in valid_probabilities:
        assert quantiles.pop(p) == pytest.approx(
            NormalDist().inv_cdf(p), rel=1e-14, abs=0
        )
    assert set(quantiles.values()) == {None}
