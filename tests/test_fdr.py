import random

import pytest

from cohortlens.operators.fdr import adjust_family, adjust_small_family
from tests.support.expected_models import reference_fdr_adjust

pytestmark = pytest.mark.parametrize("adjust", [adjust_family, adjust_small_family])


def collect_fdr_results(spark, adjust, p_values) -> list[tuple]:
    tests_df = spark.createDataFrame(
        list(enumerate(p_values)), "test int, p_value double"
    )
    return [(row.p_adj, row.significant) for row in sorted(adjust(tests_df).collect())]


def test_matches_reference_with_ties_and_nulls(spark, adjust):
    rng = random.Random(8)
    p_values = [
        rng.choice([None, 0.0, 1.0, 0.003, round(rng.random() ** 3, 4)])
        for _ in range(120)
    ]
    assert collect_fdr_results(spark, adjust, p_values) == reference_fdr_adjust(
        p_values
    )


def test_matches_worked_example_with_ten_p_values(spark, adjust):
    p_values = [0.359, 0.531, 0.307, 0.884, 0.298, 0.016, 0.580, 0.285, 0.412, 0.482]
    adjusted = [{0.016: 0.16, 0.884: 0.884}.get(p, 0.6444) for p in p_values]
    assert collect_fdr_results(spark, adjust, p_values) == [
        (p_adj, False) for p_adj in adjusted
    ]


def test_adjusted_p_value_equal_to_alpha_is_not_significant(spark, adjust):
    assert collect_fdr_results(spark, adjust, [0.02] * 4 + [0.9] * 6)[0] == (
        0.05,
        False,
    )


def test_significance_uses_unrounded_adjusted_p_value(spark, adjust):
    assert collect_fdr_results(spark, adjust, [0.0357] * 5 + [0.9] * 2)[0] == (
        0.05,
        True,
    )


def test_p_values_are_rounded_before_adjustment(spark, adjust):
    assert collect_fdr_results(spark, adjust, [0.00004, 0.5, 0.6, 0.7])[0] == (
        0.0,
        True,
    )


def test_all_null_p_values_are_not_significant(spark, adjust):
    assert collect_fdr_results(spark, adjust, [None, None]) == [(None, False)] * 2
