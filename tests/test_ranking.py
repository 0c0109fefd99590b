import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from cohortlens.operators.ranking import exact_quantiles, add_row_number
from tests.support.compare import assert_same_rows

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "highest": 1.0}


def test_row_numbers_are_exact_when_ties_span_range_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, 5, id % 11) AS value")
    numbered_df, count = add_row_number(df, [desc("value"), "id"], "position")

    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    assert count == 3000
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 750
    )


def test_add_row_number_handles_empty_input(spark):
    numbered_df, count = add_row_number(spark.range(0), ["id"], "position")
    assert (numbered_df.collect(), count) == ([], 0)


@pytest.mark.parametrize("max_sorted", [3, 100_000])
def test_quantiles_are_exact_across_distributions(spark, max_sorted):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(30, 5, 4001),
        "crowded": 20 + rng.normal(0, 1e-9, 3000),
        "tied": np.append(np.full(2000, 12.5), rng.uniform(0, 100, 1000)),
        "outside the range": rng.standard_cauchy(2000) * 1e6,
        "neighbouring doubles": np.repeat([1.0, np.nextafter(1.0, 2)], 10),
        "zeros": np.array([0.0, -0.0, 0.0, 100.0]),
        "single": np.array([7.0]),
    }
    df = spark.createDataFrame(
        pd.concat(pd.DataFrame({"name": name, "x": x}) for name, x in groups.items())
    )
    df = df.union(
        spark.sql("VALUES ('smooth', double(NULL)), ('only nulls', double(NULL))")
    )

    expected = [
        (name, len(x), *np.quantile(x, list(QUANTILES.values()), method="hazen"))
        for name, x in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["name"], "x", QUANTILES, max_sorted=max_sorted),
        expected,
        tolerance=1e-15,
    )


def test_quantile_search_terminates_with_infinite_values(spark):
    df = spark.range(101).selectExpr(
        "'one' AS name", "if(id < 3, double('-inf'), -id) AS x"
    )
    assert_same_rows(
        exact_quantiles(df, ["name"], "x", {"median": 0.5}, max_sorted=3),
        [("one", 101, -53.0)],
    )
