import math
import random
from statistics import median

import pytest

from tests.support import NAN, assert_same_rows, table
from wattmill.operators import medians
from wattmill.operators.medians import compute_column_medians, group_medians
from wattmill.operators.reshaping import union_all

_chance = random.Random(3)
GROUPS = {
    "even": [1.0, 2.0, 3.0, 10.0],
    "single": [4.0],
    "long tail": [_chance.lognormvariate(0, 6) for _ in range(501)],
    "ties": [float(_chance.randint(0, 2)) for _ in range(400)],
    "constant": [0.1] * 50,
    "two far clusters": [
        cluster * 1e9 + _chance.random() for cluster in (0, 1) for _ in range(60)
    ],
    "last bits": [1 + _chance.randint(0, 999) * 2**-52 for _ in range(200)]
    + [0.0, 50.0],
    "infinite ends": [math.inf, -math.inf] * 3
    + [_chance.uniform(-1, 1) for _ in range(40)],
    "huge range": [1.7e308, -1.7e308] + [_chance.uniform(-1, 1) for _ in range(40)],
    "signed zeros": [0.0, -0.0] * 20 + [-1.0, 1.0, 2.0],
    None: [_chance.random() for _ in range(30)],
}


@pytest.mark.parametrize("max_values", [3, 10_000], ids=["narrowed", "direct"])
def test_medians_are_exact(spark, max_values):
    records = [
        (name, value)
        for name, values in GROUPS.items()
        for value in [*values, None, NAN]
    ]
    df = table(spark, "name string, value double", [*records, ("no values", None)])
    actual = dict(group_medians(df, ["name"], "value", max_values=max_values).collect())
    assert actual == {name: median(values) for name, values in GROUPS.items()}


@pytest.mark.parametrize("max_values", [3, 10_000], ids=["narrowed", "direct"])
def test_weighted_median_matches_median_of_repeated_rows(spark, max_values):
    rng = random.Random(5)
    records = [(i % 20, rng.random(), rng.randint(1, 4)) for i in range(400)]
    df = table(spark, "key int, value double, times long", records)
    assert_same_rows(
        group_medians(df, ["key"], "value", "times", max_values=max_values),
        [
            (
                key,
                median(
                    v for k, v, weight in records if k == key for _ in range(weight)
                ),
            )
            for key in range(20)
        ],
    )


def test_clipping_limits_distinct_values_in_skewed_groups(spark):
    values_df = spark.range(60_000).selectExpr(
        "id % 3 = 0 AS hot", "exp(id / 2000) AS _value", "1L AS _weight"
    )
    oversized_groups = medians._find_oversized_groups(
        values_df, ["hot"], max_values=100
    )
    bounds_df = union_all(
        medians._find_median_bounds(
            values_df, oversized_groups, ["hot"], max_values=100
        )
    )
    clipped_df = medians._clip_to_bounds(values_df, bounds_df, ["hot"], "left")
    distinct_counts_df = (
        clipped_df.select("hot", "_value").distinct().groupBy("hot").count()
    )
    assert all(count <= 100 for _, count in distinct_counts_df.collect())


@pytest.mark.parametrize("row_bound", [None, 4])
def test_column_medians_support_any_numeric_column(spark, row_bound):
    records = [(1, None, 0.5), (2, None, NAN), (3, None, 1.5), (10, None, None)]
    df = table(spark, "`a.b` long, empty double, x float", records)
    assert compute_column_medians(df, df.columns, row_bound) == {
        "a.b": 2.5,
        "empty": None,
        "x": 1.0,
    }
