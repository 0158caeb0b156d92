from datetime import datetime
from statistics import fmean, median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import NAN, assert_same_rows, table
from wattmill.operators.imputation import (
    SUPPORTED_STATISTICS,
    FillLevel,
    Imputation,
    impute_by_group,
    impute_overall,
)
from wattmill.plans.preparation import prepare_weather
from wattmill.schema import WEATHER_SCHEMA

AGGREGATES_BY_NAME = {"median": median, "mean": fmean, "min": min, "max": max}


def brute_force_impute(records, column, levels):
    """Return each record's imputed value and fill level using a naive reference implementation."""
    imputed = [
        (record[column], None if record[column] is None else 0) for record in records
    ]
    for level_no, level in enumerate(levels, start=1):
        if level.columns and column not in level.columns:
            continue
        group_keys = [tuple(record[key] for key in level.keys) for record in records]
        previous_values = [value for value, _ in imputed]
        for i, group_key in enumerate(group_keys):
            group_values = [
                v
                for v, key in zip(previous_values, group_keys)
                if key == group_key and v is not None
            ]
            if previous_values[i] is None and group_values and None not in group_key:
                imputed[i] = (
                    AGGREGATES_BY_NAME[level.statistic](group_values),
                    level_no,
                )
    return imputed


@pytest.mark.parametrize(
    ("statistic", "fill"), [("median", 2.5), ("mean", 4), ("min", 1), ("max", 10)]
)
def test_imputes_missing_values_with_group_statistic(spark, statistic, fill):
    unchanged = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", 10.0),
        ("b", None),
        (None, 5.0),
        (None, None),
    ]
    df = table(spark, "key string, `x.y` double", [*unchanged, ("a", None), ("a", NAN)])
    assert_same_rows(
        impute_by_group(df, ["key"], ["x.y"], statistic),
        unchanged + [("a", float(fill))] * 2,
    )


def test_impute_overall_leaves_all_missing_column_null(spark):
    df = table(spark, "x long, y double", [(1, None), (2, NAN), (None, None)])
    assert_same_rows(
        impute_overall(df, ["x", "y"]), [(1.0, None), (2.0, None), (1.5, None)]
    )


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="mode"):
        FillLevel("most_common", "mode")


def test_weather_imputation_cascades_and_groups_across_years(spark):
    def make_record(site_id, day, value, year=2020):
        return (site_id, datetime(year, 1, day), *[value] * 7)

    records = [
        make_record(1, 1, 10.0),
        make_record(1, 1, None),
        make_record(1, 1, None),
        make_record(1, 2, 40.0),
    ]
    records += [make_record(1, 3, None, year=2021), make_record(2, 1, None)]
    weather_df = table(
        spark,
        WEATHER_SCHEMA,
        [(row_id, *record) for row_id, record in enumerate(records)],
    )
    imputed_rows = prepare_weather(weather_df).orderBy("row_id").collect()
    assert [row.cloud_coverage for row in imputed_rows] == [10, 10, 10, 40, 17.5, 10]
    assert [row.wind_speed for row in imputed_rows] == [10, 10, 10, 40, 17.5, None]


_key_strategy = st.sampled_from([0, 1, 2, None])
_value_strategy = st.none() | st.integers(-9, 9).map(float)
_levels = st.builds(
    FillLevel,
    st.uuids().map(str),
    st.sampled_from(SUPPORTED_STATISTICS),
    st.sampled_from([("a", "b"), ("a",), ("b",), ()]),
    st.sampled_from([None, None, ("x",)]),
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(_key_strategy, _key_strategy, _value_strategy, _value_strategy),
        min_size=12,
        max_size=30,
    ),
    st.lists(_levels, min_size=2, max_size=3),
)
def test_cascading_imputation_matches_brute_force(spark, rows, levels):
    records = [dict(zip("abxy", row)) for row in rows]
    df = table(
        spark,
        "id int, a int, b int, x double, y double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    imputed_df = Imputation(df, ["x", "y"], levels).filled(level_suffix="_level")
    expected = zip(
        brute_force_impute(records, "x", levels),
        brute_force_impute(records, "y", levels),
    )
    assert_same_rows(
        imputed_df.select("id", "x", "x_level", "y", "y_level"),
        [(row_id, *x, *y) for row_id, (x, y) in enumerate(expected)],
    )
