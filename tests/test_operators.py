import pytest
from pyspark.sql.functions import col, desc

from tests.support import NAN, assert_same_rows, settings, table
from wattmill.errors import InputError
from wattmill.operators.cooccurrence import with_cooccurrence_counts
from wattmill.operators.encoding import (
    Category,
    CategoryIndex,
    count_levels,
    learn_categories,
    one_hot_encode,
)
from wattmill.operators.joins import get_latest_per_key, lookup_join
from wattmill.operators.metrics import compute_regression_metrics
from wattmill.operators.numbering import with_running_total
from wattmill.operators.outliers import trim_by_stddev, trim_until_converged
from wattmill.operators.profiling import without_sparse_columns
from wattmill.operators.reshaping import conform_to_defaults


@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, "none")])
def test_lookup_join_handles_mixed_integer_types_and_null_keys(
    spark, match_nulls, for_null
):
    df = table(spark, "key int", [(1,), (1,), (2,), (None,)])
    lookup_df = table(
        spark, "name string, key long", [("one", 1), ("none", None), ("huge", 2**40)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], match_nulls=match_nulls),
        [(1, "one"), (1, "one"), (2, None), (None, for_null)],
    )


def test_get_latest_per_key_keeps_latest_row_with_null_value(spark):
    df = table(
        spark,
        "row_id long, key int, value double",
        [(9, 1, None), (2, 1, 5.0), (3, 2, 6.0)],
    )
    assert_same_rows(get_latest_per_key(df, ["key"]), [(9, 1, None), (3, 2, 6.0)])


@pytest.mark.parametrize("crowded_rows", [3, 1000], ids=["crowded", "ordinary"])
def test_cooccurrence_counts_duplicates_and_ignores_other_codes(spark, crowded_rows):
    records = [(1, 0), (1, 0), (1, 2), (1, 9), (2, None), (3, 1), (3, 2), (None, 0)]
    df = table(
        spark,
        "row_id int, key int, code int",
        [(i, *record) for i, record in enumerate(records)],
    )
    code_by_column = {f"has_{code}": code for code in range(3)}
    expected_counts = {1: (2, 0, 1), 2: (0, 0, 0), 3: (0, 1, 1)}
    assert_same_rows(
        with_cooccurrence_counts(
            df, ["key"], "code", code_by_column, crowded_rows=crowded_rows
        ),
        [
            (row_id, key, code, *expected_counts[key])
            for row_id, (key, code) in enumerate(records)
            if key
        ],
    )


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([0, 1, 2, None, NAN], [1]),
        ([0, 0, 10, 10], [0, 0, 10, 10]),
        ([5], []),
        ([0.1] * 37, []),
        ([1, 2, float("inf")], []),
    ],
    ids=["strict bound", "sample deviation", "one row", "constant", "infinite"],
)
def test_trim_by_stddev(spark, values, kept):
    df = table(spark, "x double", [(value,) for value in values])
    assert sorted(row.x for row in trim_by_stddev(df, "x").collect()) == kept


@pytest.mark.parametrize(("max_passes", "removed"), [(9, [1, 1, 1, 0]), (2, [1, 1])])
def test_iterative_trimming_removes_masked_outliers(spark, max_passes, removed):
    records = [("a", value) for value in [1.0, 2.0] * 30 + [1e3, 1e6, 1e9]] + [
        ("b", 1e9),
        ("c", 1.0),
    ]
    df = table(spark, "label string, x double", records)
    trimmed_df, passes = trim_until_converged(
        df, "x", "label", ["a", "b", "z"], 5, max_passes
    )
    assert [
        trim_pass.removed for trim_pass in passes if trim_pass.label == "a"
    ] == removed
    assert [trim_pass.removed for trim_pass in passes if trim_pass.label != "a"] == [0]
    assert_same_rows(trimmed_df, [*records[: 63 - sum(removed)], ("b", 1e9)])


def test_one_hot_encode_preserves_special_characters_in_column_names(spark):
    df = table(spark, "id int, use string", [(1, "c.d"), (2, "a/b `x`"), (3, None)])
    categories = learn_categories(df, ["use"])
    encoded_df = one_hot_encode(df, categories)
    assert encoded_df.columns == ["id", "use_a/b `x`", "use_c.d"]
    assert_same_rows(encoded_df, [(1, 0, 1), (2, 1, 0), (3, 0, 0)])
    assert one_hot_encode(df, categories, drop=False).columns[:2] == ["id", "use"]


def test_levels_differing_only_in_case_require_array_encoding(spark):
    df = table(spark, "use string", [("shop",), ("Shop",), ("new",), (None,)])
    category = Category("use", ("Shop", "shop"))
    assert [row[0] for row in df.select(category.indicators()).collect()] == [
        [0, 1],
        [1, 0],
        [0, 0],
        [0, 0],
    ]
    with pytest.raises(InputError, match="only in case"):
        one_hot_encode(df, [category])


def test_count_levels_raises_above_max_levels(spark):
    with pytest.raises(InputError, match="more than 5 levels"):
        count_levels(spark.range(6), ["id"], max_levels=5)


def test_saved_category_index_encodes_new_data(spark, tmp_path):
    training_df = table(
        spark, "site long, use string", [(10, "b"), (9, ""), (None, "b")]
    )
    CategoryIndex.learn(training_df, ["site", "use"]).table.write.parquet(
        str(tmp_path / "index")
    )
    index = CategoryIndex(spark.read.parquet(str(tmp_path / "index")))
    new_df = table(
        spark,
        "id int, site long, use string",
        [(1, 10, ""), (2, 11, "b"), (3, None, "B")],
    )
    assert_same_rows(
        index.encode(new_df),
        [(1, 4, [2, 3], ["site_10", "use_"]), (2, 4, [4], ["use_b"]), (3, 4, [], [])],
    )


def test_running_total_accumulates_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(
            spark.range(200), [desc("id")], col("id"), "total"
        )
        assert_same_rows(totals_df, [(i, sum(range(i, 200))) for i in range(200)])


def test_conform_to_defaults_fills_adds_drops_and_reorders_columns(spark):
    df = table(
        spark, "id int, b double, a long, z int", [(1, None, 9, 7), (2, NAN, None, 7)]
    )
    conformed_df = conform_to_defaults(
        df, {"a": 1.0, "b": 2.0, "c": 3.0, "d": None}, keep=["id"]
    )
    assert conformed_df.columns == ["id", "a", "b", "c", "d"]
    assert_same_rows(conformed_df, [(1, 9.0, 2.0, 3.0, None), (2, 1.0, 2.0, 3.0, None)])


def test_drops_sparse_columns_only_above_missing_value_threshold(spark):
    records = [(1.0, None, ""), (None, NAN, ""), (NAN, None, ""), (None, None, "")]
    df = table(spark, "three_quarters double, empty double, blank string", records)
    assert without_sparse_columns(df).rows.columns == ["three_quarters", "blank"]


def test_regression_metrics(spark):
    records = [
        ("a", 0.0, 2.0),
        ("a", 10.0, 8.0),
        ("a", 20.0, 20.0),
        ("a", 30.0, 34.0),
        ("a", 9.0, None),
    ]
    df = table(
        spark,
        "key string, actual double, predicted double",
        records + [("b", 0.1, 1.1)] * 7,
    )
    assert_same_rows(
        compute_regression_metrics(df, by=["key"]),
        [
            ("a", 4, 6.0, 6**0.5, 2.0, 0.952, 100 * 6**0.5 / 30),
            ("b", 7, 1.0, 1.0, 1.0, None, None),
        ],
    )
