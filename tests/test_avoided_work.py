"""Tests that training and scoring avoid redundant and unnecessary computation. All readings are synthetic."""

import pytest
from pyspark.sql.functions import cbrt

from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    table,
    write_parquet,
)
from tests.test_block_boosting import PASSTHROUGH_COLUMNS, create_training_df
from wattmill.ml import block_boosting, features, model
from wattmill.ml.features import FeatureSpace
from wattmill.ml.tuning import Grid
from wattmill.operators import medians
from wattmill.plans import backlog, training
from wattmill.plans.preparation import Dimensions
from wattmill.schema import REQUESTS_SCHEMA
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import DataFolder, stream_input
from wattmill.streaming.scoring import score_arrivals


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a function and returns a list recording the arguments of each call."""

    def spy(target, name):
        calls, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy


@pytest.mark.parametrize("weight", [None, "copies"])
def test_medians_pre_aggregate_duplicate_value_combinations(spark, calls_of, weight):
    column_exprs = {
        "a": "nullif(id % 7, 1)",
        "b": "IF(id % 7 = 2, double('NaN'), id % 7 / 2)",
        "c": "id % 2",
        "d": "NULL",
    }
    columns = (f"double({expr}) AS {name}" for name, expr in column_exprs.items())
    df = spark.range(0, 700, 1, 2).selectExpr("1 + id % 7 AS copies", *columns)
    expected = medians.compute_column_medians(df, list(column_exprs), 700, weight)
    stack_calls = calls_of(medians, "stack_values")
    assert (
        medians.compute_column_medians(
            df, list(column_exprs), None, weight, [["a", "b"], ["c", "d"]]
        )
        == expected
    )
    assert [args[0].count() for args in stack_calls] == [7, 2]


def test_only_refitted_trees_are_converted_to_mllib(
    spark, odd_dir, tmp_path, monkeypatch, calls_of
):
    monkeypatch.setattr(model, "MAX_VECTOR_EXAMPLES", 0)
    input_paths = map(
        DataFolder(spark, odd_dir).location,
        ("meter_readings", "buildings", "training_weather"),
    )
    conversion_calls = calls_of(block_boosting, "_mllib_tree")
    grid = Grid((1,), (1,), (0.5,), (2.0,))
    result = training.train(
        spark, *input_paths, str(tmp_path / "model"), str(tmp_path / "out"), grid
    )
    assert len(conversion_calls) == result.model.trees.getNumTrees == 1
    assert len(result.run.recorded("cross_validation")["rmse_by_fold"]) == 3


@pytest.fixture(scope="module")
def rows(spark):
    return create_training_df(spark, 900)


@pytest.fixture(scope="module")
def space(rows):
    return FeatureSpace.learn(rows.filter("site_id < 20"))


def test_label_only_queries_skip_category_joins(rows, space):
    examples_df = space.vectors(rows, PASSTHROUGH_COLUMNS, compact=True)
    assert "Join" not in get_executed_plan(
        examples_df.filter("row_id > 9").selectExpr("sum(label * weight)")
    )
    assert len(examples_df.select("compact").collect()) == 900


def test_short_vectors_are_built_without_array_concatenation(rows, space, monkeypatch):
    edge_case_df = rows.withColumn("meter", (rows.row_id % 6).cast("int")).replace(
        5, None, "meter"
    )
    vectors_df = space.vectors(edge_case_df, ["row_id"])
    assert "slice(" not in get_executed_plan(vectors_df)
    monkeypatch.setattr(features, "MAX_LISTED_FEATURES", 0)
    assert_same_rows(vectors_df, space.vectors(edge_case_df, ["row_id"]))


class CubeRootModelStub:
    """Stub that acts as both a model and its model store."""

    def require_version(self):
        return 1

    def load(self, version):
        return self

    def predict(self, rows, keep):
        return rows.select(*keep, cbrt("has_meter_0").alias("predicted"))


def test_backfill_step_joins_only_weather_for_its_months(
    spark, odd_dir, tmp_path, calls_of
):
    def collect_months(rows):
        return set(rows.selectExpr("trunc(date(timestamp), 'month')").collect())

    inputs = DataFolder(spark, odd_dir).scoring
    predict_calls = calls_of(backlog, "predict_requests")
    backlog.BackfillStore(spark, str(tmp_path)).score(
        inputs, CubeRootModelStub(), max_months=2, months_per_step=1
    )
    assert len(predict_calls) == 2
    for _, requests_df, dimensions in predict_calls:
        assert collect_months(dimensions.weather) == collect_months(
            requests_df
        ) & collect_months(inputs.weather.dropna(subset="timestamp"))


def test_updating_stored_predictions_evaluates_model_once(spark, tmp_path, calls_of):
    buildings_df = table(spark, "building_id long, site_id long", [(0, 0)])
    weather_df = table(spark, "site_id long, timestamp timestamp_ntz", [])
    write_calls = calls_of(StoredTable, "_write")
    requests_stream = stream_input(spark, str(tmp_path / "landing"), REQUESTS_SCHEMA)
    job = score_arrivals(
        requests_stream,
        Dimensions(buildings_df, weather_df),
        CubeRootModelStub(),
        str(tmp_path / "job"),
    )
    for name, row_ids in {"first": range(3), "second": range(3, 8)}.items():
        write_parquet(
            tmp_path / "landing" / f"{name}.parquet",
            REQUESTS_SCHEMA,
            [(row_id, 0, 0, timestamp_at(0)) for row_id in row_ids],
        )
        predictions_df = job.catch_up()
    assert_same_rows(
        predictions_df.select("row_id", "predicted"),
        [(row_id, 2.0) for row_id in range(8)],
    )
    assert (
        write_calls[-1][1]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("CBRT")
        <= 1
    )
