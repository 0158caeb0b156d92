"""Test the large-table code paths on small synthetic tables by lowering the size thresholds."""

from collections import Counter

import pytest
from pyspark.ml import Estimator
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    r_squared,
    fetch_sql_rows,
    table,
)
from wattmill.ml import model
from wattmill.ml.boosting import BoostingSettings
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import Grid
from wattmill.plans import training
from wattmill.plans.consumption import compute_daily_excess
from wattmill.plans.incremental import upsert_readings, open_prepared_readings_table
from wattmill.plans.meter_faults import find_stuck_runs
from wattmill.plans.preparation import Dimensions
from wattmill.plans.training_set import Balancing, TrainingOptions
from wattmill.queries import (
    consumption,
    consumption_sql,
    models,
    preparation_sql,
    quality,
    quality_sql,
)
from wattmill.schema import READINGS_SCHEMA
from wattmill.sources import workspace
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import DataFolder, Inputs
from wattmill.streaming.scoring import retrain_on_arrivals

SETTINGS = BoostingSettings(rounds=1, depth=3, learning_rate=0.5, leaf_penalty=2.0)


@pytest.fixture
def many_examples(monkeypatch):
    """Treat every training set as too large to cache as vectors or fit with MLlib."""
    monkeypatch.setattr(model, "MAX_VECTOR_EXAMPLES", 0)
    monkeypatch.delattr(model, "cached_examples")
    monkeypatch.delattr(Estimator, "fit")
    monkeypatch.setattr(models, "QUICK_SETTINGS", SETTINGS)


def test_compares_training_options_without_caching_vectors(
    spark, odd_dir, many_examples
):
    rows = models.compare_training_options(spark, odd_dir).collect()
    assert (
        len({(row.log_label, row.balancing) for row in rows})
        == len({row.rmse for row in rows})
        == 4
    )
    assert len({row.test_rows for row in rows}) == 1
    assert max(row.r2 for row in rows) > 0


def test_oversampled_examples_are_reread_without_exploding_rows(
    spark, odd_dir, many_examples, monkeypatch
):
    monkeypatch.setattr(training, "MAX_VECTOR_EXAMPLES", 0)
    options = TrainingOptions(log_label=True, balancing=Balancing.OVERSAMPLE)
    split = training.TrainingSplit.prepare(DataFolder(spark, odd_dir).training, options)
    with split.examples() as examples_df:
        weights_df = examples_df.select("weight")
        assert "Generate" not in get_executed_plan(weights_df)
        assert (
            weights_df.count()
            < sum(weight for (weight,) in weights_df.collect())
            == split.train_count
        )


def test_records_loss_history_for_every_fit_on_large_dataset(
    spark, odd_dir, many_examples, monkeypatch
):
    monkeypatch.setattr(models, "HISTORY_GRID", Grid((2,), (1,), (0.1, 0.5), (2.0,)))
    rows = models.training_loss_history(spark, odd_dir).collect()
    first_round_rmse = {
        (row.stage, row.fit_no): row.train_rmse for row in rows if row.round_no == 1
    }
    assert Counter(stage for stage, _ in first_round_rmse) == {
        "search": 2,
        "fold": 3,
        "refit": 1,
    }
    assert all((row.validation_rmse is None) == (row.stage == "refit") for row in rows)
    assert {
        row.train_rmse < first_round_rmse[row.stage, row.fit_no]
        for row in rows
        if row.round_no == 2
    } == {True}


def test_trains_per_meter_models_without_caching_vectors(spark, odd_dir, many_examples):
    rows = models.train_per_meter_models(spark, odd_dir).collect()
    assert len({row.row_id for row in rows}) == len(rows)
    assert (
        r_squared(
            [(row.actual, row.predicted) for row in rows if row.predicted is not None]
        )
        > 0
    )


def test_training_job_saves_model_trained_on_large_dataset(
    spark, odd_dir, many_examples, tmp_path
):
    input_paths = map(
        DataFolder(spark, odd_dir).location,
        ("meter_readings", "buildings", "training_weather"),
    )
    store = ModelStore(spark, str(tmp_path / "model"))
    result = training.train(
        spark,
        *input_paths,
        store.folder,
        str(tmp_path / "out"),
        Grid((1,), (1, 2), (0.5,), (2.0,)),
    )
    assert r_squared(result.predictions.select("actual", "predicted").collect()) > 0
    assert (
        store.load().trees.featureImportances == result.model.trees.featureImportances
    )
    assert result.model.trees.featureImportances.values.sum() == pytest.approx(1)


def test_multi_task_upsert_skips_replayed_batch(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "HELD_ROWS_PER_TASK", 200)
    readings_df = DataFolder(spark, odd_dir)["meter_readings"]
    target_table = open_prepared_readings_table(spark, str(tmp_path))
    even_ids_df = readings_df.filter("row_id % 2 = 0")
    upsert_readings(target_table, even_ids_df)
    upsert_readings(target_table, readings_df.union(readings_df))
    monkeypatch.delattr(StoredTable, "matching")
    upsert_readings(target_table, even_ids_df)
    assert_matches_sql(target_table.read(), odd_dir, preparation_sql.PREPARED_READINGS)
    assert (
        "Aggregate"
        not in get_executed_plan(target_table.read()).partition("Exchange")[2]
    )


@pytest.fixture
def steady_meters(spark, monkeypatch):
    """Return ten hours of constant readings for 2,000 meters, in one partition ten times the per-task row limit."""
    monkeypatch.setattr(workspace, "HELD_ROWS_PER_TASK", 2000)
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, id % 10)"
    # Avoid a literal: Spark would constant-fold it out of the grouping keys, so the plan would differ from a stored table's.
    zero_expr = "int(id DIV 20000)"
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "id DIV 10", zero_expr, timestamp_expr, f"5D + {zero_expr}"
    )
    return df.toDF(*READINGS_SCHEMA.names)


def test_find_stuck_runs_splits_large_input_partition_across_tasks(steady_meters):
    runs = (
        find_stuck_runs(steady_meters)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [run[:-1] for run in runs],
        [(i, 0, 5.0, timestamp_at(0), timestamp_at(9), 10) for i in range(2000)],
    )
    assert 10 * max(Counter(run.task for run in runs).values()) < 3000


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (quality.stuck_meter_runs, quality_sql.STUCK_RUNS),
        (quality.meter_outages, quality_sql.METER_OUTAGES),
        (consumption.monthly_energy_intensity, consumption_sql.MONTHLY_INTENSITY),
        (consumption.evaluate_baseline_forecast, consumption_sql.FORECAST_METRICS),
    ],
    ids=["stuck", "outages", "intensity", "forecast"],
)
def test_deduplicates_corrected_readings_across_tasks(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(workspace, "HELD_ROWS_PER_TASK", 200)
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_early_stopping_on_large_dataset(spark, odd_dir, many_examples, monkeypatch):
    monkeypatch.setattr(
        models,
        "QUICK_SETTINGS",
        BoostingSettings(depth=1, learning_rate=0.0, leaf_penalty=2.0),
    )
    rows = models.boosting_early_stopping(spark, odd_dir).collect()
    assert sorted((row.round_no, row.is_best) for row in rows) == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_validates_on_unseen_sites_without_caching_vectors(
    spark, odd_dir, many_examples
):
    rows = models.validate_on_unseen_sites(spark, odd_dir).collect()
    site_ids = sorted({row.site_id for row in rows})
    assert len(site_ids) > 1
    assert all(
        row.fold == site_ids.index(row.site_id) % 3 and row.predicted >= 0
        for row in rows
    )


def assert_every_request_is_answered(predictions_df, data_dir):
    expected_sql = "SELECT row_id, building_id IS NOT NULL AND timestamp IS NOT NULL FROM scoring_requests"
    actual_df = predictions_df.selectExpr("row_id", "(predicted >= 0) IS TRUE")
    assert_same_rows(actual_df, fetch_sql_rows(data_dir, expected_sql))


def test_scores_backlog_with_model_trained_on_large_dataset(
    spark, odd_dir, many_examples
):
    assert_every_request_is_answered(
        models.score_requests_with_restart(spark, odd_dir), odd_dir
    )


def test_stream_retrains_without_caching_vectors(
    spark, odd_dir, many_examples, tmp_path
):
    data = DataFolder(spark, odd_dir)
    store = ModelStore(spark, str(tmp_path / "model"))
    inputs = Inputs(
        data.stream("meter_readings"), data["buildings"], data["training_weather"]
    )
    retrain_on_arrivals(inputs, store, str(tmp_path / "job"), SETTINGS).catch_up()
    metadata = store.notes(store.require_version())
    assert metadata["history_rows"] == data["meter_readings"].count()
    assert metadata["metrics"]["r2"] > 0


def test_daily_excess_bounds_partition_size(spark, steady_meters):
    class StubModel:
        def predict(self, df, keep):
            self.sizes = Counter(
                row.task
                for row in df.withColumn("task", spark_partition_id()).collect()
            )
            return df.select(*keep, lit(4.0).alias("predicted"))

    buildings_df = table(spark, "building_id long, site_id long", [(0, 0)])
    weather_df = table(
        spark, "site_id long, timestamp timestamp_ntz", [(0, timestamp_at(0))]
    )
    stub_model = StubModel()
    daily_df = compute_daily_excess(
        stub_model, steady_meters, Dimensions(buildings_df, weather_df)
    )
    assert_same_rows(
        daily_df,
        [(i, 0, timestamp_at(0).date(), 10, 50.0, 40.0, 10.0) for i in range(2000)],
    )
    assert max(stub_model.sizes.values()) < 3000


def test_scores_stream_with_model_trained_on_large_dataset(
    spark, odd_dir, many_examples
):
    assert_every_request_is_answered(
        models.stream_score_requests(spark, odd_dir), odd_dir
    )
