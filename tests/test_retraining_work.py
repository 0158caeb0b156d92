"""Check that retraining and rescoring avoid unnecessary sorts and filters. All readings are synthetic."""

import pyarrow.parquet as pq

from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    table,
    write_tables,
)
from wattmill.ml.store import ModelStore
from wattmill.plans.preparation import prepare_readings
from wattmill.plans.training_set import build_training_rows
from wattmill.schema import BUILDING_HOUR_KEY, REQUESTS_SCHEMA
from wattmill.sources import stored_table, workspace
from wattmill.sources.tables import DataFolder, Inputs
from wattmill.streaming.scoring import retrain_on_arrivals


def test_unsampled_readings_are_counted_without_window_operator(
    spark, odd_dir, monkeypatch
):
    inputs = DataFolder(spark, odd_dir).training
    expected_df = build_training_rows(inputs)
    monkeypatch.setattr(workspace, "HELD_ROWS_PER_TASK", 200)
    actual_df = build_training_rows(inputs)
    assert "Window" not in get_executed_plan(actual_df)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df)


def test_joined_counts_include_duplicates_and_are_pruned_when_unused(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(workspace, "HELD_ROWS_PER_TASK", 200)
    readings_df = DataFolder(spark, odd_dir)["meter_readings"]
    prepared_df = prepare_readings(readings_df.union(readings_df), few_kept=True)
    assert "Sort" not in get_executed_plan(prepared_df)
    assert "Exchange" not in get_executed_plan(
        prepared_df.filter("meter = 0").select("meter_reading")
    )
    assert_same_rows(prepared_df, prepare_readings(readings_df.union(readings_df)))


def test_history_preserves_arrival_order_within_month_partition(spark, tmp_path):
    readings = [(i, 0, 0, timestamp_at(24 * (39 - i)), None) for i in range(40)]
    data = DataFolder(spark, write_tables(tmp_path / "data", meter_readings=readings))
    inputs = Inputs(
        data.stream("meter_readings"), data["buildings"], data["training_weather"]
    )
    job = retrain_on_arrivals(
        inputs, ModelStore(spark, str(tmp_path / "model")), str(tmp_path / "job")
    )
    assert_same_rows(job.catch_up(), readings)
    (january_file,) = (tmp_path / "job").rglob("stored_month=2024-01-01/*.parquet")
    assert pq.ParquetFile(january_file).read()["row_id"].to_pylist() == list(
        range(9, 40)
    )


def test_matching_avoids_redundant_range_filters_on_incoming_rows(
    spark, tmp_path, monkeypatch
):
    requests = [(i, i % 3, 0, timestamp_at(24 * i)) for i in range(20)]
    stored = stored_table.StoredTable(
        spark, str(tmp_path), REQUESTS_SCHEMA, ["row_id"], bucket_by="building_id"
    )
    stored.upsert(table(spark, REQUESTS_SCHEMA, requests))
    incoming_df = workspace.materialized(table(spark, REQUESTS_SCHEMA, requests[::2]))
    monkeypatch.setattr(stored_table, "materialized", lambda df: df)
    matched_df = stored.matching(incoming_df, BUILDING_HOUR_KEY)
    assert get_executed_plan(matched_df).count("pmod(") <= 2
    assert_same_rows(matched_df, requests[::2])
