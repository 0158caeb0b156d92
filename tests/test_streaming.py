"""Tests for streaming jobs across multiple micro-batches, with out-of-order rows and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    fetch_sql_rows,
)
from wattmill.errors import InputError
from wattmill.ml.boosting import BoostingSettings
from wattmill.ml.store import ModelStore
from wattmill.plans.baselines import build_hourly_profile
from wattmill.plans.incremental import upsert_readings, open_prepared_readings_table
from wattmill.plans.preparation import Dimensions
from wattmill.plans.scoring import predict_requests
from wattmill.plans.training import fit_untuned
from wattmill.queries import streams_sql
from wattmill.queries.preparation_sql import PREPARED_READINGS, READINGS
from wattmill.sources import filesystem
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import TABLE_SCHEMAS, DataFolder, Inputs, stream_input
from wattmill.sources.workspace import create_small_table
from wattmill.streaming import files, readings, scoring, weather
from wattmill.streaming.job import StreamJob

NUM_PARTS = 3
SETTINGS = BoostingSettings(rounds=1, depth=6, leaf_penalty=1)


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def arrive(spark, data, tmp_path):
    """Return a helper that writes parts of a table, with unordered row IDs, and reads them as a stream."""

    def write_and_stream(table_name, parts=range(NUM_PARTS)):
        source_table = pq.read_table(data.location(table_name))
        (tmp_path / table_name).mkdir(exist_ok=True)
        for part in parts:
            part_table = source_table.take(
                list(range(part, len(source_table), NUM_PARTS))
            )
            pq.write_table(part_table, tmp_path / table_name / f"{part}.parquet")
        return stream_input(
            spark,
            str(tmp_path / table_name),
            TABLE_SCHEMAS[table_name],
            files_per_batch=1,
        )

    return write_and_stream


@pytest.fixture
def interrupted(monkeypatch):
    """Return a helper that runs a job, fails it after an upsert in its second micro-batch, and restarts it."""

    def run_with_restart(job):
        original_upsert = StoredTable.upsert

        def upsert_and_fail(table, df, batch, stored=None):
            original_upsert(table, df, batch, stored)
            if batch == 1:
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "upsert", upsert_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job.catch_up()
        return job.catch_up()

    return run_with_restart


def test_micro_batches_enable_aqe_for_joins(arrive, folder):
    def select_aqe_setting(df):
        return df.selectExpr(
            f"{df.sparkSession.conf.get('spark.sql.adaptive.enabled')} AS adaptive"
        )

    job = StreamJob.of_batches(
        arrive("meter_readings", [0]), select_aqe_setting, folder, "settings"
    )
    assert job.catch_up().first().adaptive


def test_resume_fails_when_checkpoint_is_missing(arrive, folder):
    job = readings.count_meters(arrive("meter_readings"), folder)
    job.table.upsert(job.table.read())
    with pytest.raises(InputError, match="is gone"):
        job.catch_up()


def test_partitioned_source_stream_includes_partition_column(
    spark, data, folder, tmp_path
):
    data["meter_readings"].write.partitionBy("meter").parquet(
        f"{tmp_path}/meter_readings.parquet"
    )
    job = readings.count_meters(
        DataFolder(spark, str(tmp_path)).stream("meter_readings"), folder
    )
    assert_matches_sql(job.catch_up(), data.path, streams_sql.METERS_PER_BUILDING_HOUR)


def test_enriches_readings(data, arrive, interrupted, folder):
    dimensions = Dimensions.prepare(data["buildings"], data["training_weather"])
    result = interrupted(
        readings.enrich_arrivals(arrive("meter_readings"), dimensions, folder)
    )
    assert_matches_sql(result, data.path, streams_sql.ENRICHED_STREAM_READINGS)


def test_counts_meters_across_compaction(data, arrive, interrupted, folder):
    job = readings.count_meters(arrive("meter_readings", [2, 0]), folder)
    interrupted(job)
    job.table.compact()
    result = readings.count_meters(arrive("meter_readings", [1]), folder).catch_up()
    assert_matches_sql(result, data.path, streams_sql.METERS_PER_BUILDING_HOUR)


def test_keeps_latest_reading_and_quarantines_invalid_keys(
    spark, data, arrive, interrupted, folder
):
    result = interrupted(readings.keep_latest(arrive("meter_readings"), folder))
    assert_matches_sql(result, data.path, streams_sql.LATEST_READINGS)
    invalid_keys_sql = f"""SELECT * FROM ({READINGS}) WHERE building_id IS NULL OR timestamp IS NULL
                   OR meter IS NULL OR meter NOT BETWEEN 0 AND 3"""
    quarantine = StoredTable(
        spark, f"{folder}/quarantine", TABLE_SCHEMAS["meter_readings"]
    )
    assert_matches_sql(quarantine.read(), data.path, invalid_keys_sql)


def test_monitors_feed_quality(data, arrive, interrupted, folder):
    result = interrupted(
        readings.monitor_feed(arrive("meter_readings"), data["buildings"], folder)
    )
    assert_matches_sql(result, data.path, streams_sql.FEED_QUALITY)


def test_tracks_daily_profile_error(data, arrive, interrupted, folder):
    profile = build_hourly_profile(data["meter_readings"])
    result = interrupted(
        readings.track_error(arrive("meter_readings"), profile, folder)
    )
    assert_matches_sql(result, data.path, streams_sql.DAILY_PROFILE_ERROR)


def test_updates_daily_weather_imputation(data, arrive, interrupted, folder):
    result = interrupted(weather.fill_daily(arrive("scoring_weather"), folder))
    assert_matches_sql(
        result.drop("observed"), data.path, streams_sql.WEATHER_FILLED_BY_DAY
    )


def test_joins_weather_arriving_before_with_and_after_requests(
    data, arrive, interrupted, folder
):
    streams = arrive("scoring_requests", []), arrive("scoring_weather", [0])
    job = weather.match_requests(*streams, data["buildings"], folder)
    assert job.catch_up().count() == 0
    arrive("scoring_requests")
    arrive("scoring_weather", [1])
    interrupted(job)
    arrive("scoring_weather", [2])
    assert_matches_sql(job.catch_up(), data.path, streams_sql.MATCHED_WEATHER)


def test_stream_scoring_matches_batch_scoring(spark, data, arrive, interrupted, folder):
    model = fit_untuned(data.training, SETTINGS)
    store = ModelStore(spark, f"{folder}-model")
    store.save(model)
    dimensions = Dimensions.prepare(data["buildings"], data["scoring_weather"])
    result = interrupted(
        scoring.score_arrivals(arrive("scoring_requests"), dimensions, store, folder)
    )
    expected = predict_requests(model, data["scoring_requests"], dimensions)
    assert_same_rows(result.drop("model_version"), expected.drop("model_output"))


def test_retraining_waits_for_enough_new_readings(
    spark, data, arrive, interrupted, folder
):
    store = ModelStore(spark, f"{folder}-model")
    inputs = Inputs(
        arrive("meter_readings"), data["buildings"], data["training_weather"]
    )
    history = interrupted(
        scoring.retrain_on_arrivals(inputs, store, folder, SETTINGS, growth=0.6)
    )
    assert_matches_sql(history, data.path, READINGS)
    rows_per_part = len(fetch_sql_rows(data.path, READINGS)) // NUM_PARTS
    assert store.current_version() == 2
    assert [store.notes(version)["history_rows"] for version in (1, 2)] == [
        rows_per_part,
        2 * rows_per_part,
    ]


def test_each_landing_file_is_loaded_once(spark, tmp_path, interrupted, folder):
    def write_landing_file(file_id, filename):
        # The last line is deliberately corrupted.
        path = Path(tmp_path, "landing", f"file_id={file_id}", filename)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            f"meter,building_id,meter_reading\n0,{file_id},1.5\n0,{file_id},\nx,1,1\n"
        )

    write_landing_file(1, "a.csv")
    write_landing_file(1, "a-again.csv")
    job = files.load_landing_files(spark, str(tmp_path / "landing"), folder)
    job.catch_up()
    write_landing_file(1, "a-once-more.csv")
    write_landing_file(2, "b.csv")
    Path(tmp_path, "landing", "file_id=3.csv").touch()
    assert_same_rows(
        [row[:4] for row in interrupted(job).collect()],
        [(1, 2, 1, 1), (2, 2, 1, 1), (3, 0, 0, 0)],
    )
    loaded_rows = sorted(
        StoredTable(spark, f"{folder}/readings", files.LOADED_READINGS).read().collect()
    )
    assert [row.building_id for row in loaded_rows] == [1, 1, 2, 2]
    assert len({row.row_id for row in loaded_rows}) == 4
    quarantine_df = StoredTable(spark, f"{folder}/quarantine", files.QUARANTINE).read()
    assert_same_rows(
        quarantine_df.drop("file_path"),
        [(file_id, 4, "unreadable meter", "x,1,1") for file_id in (1, 2)],
    )


def test_upsert_is_idempotent_and_order_independent(spark, data, folder):
    table = open_prepared_readings_table(spark, folder)
    readings_df = data.as_stored("meter_readings")
    for part in (2, 0, 2, 1):
        upsert_readings(
            table, readings_df.filter(readings_df.row_id % NUM_PARTS == part)
        )
    assert_matches_sql(table.read(), data.path, PREPARED_READINGS)


def test_upsert_rejects_reused_row_id_and_recovers_from_failed_commit(
    spark, folder, monkeypatch
):
    def upsert_records(*records):
        upsert_readings(
            table, create_small_table(spark, records, TABLE_SCHEMAS["meter_readings"])
        )

    def fail_before_commit(spark, path, text=""):
        if path.endswith("_COMMITTED"):
            raise RuntimeError("stopped for the test")
        original_write_text(spark, path, text)

    table = open_prepared_readings_table(spark, folder)
    original_write_text = filesystem.write_text
    first = (1, 7, 0, timestamp_at(0), 1.0)
    second = (2, 7, 1, timestamp_at(0), 2.0)
    upsert_records(first)
    with pytest.raises(InputError, match="row_id 1 already stands for"):
        upsert_records(second, (1, 8, 0, timestamp_at(900), 1.0))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patch.setattr(filesystem, "write_text", fail_before_commit)
        upsert_records(second)
    assert_same_rows(table.read(), [(*first, 1, 0, 0, 0)])
    upsert_records(second)
    assert_same_rows(table.read(), [(*first, 1, 1, 0, 0), (*second, 1, 1, 0, 0)])
