"""Test that upserts avoid redundant scans of the input batch. All readings are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import count

from tests.support import NAN, assert_same_rows, timestamp_at, table
from wattmill.errors import InputError
from wattmill.operators import cooccurrence
from wattmill.plans.incremental import upsert_readings, open_prepared_readings_table
from wattmill.schema import READINGS_SCHEMA


@pytest.fixture
def stored(spark, tmp_path):
    return open_prepared_readings_table(spark, str(tmp_path / "prepared"))


def test_upsert_computes_batch_statistics_in_one_scan(spark, stored):
    def count_upsert_scans(records):
        rows_read = spark.sparkContext.accumulator(0)
        counting_rdd = spark.sparkContext.parallelize(records, 1).map(
            lambda record: rows_read.add(1) or record
        )
        upsert_readings(stored, spark.createDataFrame(counting_rdd, READINGS_SCHEMA))
        return rows_read.value / len(records)

    first_batch, second_batch = (
        [(10 * meter + i, i, meter, timestamp_at(i), 1.0) for i in range(10)]
        for meter in (0, 1)
    )
    assert [
        count_upsert_scans(batch) for batch in (first_batch, second_batch, second_batch)
    ] == [3, 4, 2]
    assert_same_rows(
        stored.read(), [(*record, 1, 1, 0, 0) for record in first_batch + second_batch]
    )


def test_upsert_handles_edge_case_rows_duplicate_ids_and_empty_batches(spark, stored):
    def upsert(*records):
        upsert_readings(stored, table(spark, READINGS_SCHEMA, records))

    upsert()
    upsert((1, None, 0, timestamp_at(0), 1.0), (2, 7, 0, None, 1.0))
    assert stored.last_batch() == -1

    pre_epoch = datetime(1969, 12, 31, 23)
    old_row = (5, 7, 0, pre_epoch, 1.0)
    null_meter_row = (6, 7, None, timestamp_at(0), None)
    late_row = (4, 7, 1, pre_epoch, 2.0)
    upsert(old_row, null_meter_row, old_row)
    upsert(late_row, old_row)
    upsert(old_row, (9, 7, 3, timestamp_at(0), NAN))
    with pytest.raises(InputError, match="row_id 6 already stands for"):
        upsert((3, 7, 0, timestamp_at(1), 1.0), (6, 8, None, timestamp_at(0), None))
    pre_epoch_rows = [(*record, 1, 1, 0, 0) for record in (old_row, late_row)]
    assert_same_rows(
        stored.read(),
        [
            *pre_epoch_rows,
            (*null_meter_row, 0, 0, 0, 1),
            (9, 7, 3, timestamp_at(0), None, 0, 0, 0, 1),
        ],
    )


def test_skew_detection_runs_when_building_hour_exceeds_threshold_across_batches(
    spark, stored, monkeypatch
):
    calls = []
    original_fn = cooccurrence._crowded_keys
    monkeypatch.setattr(
        cooccurrence,
        "_crowded_keys",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    batch_size = cooccurrence.CROWDED_GROUP_ROWS - 1
    for batch_no in range(2):
        ids_df = spark.range(batch_no * batch_size, (batch_no + 1) * batch_size)
        batch_df = ids_df.selectExpr(
            "id", "7", "0", "TIMESTAMP_NTZ '2024-01-01'", "1D"
        ).toDF(*READINGS_SCHEMA.names)
        upsert_readings(stored, batch_df)
        assert len(calls) == batch_no
    assert stored.read().groupBy("has_meter_0").agg(count("*")).collect() == [
        (2 * batch_size, 2 * batch_size)
    ]
