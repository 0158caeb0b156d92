"""Tests that enriched readings are appended without a blocking sort. All readings are synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq

from tests.support import NAN, assert_same_rows, timestamp_at, table, write_parquet
from wattmill.plans.preparation import Dimensions
from wattmill.schema import BUILDING_HOUR_KEY, READINGS_SCHEMA
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import stream_input
from wattmill.streaming.readings import enrich_arrivals


def test_enriched_readings_are_written_in_arrival_order(spark, tmp_path):
    buildings_df = table(spark, "building_id long, site_id long", [(7, 0), (8, None)])
    weather_df = table(
        spark,
        "site_id long, timestamp timestamp_ntz, hour int",
        [(0, timestamp_at(5), 5), (None, timestamp_at(5), 5)],
    )
    valid_rows = [
        (1, 7, 0, timestamp_at(2000), 1.0),
        (2, 8, None, timestamp_at(5), NAN),
        (3, 9, 0, timestamp_at(900), 3.0),
        *[(4, 7, 0, timestamp_at(5), 4.0)] * 2,
    ]
    null_key_rows = [(5, None, 0, timestamp_at(5), 5.0), (6, 7, 0, None, 6.0)]
    write_parquet(
        tmp_path / "landing" / "first.parquet",
        READINGS_SCHEMA,
        valid_rows + null_key_rows,
    )
    readings_stream = stream_input(spark, str(tmp_path / "landing"), READINGS_SCHEMA)

    features_df = enrich_arrivals(
        readings_stream, Dimensions(buildings_df, weather_df), str(tmp_path / "job")
    ).catch_up()

    expected = [
        (1, 1.0, 0, None),
        (2, None, None, None),
        (3, 3.0, None, None),
        *[(4, 4.0, 0, 5)] * 2,
    ]
    assert_same_rows(
        features_df.select("row_id", "meter_reading", "site_id", "hour"), expected
    )
    files = (tmp_path / "job" / "features").rglob("*.parquet")
    assert [pq.ParquetFile(file).read()["row_id"].to_pylist() for file in files] == [
        [1, 2, 3, 4, 4]
    ]


def test_unsorted_batches_can_follow_sorted_batches_and_compact_into_month_partitions(
    spark, tmp_path
):
    sorted_table = StoredTable(spark, str(tmp_path), READINGS_SCHEMA)
    unsorted_table = replace(sorted_table, sort_batches=False)
    first_batch = [(1, 7, 0, timestamp_at(0), 1.0)]
    second_batch = [(2, 7, 0, timestamp_at(900), 2.0), (3, 7, 1, timestamp_at(0), None)]
    sorted_table.upsert(table(spark, READINGS_SCHEMA, first_batch))
    unsorted_table.upsert(table(spark, READINGS_SCHEMA, second_batch))
    unsorted_table.upsert(table(spark, READINGS_SCHEMA, []))
    assert_same_rows(sorted_table.read(), first_batch + second_batch)
    assert_same_rows(
        sorted_table.matching(
            table(spark, READINGS_SCHEMA, first_batch), BUILDING_HOUR_KEY
        ),
        [first_batch[0], second_batch[1]],
    )

    unsorted_table.compact()
    assert len(list(tmp_path.glob("batch=2/kind=snapshot/stored_month=*"))) == 2
    assert_same_rows(unsorted_table.read(), first_batch + second_batch)
