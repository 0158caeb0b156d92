import gzip
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, right
from pyspark.sql.types import StructType

from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    settings,
    table,
    write_parquet,
)
from wattmill import schema
from wattmill.errors import InputError, WattmillError
from wattmill.plans.ingestion import load_buildings, load_readings
from wattmill.session import run_concurrently
from wattmill.sources import csv_input, csv_lines, filesystem, stored_table
from wattmill.sources.csv_tables import read_csv, write_csv
from wattmill.sources.run import Run
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import read_buildings, read_input
from wattmill.sources.workspace import materialized, scratch_scope, get_shared_folder


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_csv_round_trip_overwrites_previous_output(spark, tmp_path):
    records = [
        (2**62, ' a, "b" ', datetime(2024, 3, 10, 2, 30), 0.1 + 0.2),
        (1, None, None, None),
    ]
    df = table(
        spark, "id long, text string, timestamp timestamp_ntz, x double", records
    )
    path = str(tmp_path / "out")
    write_csv(spark.range(5), path)
    write_csv(df.coalesce(1), path)
    assert_same_rows(read_csv(spark, path, df.schema), records)
    (output_file,) = Path(path).glob("*.csv")
    assert output_file.read_text().splitlines()[::2] == ["id,text,timestamp,x", "1,,,"]


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "result/notes").mkdir(parents=True)
    (tmp_path / "result/notes/plan.txt").write_text("keep me")
    with pytest.raises(InputError, match="Will not replace"):
        write_csv(spark.range(1), str(tmp_path / "result"))
    with pytest.raises(InputError, match="Will not replace"):
        Run(spark, "job", str(tmp_path)).write_table("result", spark.range(1))
    assert (tmp_path / "result/notes/plan.txt").exists()


def test_read_csv_resolves_columns_by_name_or_infers_schema(spark, tmp_path):
    path = tmp_path / "indexed.csv"
    path.write_text(",b,a\n0,1.5,7\n1,,8\n")
    assert_same_rows(
        read_csv(spark, str(path), StructType.fromDDL("a long, b double")),
        [(7, 1.5), (8, None)],
    )
    assert read_csv(spark, str(path)).dtypes[1:] == [("b", "double"), ("a", "int")]


def test_read_input_is_consistent_across_parquet_csv_and_catalog(spark, tmp_path):
    records = [(2, 7, 0, timestamp_at(0), 1.5), (4, 7, None, timestamp_at(1), NAN)]
    write_parquet(tmp_path / "readings.parquet", schema.READINGS_SCHEMA, records)
    table(spark, schema.READINGS_SCHEMA, records).createOrReplaceTempView(
        "some_readings"
    )
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text(
        ",building_id,meter,timestamp,meter_reading\n0,7,0.0,2024-01-01 00:00:00,1.5\n"
    )
    (tmp_path / "csv/b.csv.gz").write_bytes(
        gzip.compress(
            b"meter_reading,timestamp,meter,building_id\r\nNaN,2024-01-01T01:00:00,,7"
        )
    )
    for location in (
        f"{tmp_path}/readings.parquet",
        f"{tmp_path}/csv",
        "table:some_readings",
    ):
        sorted_df = (
            read_input(spark, location, schema.READINGS_SCHEMA)
            .orderBy("row_id")
            .drop("row_id")
        )
        assert sorted_df.collect() == [records[0][1:], (7, None, timestamp_at(1), None)]


@pytest.mark.parametrize("unsplit_bytes", [csv_input.UNSPLIT_BYTES, 0])
@pytest.mark.parametrize("note", ["plain", '"a\n1,2,""b"""'])
def test_csv_files_with_identical_headers_use_native_reader(
    spark, tmp_path, monkeypatch, unsplit_bytes, note
):
    monkeypatch.setattr(csv_input, "UNSPLIT_BYTES", unsplit_bytes)
    monkeypatch.delattr(csv_lines, "parse_files")
    for name, ids in {"a": range(100), "b": range(100, 150)}.items():
        lines = (f"{i},{i},NA,{note},null\n" for i in ids)
        (tmp_path / f"{name}.csv").write_text(
            "".join([",building_id,meter,note,timestamp\n", *lines])
        )
    (tmp_path / "readme.txt").write_text("not a table")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = (
            read_input(spark, f"{tmp_path}/*.csv", schema.REQUESTS_SCHEMA)
            .orderBy("row_id")
            .drop("row_id")
        )
    assert df.collect() == [(i, None, None) for i in range(150)]


# Synthetic, deliberately malformed CSV files.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("building_id,meter,timestamp\n1,0,\n\n1,x,\n", "line 4: unreadable meter"),
        ("building_id,meter,timestamp\n1,0\n", "line 2: 2 fields, not 3"),
        ("building_id,timestamp\n1,\n", "no column meter"),
    ],
)
def test_malformed_csv_raises_input_error(spark, tmp_path, content, message):
    (tmp_path / "requests.csv").write_text(content)
    with pytest.raises(InputError, match=message):
        read_input(spark, str(tmp_path / "requests.csv"), schema.REQUESTS_SCHEMA)


def test_missing_files_duplicate_keys_and_missing_columns_raise_input_error(
    spark, tmp_path
):
    path = str(tmp_path / "buildings.parquet")
    with pytest.raises(InputError, match="no data files"):
        read_buildings(spark, path)
    write_parquet(path, schema.BUILDINGS_SCHEMA, [(5, 0, "Shop", 1, None, None)] * 2)
    with pytest.raises(InputError, match="building 5 more than once"):
        read_buildings(spark, path)
    with pytest.raises(InputError, match="no column row_id, meter, timestamp"):
        read_input(spark, path, schema.REQUESTS_SCHEMA)


def test_row_ids_and_line_numbers_are_independent_of_split_size(spark, tmp_path):
    (tmp_path / "files").mkdir()
    # Every hundredth line is deliberately corrupted.
    lines = [
        f"{line_no},{'x' if line_no % 100 == 0 else 0}" for line_no in range(2, 1001)
    ]
    (tmp_path / "files/file_id=0.csv").write_text(
        "\n".join(["building_id,meter", *lines])
    )
    (tmp_path / "files/file_id=1.csv").write_text(f"meter,building_id\n1,{2**32 + 2}\n")
    for split_size in ("128m", "700"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            run = Run(spark, "load", str(tmp_path / "out"))
            readings_df = load_readings(str(tmp_path / "files"), run)
        expected_ids = [
            row_id for row_id in [*range(2, 1001), 2**32 + 2] if row_id % 100
        ]
        assert_same_rows(
            readings_df.select("row_id", "building_id"), zip(expected_ids, expected_ids)
        )
        assert_same_rows(
            spark.read.parquet(run.path("readings_quarantine")).select(
                "line_no", "reason", "line"
            ),
            [
                (line_no, "unreadable meter", f"{line_no},x")
                for line_no in range(100, 1001, 100)
            ],
        )


def test_adding_file_preserves_existing_row_ids(spark, tmp_path):
    (tmp_path / "files").mkdir()
    loads = []
    for name in ("b.csv", "a.csv"):
        (tmp_path / "files" / name).write_text("building_id\n1\n2\n")
        loads.append(
            set(
                load_readings(
                    str(tmp_path / "files"), Run(spark, "load", f"{tmp_path}/out")
                ).collect()
            )
        )
    assert loads[0] < loads[1] and len({row.row_id for row in loads[1]}) == 4


def test_land_deliveries_deduplicates_files_into_one_directory(spark, tmp_path):
    deliveries_df = spark.range(3000).selectExpr(
        "least(id, 2) AS file_id", "repeat('é', least(id, 2)) AS content"
    )
    csv_lines.land_deliveries(deliveries_df, str(tmp_path))
    content_by_file = {path.name: path.read_text() for path in tmp_path.glob("[!._]*")}
    assert content_by_file == {
        "file_id=0.csv": "",
        "file_id=1.csv": "é",
        "file_id=2.csv": "éé",
    }


def test_duplicate_and_null_building_ids_are_quarantined(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text("building_id,site_id\n1,0\n2,0\n,0\n")
    (tmp_path / "files/b.csv").write_text("building_id,site_id\n2,9\n")
    run = Run(spark, "load", str(tmp_path / "out"))
    assert [
        row.building_id
        for row in load_buildings(str(tmp_path / "files"), run).collect()
    ] == [1]
    quarantine_df = spark.read.parquet(run.path("buildings_quarantine"))
    assert_same_rows(
        quarantine_df.select(right("file_path", lit(5)), "line_no", "reason"),
        [
            ("a.csv", 3, "repeated building_id"),
            ("a.csv", 4, "no building_id"),
            ("b.csv", 2, "repeated building_id"),
        ],
    )


def test_rerun_overwrites_all_partitions_and_preserves_previous_metrics(
    spark, tmp_path
):
    first_run, second_run = (Run(spark, "job", str(tmp_path)) for _ in range(2))
    first_run.record("figures", {"rows": 3})
    first_run.write_table(
        "result", spark.range(3).selectExpr("id AS part", "id"), "part"
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        result_df = second_run.write_table(
            "result", spark.range(1).selectExpr("id AS part", "7 AS id"), "part"
        )
    assert_same_rows(result_df, [(0, 7)])
    assert first_run.recorded("figures") == {"rows": 3}
    assert second_run.recorded("run")["run_id"] != first_run.run_id


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    retained_files = get_input_files(materialized(spark.range(3)))
    with scratch_scope() as retain:
        retained_files += get_input_files(retain(spark.range(3)))
        (temp_files,) = run_concurrently(
            spark, lambda: get_input_files(materialized(spark.range(3)))
        )
        assert all(path.exists() for path in temp_files)
    assert not any(path.exists() for path in temp_files)
    shared_root = urlparse(get_shared_folder(spark)).path
    assert all(
        path.exists() and path.is_relative_to(shared_root) for path in retained_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WattmillError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture
def stored(spark, tmp_path):
    table_schema = StructType.fromDDL(
        "id long, timestamp timestamp_ntz, value double, versions long"
    )
    return StoredTable(
        spark,
        str(tmp_path / "table"),
        table_schema,
        ["id"],
        {"versions": F.sum("versions")},
    )


def test_upsert_is_idempotent_per_batch(spark, stored):
    assert stored.read().count() == 0
    stored.upsert(
        table(spark, stored.schema, [(1, timestamp_at(0), 1.0, 1), (2, None, 2.0, 1)]),
        batch=0,
    )
    for _ in range(2):
        stored.upsert(
            table(spark, stored.schema, [(1, timestamp_at(0), None, 1)]), batch=1
        )
    stored.upsert(table(spark, stored.schema, []))
    assert stored.last_batch() == 2
    assert_same_rows(stored.read(), [(1, timestamp_at(0), None, 2), (2, None, 2.0, 1)])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, stored):
    stored.upsert(table(spark, stored.schema, [(1, timestamp_at(0), 1.0, 1)]))
    uncommitted_file = (
        f"{stored.path}/batch=1/kind=changes/stored_month=2024-05-01/part-0.parquet"
    )
    write_parquet(uncommitted_file, stored.schema, [(9, timestamp_at(3000), 9.0, 1)])
    assert_same_rows(stored.read(), [(1, timestamp_at(0), 1.0, 1)])
    stored.upsert(table(spark, stored.schema, [(2, timestamp_at(0), 2.0, 1)]))
    assert_same_rows(
        stored.read(), [(1, timestamp_at(0), 1.0, 1), (2, timestamp_at(0), 2.0, 1)]
    )


def test_compaction_preserves_rows_and_supports_later_upserts(spark, stored):
    for value in (1.0, 2.0):
        stored.upsert(
            table(
                spark,
                stored.schema,
                [(1, timestamp_at(0), value, 1), (2, timestamp_at(900), value, 1)],
            )
        )
    assert len(stored.compact()) == 2
    assert stored.compact() == []
    assert all("kind=snapshot" in path.parts for path in get_input_files(stored.read()))
    stored.upsert(table(spark, stored.schema, [(1, timestamp_at(0), 3.0, 1)]))
    assert_same_rows(
        stored.read(), [(1, timestamp_at(0), 3.0, 3), (2, timestamp_at(900), 2.0, 2)]
    )
    probe_df = table(
        spark,
        "id long, timestamp timestamp_ntz",
        [(1, timestamp_at(5)), (2, timestamp_at(5)), (2, None)],
    )
    assert_same_rows(stored.matching(probe_df, ["id"]), [(1, timestamp_at(0), 3.0, 3)])


def test_upsert_skips_unchanged_rows(spark, stored):
    records = [(1, timestamp_at(0), None, 1), (2, timestamp_at(0), 2.0, 1)]
    stored.upsert(table(spark, stored.schema, records))
    updates_df = table(spark, stored.schema, [records[0], (2, timestamp_at(0), 3.0, 1)])
    stored.upsert(updates_df, stored=stored.matching(updates_df, ["id"]))
    assert [
        row.id for row in spark.read.parquet(f"{stored.path}/batch=1").collect()
    ] == [2]


def test_batches_are_auto_compacted_without_directory_listing(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDED_BATCHES", 2)
    stored.upsert(table(spark, stored.schema, [(0, timestamp_at(0), 0.0, 1)]))
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "glob")
        for batch_id in range(1, 13):
            stored.upsert(
                table(
                    spark,
                    stored.schema,
                    [(batch_id % 2, timestamp_at(0), float(batch_id), 1)],
                )
            )
            assert (
                len({path.parents[1] for path in get_input_files(stored.read())})
                == (batch_id + 1).bit_count()
            )
    Path(stored.path, "._LATEST.crc").unlink()
    Path(stored.path, "_LATEST").write_text("1")
    assert_same_rows(
        stored.read(), [(0, timestamp_at(0), 12.0, 7), (1, timestamp_at(0), 11.0, 6)]
    )


def test_matching_prunes_scan_when_late_rows_span_all_days(
    spark, tmp_path, monkeypatch
):
    def collect_and_record_scan_count(result_df):
        rows = result_df.collect()
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return rows

    num_days, scanned_row_counts = 20, []
    timestamp_expr = (
        f"TIMESTAMP_NTZ '2024-01-20' + make_dt_interval(id % {num_days}) AS timestamp"
    )
    df = spark.range(0, 600_000, 1, 1).selectExpr(
        "id", "id DIV 200 AS building_id", timestamp_expr
    )
    stored = StoredTable(
        spark, str(tmp_path), df.schema, ["id"], bucket_by="building_id"
    )
    monkeypatch.setattr(stored_table, "PAGE_ROWS", 200)
    for batch_id in range(9):
        stored.upsert(df.filter(df.id % 9 == batch_id))
    monkeypatch.setattr(stored_table, "materialized", collect_and_record_scan_count)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_rows = stored.matching(df.filter("id % 30001 = 0"), ["building_id"])
    assert (
        len(matched_rows) == num_days * 10
        and len({row.timestamp for row in matched_rows}) == num_days
    )
    assert scanned_row_counts[0] < 600_000 / 20
