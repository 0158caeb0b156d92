import pytest

from tests.support import assert_matches_sql, assert_same_rows
from wattmill import cli
from wattmill.ml.labels import LabelTransform
from wattmill.ml.store import ModelStore
from wattmill.plans.incremental import open_prepared_readings_table
from wattmill.queries.quality_sql import METER_CLASS_COUNTS
from wattmill.sources.csv_tables import read_csv, write_csv
from wattmill.sources.tables import DataFolder

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    return cli.main(command.split())


def test_train_and_score_from_csv_files_without_row_ids(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    for name in ("meter_readings", "buildings", "training_weather", "scoring_requests"):
        write_csv(data[name].drop("row_id"), f"{tmp_path}/{name}")
    common_args = f"--buildings {tmp_path}/buildings --model {tmp_path}/model --output {tmp_path}/out"
    train_args = (
        f"--readings {tmp_path}/meter_readings --weather {tmp_path}/training_weather"
    )
    score_args = f"--requests {tmp_path}/scoring_requests --weather {data.location('scoring_weather')}"
    grid_args = "--rounds 1 --depth 2 3 --learning-rate 0.5 --leaf-penalty 2"

    assert run(f"score {common_args} {score_args}") == 1
    assert (
        run(
            f"train {common_args} {train_args} {grid_args} --log-label --balancing none --search-on-folds"
        )
        == 0
    )
    assert ModelStore(spark, f"{tmp_path}/model").load().scale == LabelTransform(
        log_label=True
    )
    assert run(f"score {common_args} {score_args}") == 0
    assert (
        read_csv(spark, f"{tmp_path}/out/predictions").count()
        == data["scoring_requests"].count()
    )
    assert (
        run(
            f"score-files {common_args}/files {score_args.replace('--requests', '--files')}"
        )
        == 0
    )
    predictions_df = spark.read.csv(f"{tmp_path}/out/files/predictions", header=True)
    assert_same_rows(
        predictions_df.drop("predicted"),
        spark.read.csv(f"{tmp_path}/scoring_requests", header=True),
    )


def test_load_and_merge_readings(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text(
        "building_id,meter,timestamp\n" + "1,2,2024-01-01 00:00:00\n" * 2
    )
    assert run(f"load readings --files {tmp_path}/files --output {tmp_path}/out") == 0
    assert (
        run(
            f"merge --readings {tmp_path}/out/readings --output {tmp_path}/table --compact"
        )
        == 0
    )
    merged_df = open_prepared_readings_table(spark, f"{tmp_path}/table").read()
    assert [row.has_meter_2 for row in merged_df.collect()] == [2, 2]


def test_merging_csv_files_without_row_ids_is_incremental_and_idempotent(
    spark, tmp_path
):
    for day, expected_count in [(1, 3), (2, 6), (1, 6)]:
        lines = (f"1,{meter},2024-01-0{day} 00:00:00,1.5\n" for meter in range(3))
        (tmp_path / "today.csv").write_text(
            "".join(["building_id,meter,timestamp,meter_reading\n", *lines])
        )
        assert (
            run(f"merge --readings {tmp_path}/today.csv --output {tmp_path}/table") == 0
        )
        assert (
            open_prepared_readings_table(spark, f"{tmp_path}/table").read().count()
            == expected_count
        )
    assert open_prepared_readings_table(spark, f"{tmp_path}/table").last_batch() == 1


def test_stream_resumes_from_checkpoint(odd_dir, tmp_path):
    for _ in range(2):
        assert run(f"stream monitor-feed --data {odd_dir} --output {tmp_path}") == 0
    assert [path.name for path in (tmp_path / "feed_quality").glob("batch=*")] == [
        "batch=0"
    ]


@pytest.mark.parametrize("job", sorted(set(cli.STREAM_JOBS) - {"load-files", "score"}))
def test_every_stream_starts_on_empty_tables(empty_dir, tmp_path, job):
    assert (
        run(
            f"stream {job} --data {empty_dir} --model {tmp_path}/model --output {tmp_path}/out"
        )
        == 0
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in cli.get_named_queries().items()
    )


def test_named_query_writes_result(spark, odd_dir, tmp_path):
    assert run(f"query meter_class_counts --data {odd_dir} --output {tmp_path}") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/meter_class_counts"),
        odd_dir,
        METER_CLASS_COUNTS,
    )
