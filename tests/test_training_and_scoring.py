"""End-to-end tests for the training and scoring jobs and their feature tables."""

import csv
import math
import re
from collections import Counter
from datetime import date
from pathlib import Path
from statistics import fmean, median

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    r_squared,
    run_sql,
    table,
    write_parquet,
    write_tables,
)
from wattmill import schema
from wattmill.errors import ModelNotFoundError, NoTrainingRowsError
from wattmill.ml.boosting import BoostingSettings
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import Grid
from wattmill.plans.backlog import BackfillStore
from wattmill.plans.demand import compute_site_demand
from wattmill.plans.preparation import Dimensions
from wattmill.plans.request_files import score_files
from wattmill.plans.scoring import PREDICTION_COLUMNS, predict_requests, score
from wattmill.plans.training import fit_untuned, train
from wattmill.plans.training_set import (
    Balancing,
    TrainingOptions,
    build_training_rows,
    write_training_matrix,
)
from wattmill.queries import preparation
from wattmill.queries.preparation_sql import ENRICHED_TRIMMED_READINGS, READINGS_IN_KWH
from wattmill.sources.csv_tables import read_csv, write_csv
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder

PARAM_GRID = Grid(rounds=(1, 2), depth=(5,), learning_rate=(0.5,), leaf_penalty=(2,))
TRAINING_TABLES = ("meter_readings", "buildings", "training_weather")
SCORING_TABLES = ("scoring_requests", "buildings", "scoring_weather")


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture(scope="module")
def kept(odd_dir):
    columns, rows = run_sql(odd_dir, ENRICHED_TRIMMED_READINGS)
    return {row[0]: dict(zip(columns, row)) for row in rows}


@pytest.fixture(scope="module")
def matrix(spark, odd_dir):
    return preparation.build_training_features(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(spark, data, model_folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("training"))
    return train(
        spark,
        *map(data.location, TRAINING_TABLES),
        model_folder,
        output_dir,
        PARAM_GRID,
    )


@pytest.fixture(scope="module")
def scored(spark, data, trained, model_folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("scoring"))
    return score(spark, model_folder, *map(data.location, SCORING_TABLES), output_dir)


def expected_features(rows):
    """Compute the numeric features and one-hot indicators of enriched readings in plain Python."""
    categories = [
        (column, category)
        for column in ("site_id", "primary_use")
        for category in sorted({row[column] for row in rows} - {None})
    ] + [("meter", code) for code in range(4)]
    return [
        (
            *(row[name] for name in schema.NUMERIC_FEATURES),
            [int(row[c] == category) for c, category in categories],
        )
        for row in rows
    ]


def test_training_matrix_is_balanced_sample_of_trimmed_readings(matrix, kept):
    sampled_rows = [kept[row_id] for row_id in {row.row_id for row in matrix}]
    minority_count = min(Counter(row["meter"] for row in kept.values()).values())
    assert Counter(row["meter"] for row in sampled_rows) == dict.fromkeys(
        range(4), minority_count
    )
    features = expected_features(sampled_rows)
    assert_same_rows(
        matrix,
        [(r["row_id"], r["meter_reading"], *f) for r, f in zip(sampled_rows, features)],
    )


def test_oversampled_matrix_has_log_transformed_label(spark, odd_dir, kept):
    result = preparation.build_training_features_log_oversampled(
        spark, odd_dir
    ).collect()
    valid_rows = [row for row in kept.values() if row["meter_reading"] > -1]
    copy_counts = Counter(row.row_id for row in result)
    majority_count = max(Counter(row["meter"] for row in valid_rows).values())
    assert Counter(kept[row.row_id]["meter"] for row in result) == dict.fromkeys(
        range(4), majority_count
    )
    assert_same_rows(
        result,
        [
            (row["row_id"], copy_no, math.log1p(row["meter_reading"]), *features)
            for row, features in zip(valid_rows, expected_features(valid_rows))
            for copy_no in range(max(copy_counts[row["row_id"]], 1))
        ],
    )


def test_oversampled_matrix_joins_once_and_explodes_last(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(Run, "write_table", lambda run, name, df: df)
    options = TrainingOptions(balancing=Balancing.OVERSAMPLE)
    plan = get_executed_plan(
        write_training_matrix(
            data.training, Run(spark, "features", str(tmp_path)), options
        )
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(building_id#\d+L, timestamp#", plan)
        )
        == 1
    )
    assert plan.rindex("Generate explode") < plan.index("Join")


def test_wide_matrix_has_one_column_per_feature(spark, sample_dir, tmp_path):
    run = Run(spark, "features", str(tmp_path))
    wide_df = write_training_matrix(
        DataFolder(spark, sample_dir).training, run, wide=True
    )
    feature_names = [
        name
        for _, name in sorted(spark.read.parquet(run.path("feature_names")).collect())
    ]
    assert wide_df.columns == ["row_id", "meter_reading", *feature_names]
    minority_count = min(run.recorded("meter_class_counts").values())
    assert wide_df.groupBy().sum(*wide_df.columns[-4:]).first() == (minority_count,) * 4


def test_units_are_converted_before_outlier_trimming(data, odd_dir):
    training_df = build_training_rows(
        data.training, TrainingOptions(fix_units=True, balancing=Balancing.NONE)
    )
    _, expected = run_sql(
        odd_dir,
        f"""SELECT row_id, meter_reading FROM ({READINGS_IN_KWH})
            WHERE building_id IS NOT NULL AND timestamp IS NOT NULL AND meter BETWEEN 0 AND 3
            QUALIFY abs(meter_reading - avg(meter_reading) OVER ()) < stddev(meter_reading) OVER ()""",
    )
    assert_same_rows(training_df.select("row_id", "label"), expected)


def test_training_holds_out_20_percent_for_testing(trained, matrix):
    test_rows = trained.predictions.collect()
    assert len(test_rows) == len(matrix) - len(matrix) * 4 // 5
    assert {(row.row_id, row.actual) for row in test_rows} <= {
        row[:2] for row in matrix
    }
    assert r_squared([(row.actual, row.predicted) for row in test_rows]) > 0.5


def test_training_records_metrics_and_artifacts(spark, trained, matrix, model_folder):
    recorded = trained.run.recorded
    pairs = trained.predictions.select("actual", "predicted").collect()
    assert recorded("metrics")["r2"] == pytest.approx(r_squared(pairs))
    assert recorded("metrics")["mae"] == pytest.approx(
        fmean(abs(a - p) for a, p in pairs)
    )
    assert (
        recorded("chosen_parameters")["rounds"]
        == recorded("grid_search")[0]["best_round"]
    )
    assert len(recorded("grid_search")) == 2
    assert len(recorded("cross_validation")["rmse_by_fold"]) == 3
    assert sum(
        feature["importance"] for feature in recorded("feature_importance")
    ) == pytest.approx(100)
    assert spark.read.parquet(
        trained.run.path("feature_importance")
    ).count() == 17 + len(matrix[0].indicators)
    assert (
        spark.read.parquet(trained.run.path("loss_history")).first().run_id
        == trained.run.run_id
    )
    assert len(recorded("missing_values")) == 5 + 6 + 10
    assert (len(recorded("buildings_fills")), len(recorded("weather_fills"))) == (3, 28)
    defaults_df = (
        ModelStore(spark, model_folder).load(trained.version).features.defaults
    )
    defaults = dict(defaults_df.drop("feature_no").collect())
    for name in schema.NUMERIC_FEATURES:
        assert defaults[name] == pytest.approx(
            median(r[name] for r in matrix if r[name] is not None)
        )


def test_training_raises_when_trimming_removes_all_rows(spark, tmp_path):
    constant_readings = [
        (row_id, 1, 0, timestamp_at(row_id), 5.0) for row_id in range(9)
    ]
    data = DataFolder(spark, write_tables(tmp_path, meter_readings=constant_readings))
    with pytest.raises(NoTrainingRowsError, match="Nothing to train on"):
        train(
            spark,
            *map(data.location, TRAINING_TABLES),
            f"{tmp_path}/m",
            f"{tmp_path}/out",
            PARAM_GRID,
        )
    with pytest.raises(ModelNotFoundError):
        score(
            spark,
            f"{tmp_path}/m",
            *map(data.location, SCORING_TABLES),
            f"{tmp_path}/out",
        )


def test_every_request_gets_one_prediction(data, scored):
    assert_same_rows(
        scored.select(*schema.REQUESTS_SCHEMA.names), data["scoring_requests"]
    )
    predictions_by_key = {}
    for _, building_id, meter, timestamp, predicted in scored.select(
        *PREDICTION_COLUMNS
    ).collect():
        assert (
            predicted is None
            if None in (building_id, timestamp)
            else 0 <= predicted < math.inf
        )
        assert (
            predictions_by_key.setdefault((building_id, meter, timestamp), predicted)
            == predicted
        )


def test_scoring_reads_and_writes_csv(
    spark, sample_dir, trained, model_folder, tmp_path
):
    sample = DataFolder(spark, sample_dir)
    for name in SCORING_TABLES:
        write_csv(sample[name], f"{tmp_path}/{name}")
    output_dir = f"{tmp_path}/out"
    expected = score(
        spark, model_folder, *map(sample.location, SCORING_TABLES), output_dir
    )
    expected = expected.select(*PREDICTION_COLUMNS)
    score(
        spark,
        model_folder,
        *(f"{tmp_path}/{name}" for name in SCORING_TABLES),
        output_dir,
    )
    assert read_csv(spark, f"{output_dir}/predictions").columns == list(
        PREDICTION_COLUMNS
    )
    actual = read_csv(spark, f"{output_dir}/predictions", expected.schema)
    assert_same_rows(
        actual,
        [
            (*key, timestamp and timestamp.replace(microsecond=0), value)
            for *key, timestamp, value in expected.collect()
        ],
    )


@pytest.mark.parametrize("extra", [{}, {"note": 'two\nlines, "quoted"'}])
def test_predictions_preserve_request_file_columns(
    spark, data, trained, model_folder, tmp_path, extra
):
    request = {
        "building_id": "1",
        "meter": "0",
        "timestamp": "2025-01-01 00:00:00",
        **extra,
    }
    with open(tmp_path / "requests.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([request, request.values()])
    score(
        spark,
        model_folder,
        f"{tmp_path}/*.csv",
        *map(data.location, SCORING_TABLES[1:]),
        f"{tmp_path}/out",
    )
    part_files = (
        path.read_text().splitlines(keepends=True)
        for path in tmp_path.glob("out/predictions/*.csv")
    )
    (output_row,) = (row for lines in part_files for row in csv.DictReader(lines))
    assert list(output_row) == [*request, "predicted"]
    assert float(output_row.pop("predicted")) >= 0 and output_row == request


def test_each_request_file_is_scored_independently(
    spark, data, trained, model_folder, tmp_path
):
    timestamp = "2025-01-01 00:00:00"
    # The line with an x is deliberately corrupted.
    files = {
        "a.csv": f',meter,note,timestamp,building_id\r\n0,1,"a\r\nb, ""c""",{timestamp},1\r\n1,x,,,\r\n\r\n2,0,5",NA,1\r\n'
        f'3,"0",,{timestamp},1',
        "late +1%/a.csv": f"building_id,meter,timestamp,meter_reading\n1,0,{timestamp},NULL\n",
        "header.csv": "building_id\n",
        "nothing.csv": "",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    dimensions = Dimensions.prepare(data["buildings"], data["scoring_weather"])
    run = Run(spark, "job", str(tmp_path))
    scored_df = score_files(
        ModelStore(spark, model_folder), f"{tmp_path}/in", dimensions, run
    )

    def predict_meters(*meters):
        requests = table(
            spark,
            schema.REQUESTS_SCHEMA,
            [(meter, 1, meter, timestamp_at(366 * 24)) for meter in meters],
        )
        return [
            str(row.predicted)
            for row in sorted(
                predict_requests(trained.model, requests, dimensions).collect()
            )
        ]

    def read_output(name):
        with open(tmp_path / "predictions" / name, newline="") as file:
            return list(csv.reader(file))

    electricity, cooling = predict_meters(0, 1)
    assert read_output("a.csv") == [
        ["", "meter", "note", "timestamp", "building_id", "predicted"],
        ["0", "1", 'a\r\nb, "c"', timestamp, "1", cooling],
        ["2", "0", '5"', "NA", "1", ""],
        ["3", "0", "", timestamp, "1", electricity],
    ]
    assert read_output("late +1%/a.csv")[1:] == [
        ["1", "0", timestamp, "NULL", *predict_meters(0)]
    ]
    assert (read_output("header.csv"), read_output("nothing.csv")) == (
        [["building_id", "predicted"]],
        [["predicted"]],
    )
    assert_same_rows(
        scored_df.selectExpr("record_no", "fields[0]"),
        [(1, "0"), (1, "1"), (2, "2"), (3, "3")],
    )
    assert [
        row.reason for row in spark.read.parquet(run.path("quarantine")).collect()
    ] == ["unreadable meter"]


def test_site_demand_deduplicates_meter_hours_and_converts_to_kwh(spark):
    records = [
        *[
            (1, 1, 0, timestamp_at(0), 999.0),
            (2, 1, 0, timestamp_at(0.5), 100.0),
            (3, 2, 0, timestamp_at(0), 200.0),
            (4, 1, 0, timestamp_at(5), 300.0),
        ],
        *[
            (5, 3, 0, timestamp_at(1), 1.0),
            (6, 99, 0, timestamp_at(2), 2.0),
            (7, 1, 7, timestamp_at(0), 5.0),
            (8, 1, 0, None, None),
        ],
    ]
    predictions = table(
        spark, f"{schema.REQUESTS_SCHEMA.toDDL()}, predicted double", records
    )
    buildings = table(
        spark, "building_id long, site_id long", [(1, 0), (2, 0), (3, None)]
    )
    day = date(2024, 1, 1)
    expected = [
        (0, 0, day, 3, 2, 2, 600 * 0.2931, 300 * 0.2931, timestamp_at(0)),
        (None, 0, day, 2, 2, 2, 3.0, 2.0, timestamp_at(2)),
    ]
    assert_same_rows(compute_site_demand(predictions, buildings), expected)


def test_backfill_resumes_with_pinned_model_and_skips_completed_months(
    spark, data, trained, scored, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/model")
    store.save(trained.model)
    backfill = BackfillStore(spark, f"{tmp_path}/backlog")
    assert backfill.read().count() == 0
    pending_months = backfill.score(data.scoring, store, max_months=3)
    assert pending_months == [
        date(2025, 3, 1),
        date(2026, 1, 1),
        date(9999, 12, 1),
        None,
    ]
    completed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(backfill.folder).rglob("*.parquet")
    }

    uncommitted_path = (
        f"{backfill.folder}/predictions/month_start=2025-03-01/part-0.parquet"
    )
    write_parquet(
        uncommitted_path, schema.REQUESTS_SCHEMA, [(1, 1, 0, timestamp_at(0))]
    )
    assert backfill.read().filter("row_id = 1").count() == 0
    store.save(fit_untuned(data.training, BoostingSettings(rounds=1, depth=1)))

    assert backfill.score(data.scoring, store, months_per_step=2) == []
    assert_same_rows(
        backfill.read().drop("month_start"), scored.select(*PREDICTION_COLUMNS)
    )
    assert {
        path: path.stat().st_mtime_ns for path in completed_mtimes
    } == completed_mtimes
