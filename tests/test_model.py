import csv
import math
import random
from dataclasses import replace
from itertools import product
from pathlib import Path
from statistics import fmean

import pytest
from pyspark import SparkContext
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tests.support import assert_same_rows, get_executed_plan, r_squared, table
from wattmill.errors import ModelNotFoundError
from wattmill.ml import boosting
from wattmill.ml.boosting import BoostingSettings, LearningCurve
from wattmill.ml.explanation import EXPLAINED_FEATURES, Explainer
from wattmill.ml.features import FeatureSpace, read_defaults, write_defaults
from wattmill.ml.labels import LabelTransform
from wattmill.ml.model import EnergyModel
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import Grid, HoldoutSplit, predict_out_of_fold, search_grid
from wattmill.schema import NUMERIC_FEATURES

SETTINGS = BoostingSettings(rounds=2, depth=3, learning_rate=0.5, leaf_penalty=1)


def create_training_df(spark, records):
    """Build a training DataFrame from (site, use, meter, area, label) tuples; all other features are null."""
    df = table(
        spark,
        "row_id long, site_id long, primary_use string, meter int, square_feet long, label double",
        [(row_id, *record) for row_id, record in enumerate(records)],
    )
    null_feature_exprs = (
        f"double(NULL) AS {name}" for name in NUMERIC_FEATURES if name != "square_feet"
    )
    return df.selectExpr("*", *null_feature_exprs)


def examples(spark, label_fn, seed, count=200):
    rng = random.Random(seed)
    records = [
        (row_id, [x], label_fn(x, rng), 1)
        for row_id in range(count)
        for x in [rng.random()]
    ]
    df = table(
        spark, "row_id long, features array<double>, label double, weight int", records
    )
    return df.withColumn("features", array_to_vector("features")).coalesce(1)


def noise(_, chance):
    return chance.gauss(0, 1)


def wave(x, _):
    return math.sin(9 * x)


@pytest.fixture(scope="module")
def rows(spark):
    combinations = product(
        [2, 10], ["Shop", "shop", None], range(3), range(100, 900, 100)
    )
    return create_training_df(
        spark,
        [
            (*features, features[3] + 300.0 * (features[1] == "shop"))
            for features in combinations
        ],
    )


@pytest.fixture(scope="module")
def model(rows):
    return EnergyModel.fit(rows, SETTINGS)


def test_numeric_and_indicator_features_default_to_median(spark):
    records = [
        (10, "a", 0, 1, 0.0),
        (10, "a", 0, 2, 0.0),
        (10, None, 0, 3, 0.0),
        (9, "b", 1, 10, 0.0),
    ]
    defaults = dict(
        row[1:]
        for row in sorted(
            FeatureSpace.learn(create_training_df(spark, records)).defaults.collect()
        )
    )
    assert (defaults["square_feet"], defaults["hour"]) == (2.5, None)
    assert list(defaults.items())[len(NUMERIC_FEATURES) :] == [
        ("site_id_9", 0),
        ("site_id_10", 1),
        ("primary_use_a", 0.5),
        ("primary_use_b", 0),
        ("meter_0_ind", 1),
        ("meter_1_ind", 0),
        ("meter_2_ind", 0),
        ("meter_3_ind", 0),
    ]


def test_defaults_file_preserves_special_characters_order_and_precision(
    spark, tmp_path
):
    defaults = {
        "z": 0.1 + 0.2,
        "use_a": None,
        "use_A": 1e-300,
        ' use, "b"\r\n倉庫 ': 0.0,
    }
    records = [
        (feature_no, *default)
        for feature_no, default in enumerate(defaults.items(), start=1)
    ]
    defaults_df = table(
        spark, "feature_no int, feature string, default_value double", records[::-1]
    )
    write_defaults(defaults_df, str(tmp_path / "defaults.csv"))
    assert read_defaults(spark, str(tmp_path / "defaults.csv")).collect() == records
    with open(tmp_path / "defaults.csv", newline="") as file:
        assert [list(row) for row in csv.DictReader(file)] == [list(defaults)]


def test_encodes_high_cardinality_site_ids_without_inlining_them_in_plan(spark):
    df = create_training_df(
        spark, [(700_000 + site, "a", 2, 1, 0.0) for site in range(10_001)]
    )
    feature_space = FeatureSpace.learn(df)
    encoded_df = feature_space.conform(df.filter("row_id = 9000"), [])
    indicators = encoded_df.first().indicators
    assert (
        feature_space.size
        == len(NUMERIC_FEATURES) + len(indicators)
        == 17 + 10_001 + 1 + 4
    )
    assert [i for i, value in enumerate(indicators) if value] == [9000, 10_001, 10_004]
    assert "700001" not in get_executed_plan(encoded_df)


def test_importances_identify_informative_features(model):
    ranked = model.importances().orderBy("importance_rank").collect()
    assert [row.feature for row in ranked if row.importance] == [
        "square_feet",
        "primary_use_shop",
    ]
    assert sum(row.importance for row in ranked) == pytest.approx(100)
    assert [row.feature for row in ranked[2:]] == sorted(
        row.feature for row in ranked[2:]
    )
    assert [row.importance_rank for row in ranked] == list(
        range(1, model.features.size + 1)
    )


def test_model_is_independent_of_row_order(rows, model):
    reordered_model = EnergyModel.fit(rows.orderBy("label").repartition(3), SETTINGS)
    assert_same_rows(
        reordered_model.predict(rows, ["row_id"]), model.predict(rows, ["row_id"])
    )


def test_model_is_independent_of_core_count(spark, monkeypatch):
    def fit_and_predict(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        labels_df = spark.range(0, 120_000, 1, num_cores).selectExpr(
            "id", "sin(id) AS label", "1 AS weight"
        )
        examples_df = labels_df.withColumn("features", array_to_vector(array("label")))
        with boosting.cached_examples(examples_df, ["id"], 120_000) as cached_df:
            return (
                boosting.fit_trees(cached_df, SETTINGS)
                .transform(examples_df.filter("id < 500"))
                .collect()
            )

    assert fit_and_predict(4) == fit_and_predict(8)


def test_contributions_sum_to_output_minus_base_value(spark, rows, model, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    explanations = (
        Explainer.load(store).explain(rows, ["row_id", "primary_use"]).collect()
    )
    assert explanations[0].base_value == pytest.approx(
        fmean(row.model_output for row in explanations)
    )
    assert len(explanations) == rows.count()
    for row in explanations:
        contributions = dict(zip(EXPLAINED_FEATURES, row.contributions, strict=True))
        assert sum(contributions.values()) == pytest.approx(
            row.model_output - row.base_value
        )
        assert {feature for feature, value in contributions.items() if value} <= {
            "square_feet",
            "primary_use",
        }
        assert (contributions["primary_use"] > 0) == (row.primary_use == "shop")


def test_fit_weights_rows_by_oversampled_copy_count(spark):
    same_features_df = create_training_df(
        spark, [(1, "a", 0, 5, 0.0), (1, "a", 0, 5, 8.0)]
    )
    oversampled_df = same_features_df.selectExpr("*", "1 + 2 * row_id AS copies")
    assert EnergyModel.fit(oversampled_df, SETTINGS).predict(
        same_features_df, []
    ).first().predicted == pytest.approx(6)


def test_unseen_categories_and_nulls_are_scored_like_defaults(spark, model):
    unseen_df = create_training_df(
        spark, [(77, "new", 9, None, 0.0), (None, None, None, 450, 0.0)]
    )
    first, second = model.predict(unseen_df, ["square_feet"]).collect()
    assert first.square_feet is None
    assert first.predicted == second.predicted > 0


def test_saved_model_round_trips_and_supersedes_previous_version(
    spark, rows, model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.save(replace(model, scale=LabelTransform(log_label=True, fix_units=True)))
    (tmp_path / "version=2/trees").mkdir(parents=True)
    assert store.load().scale == LabelTransform(
        True, True
    ), "a save that stopped midway is ignored"
    assert store.save(model, run_id="x") == 3
    assert store.notes(3) == {"run_id": "x"}
    loaded_model = store.load()
    assert_same_rows(loaded_model.features.defaults, model.features.defaults)
    assert (
        loaded_model.predict(rows, ["row_id"]).collect()
        == model.predict(rows, ["row_id"]).collect()
    )


def test_load_reports_missing_model_or_defaults_file(spark, model, tmp_path):
    store = ModelStore(spark, str(tmp_path / "model"))
    with pytest.raises(ModelNotFoundError, match="no saved model"):
        store.load()
    store.save(model)
    Path(store.folder, "version=1/defaults.csv").unlink()
    with pytest.raises(ModelNotFoundError, match="defaults.csv"):
        store.load()


@pytest.mark.parametrize(
    ("rmse", "stop", "best"),
    [
        ([5, 4, 3], 3, 3),
        ([5, 6, 4, 6], 4, 3),
        ([5, 4, 4, 4, 1], 4, 2),
        ([1, 2, 3, 0], 3, 1),
    ],
)
def test_patience_counts_rounds_since_best_rmse(spark, monkeypatch, rmse, stop, best):
    def fake_rmse_by_round(trees, df):
        return [next(rmse_by_row_count[df.count()]) for _ in range(trees.getNumTrees)]

    rmse_by_row_count = {20: iter(rmse), 10: iter(rmse)}
    monkeypatch.setattr(boosting, "rmse_by_round", fake_rmse_by_round)
    splits = (examples(spark, noise, 1, count) for count in rmse_by_row_count)
    trees, curve = boosting.fit_with_learning_curve(
        *splits, replace(SETTINGS, rounds=len(rmse), depth=1), patience=2
    )
    assert (trees.getNumTrees, curve.best_round) == (stop, best)
    assert curve == LearningCurve(rmse, rmse).up_to(stop)


def test_early_stopping_fits_no_extra_or_duplicate_trees(spark, monkeypatch):
    def spy_fit(estimator, rows):
        fitted_models.append(original_fit(estimator, rows))
        return fitted_models[-1]

    fitted_models, original_fit = [], Estimator.fit
    monkeypatch.setattr(Estimator, "fit", spy_fit)
    train_df, validation_df = (
        examples(spark, lambda x, chance: wave(x, 0) + noise(x, chance), seed)
        for seed in (1, 2)
    )
    trees, curve = boosting.fit_with_learning_curve(
        train_df, validation_df, replace(SETTINGS, rounds=2000, depth=1), patience=2
    )
    best_trees = boosting.truncate_ensemble(trees, curve.best_round)
    assert (
        sum(getattr(model, "getNumTrees", 1) for model in fitted_models)
        == len(curve.rmse)
        == curve.best_round + 2
        > 3
    )
    assert boosting.rmse_by_round(best_trees, validation_df) == pytest.approx(
        curve.rmse[: curve.best_round]
    )


def test_blockwise_boosting_matches_single_fit(
    spark, monkeypatch, rows, model, tmp_path
):
    monkeypatch.setattr(boosting, "BLOCK_ROUNDS", 2)
    weighted_df = (
        model.features.vectors(rows, ["row_id", "label"])
        .selectExpr("*", "1 + row_id % 7 AS weight")
        .coalesce(1)
    )
    settings = replace(SETTINGS, rounds=5, depth=2)
    single_fit_model = replace(model, trees=boosting.fit_trees(weighted_df, settings))
    trees, curve = boosting.fit_with_learning_curve(weighted_df, None, settings)
    assert curve.train_rmse == pytest.approx(
        boosting.rmse_by_round(single_fit_model.trees, weighted_df)
    )
    store = ModelStore(spark, str(tmp_path))
    blockwise_model = store.load(store.save(replace(model, trees=trees)))
    assert_same_rows(
        blockwise_model.predict(rows, ["row_id"]),
        single_fit_model.predict(rows, ["row_id"]),
    )
    assert_same_rows(blockwise_model.importances(), single_fit_model.importances())


@pytest.mark.parametrize("rate", [0.1, 0.5])
def test_boosting_round_shrinks_residual_by_learning_rate(spark, rate):
    df = create_training_df(
        spark,
        [
            (site, "a", 0, area, 100.0 * site + area)
            for site in (0, 1)
            for area in (0, 8)
        ],
    )
    model = EnergyModel.fit(
        df, BoostingSettings(rounds=2, depth=1, learning_rate=rate, leaf_penalty=1)
    )
    errors = [
        abs(row.label - row.model_output)
        for row in model.predict(df, ["label"]).collect()
    ]
    assert errors == pytest.approx([4 * (1 - rate)] * 4)


def test_leaf_penalty_sets_minimum_rows_per_leaf(spark):
    def get_min_leaf_size(penalty):
        trees = boosting.fit_trees(
            df, replace(SETTINGS, rounds=1, depth=5, leaf_penalty=penalty)
        )
        return (
            trees.transform(df)
            .groupBy("model_output")
            .count()
            .agg(F.min("count"))
            .first()[0]
        )

    df = examples(spark, noise, 1)
    assert get_min_leaf_size(1) < 30 <= get_min_leaf_size(30)


@pytest.mark.parametrize("holdout_count", [1, 2])
def test_grid_search_matches_fitting_each_candidate_separately(spark, holdout_count):
    first_df = examples(spark, wave, 1)
    second_df = examples(spark, wave, 2)
    holdouts = [HoldoutSplit(first_df, second_df), HoldoutSplit(second_df, first_df)][
        :holdout_count
    ]
    trials = search_grid(holdouts, Grid((1, 3), (1, 2), (0.5,), (2,)))
    assert sorted((t.settings.rounds, t.settings.depth) for t in trials) == [
        (1, 1),
        (1, 2),
        (3, 1),
        (3, 2),
    ]
    expected_rmse = [
        fmean(
            min(
                boosting.rmse_by_round(
                    boosting.fit_trees(train_df, trial.settings), validation_df
                )
            )
            for train_df, validation_df in holdouts
        )
        for trial in trials
    ]
    assert [trial.validation_rmse for trial in trials] == pytest.approx(expected_rmse)
    assert expected_rmse == sorted(expected_rmse)


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    deep_tree_settings = replace(SETTINGS, rounds=1, depth=8)
    predictions = predict_out_of_fold(
        examples(spark, noise, 1), deep_tree_settings
    ).collect()
    assert sorted(row.row_id for row in predictions) == list(range(200))
    assert r_squared([(row.label, row.model_output) for row in predictions]) < 0
