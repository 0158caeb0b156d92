"""Tests that boosting on binned blocks, used for large tables, produces the same trees as MLlib. All readings are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_same_rows
from wattmill.ml import block_boosting, blocks, boosting
from wattmill.ml.boosting import BoostingSettings
from wattmill.ml.features import FeatureSpace
from wattmill.ml.model import EnergyModel
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import Grid, HoldoutSplit, search_grid
from wattmill.schema import NUMERIC_FEATURES
from wattmill.sources.workspace import materialized

SETTINGS = BoostingSettings(rounds=3, depth=4, learning_rate=0.5, leaf_penalty=40)
PASSTHROUGH_COLUMNS = ["row_id", "label", "weight"]


def create_training_df(spark, num_rows):
    feature_exprs = {
        "square_feet": "pmod(hash(id, 1), 900)",
        "air_temperature": "nullif(hash(id, 2) % 300, 7) / 10",
    }
    df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS row_id",
        "nullif(IF(id % 5 = 0, 299, pmod(hash(id, 3), 300)), 3) AS site_id",
        "array('shop', 'school', 'mill', NULL)[pmod(hash(id, 4), 4)] AS primary_use",
        "pmod(hash(id, 5), 4) AS meter",
        "1 + pmod(hash(id, 6), 3) AS weight",
        *(
            f"double({feature_exprs.get(name, 'NULL')}) AS {name}"
            for name in NUMERIC_FEATURES
        ),
    )
    label_expr = (
        "square_feet / 3 + 9 * abs(zeroifnull(air_temperature)) + IF(site_id = 299, 250, 0)"
        " + IF(primary_use = 'shop', 150, 0) + IF(meter = 3, 200, 0) + 30 * sin(row_id)"
    )
    return materialized(df.selectExpr("*", f"{label_expr} AS label"))


@pytest.fixture(scope="module")
def rows(spark):
    return create_training_df(spark, 4000)


@pytest.fixture(scope="module")
def features(rows):
    return FeatureSpace.learn(rows)


def test_block_boosting_matches_mllib_trees_and_losses(
    spark, rows, features, tmp_path, monkeypatch
):
    def fit_and_evaluate(compact):
        examples_df = features.vectors(rows, PASSTHROUGH_COLUMNS, compact)
        trees, curve = boosting.fit_with_learning_curve(
            examples_df.filter("row_id >= 900"),
            examples_df.filter("row_id < 900"),
            SETTINGS,
        )
        version = store.save(EnergyModel(trees, features))
        node_columns = (
            "prediction",
            "gain",
            "rawCount",
            "split.featureIndex",
            "impurityStats[0]",
            "impurityStats[2]",
        )
        nodes_df = store.nodes(version).selectExpr(
            "treeID", "id", *node_columns, "string(split.leftCategoriesOrThreshold)"
        )
        return (
            nodes_df,
            store.load().predict(rows, ["row_id"]),
            [curve.rmse, curve.train_rmse],
        )

    monkeypatch.setattr(block_boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    store = ModelStore(spark, str(tmp_path))
    for actual, expected in zip(
        fit_and_evaluate(compact=True), fit_and_evaluate(compact=False)
    ):
        assert_same_rows(actual, expected)


def test_training_is_independent_of_row_order_and_partitioning_and_leaks_no_cached_rdds(
    spark, features
):
    def fit_and_describe(rows):
        trees = boosting.fit_trees(
            features.vectors(rows, PASSTHROUGH_COLUMNS, compact=True),
            replace(SETTINGS, rounds=2),
        )
        return trees.toDebugString.splitlines()[1:]

    large_df = create_training_df(spark, 70_000)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    assert fit_and_describe(large_df.coalesce(1)) == fit_and_describe(
        materialized(large_df.repartition(5, "label"))
    )
    assert set(get_cached_rdds()) <= cached_before


def test_grid_search_reuses_binned_blocks_and_matches_standalone_fit(
    rows, features, monkeypatch
):
    examples_df = features.vectors(rows, PASSTHROUGH_COLUMNS, compact=True)
    binning_calls = []
    original_blocks_of = block_boosting._Binning.blocks_of
    holdout = HoldoutSplit(
        examples_df.filter("row_id >= 900"), examples_df.filter("row_id < 900")
    )
    monkeypatch.setattr(
        block_boosting._Binning,
        "blocks_of",
        lambda *args: binning_calls.append(args) or original_blocks_of(*args),
    )
    trials = search_grid([holdout], Grid((3,), (1, 2), (0.0, 0.5), (2.0,)), patience=1)
    assert len(binning_calls) == len(holdout)
    assert {
        (trial.settings.learning_rate, len(trial.curves[0].rmse)) for trial in trials
    } == {(0.0, 2), (0.5, 3)}
    assert trials[0].curves == [
        boosting.fit_with_learning_curve(*holdout, trials[0].settings, patience=1)[1]
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 127])
def test_bin_index_is_number_of_thresholds_below_value(count):
    thresholds = np.arange(count) / 10
    values = np.array([-np.inf, *np.arange(-2, 300) / 20, np.inf], np.float32)
    assert (
        blocks._count_below(thresholds, values).tolist()
        == np.searchsorted(thresholds, values).tolist()
    )


@pytest.mark.parametrize("depth", [0, 6, 8])
def test_examples_are_routed_to_correct_leaves_in_shallow_and_deep_trees(depth):
    rng = np.random.default_rng(0)
    num_internal_nodes = 2**depth - 1
    left_child = np.array(
        [
            2 * node + 1 if node < num_internal_nodes else node
            for node in range(2 * num_internal_nodes + 1)
        ]
    )
    bins = rng.integers(0, 4, (9, 500), np.uint8)
    split_feature = rng.integers(0, 9, len(left_child))
    goes_right = np.zeros((len(left_child), 4), bool)
    for node, split_bin in enumerate(rng.integers(1, 4, num_internal_nodes)):
        goes_right[node, split_bin : None if node % 2 else split_bin + 1] = True
    expected = [0] * 500
    for _ in range(depth):
        expected = [
            left_child[node] + goes_right[node, example[split_feature[node]]]
            for node, example in zip(expected, bins.T)
        ]
    assert (
        blocks.FlatTree(0, depth, split_feature, left_child, goes_right)
        .leaves(bins)
        .tolist()
        == expected
    )
