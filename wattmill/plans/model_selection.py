"""Standalone jobs for the tuning steps of training, used to evaluate boosting hyperparameters."""

from dataclasses import asdict, astuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattmill.functions.numeric import clip_at_zero
from wattmill.ml.boosting import (
    EARLY_STOPPING_ROUNDS,
    BoostingSettings,
    truncate_ensemble,
    baseline_rmse,
    fit_with_learning_curve,
    fit_trees,
)
from wattmill.ml.features import FeatureSpace
from wattmill.ml.model import (
    EnergyModel,
    count_training_rows,
    prepare_training_examples,
)
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import (
    Grid,
    summarize_fold_scores,
    split_holdout,
    predict_out_of_fold,
    search_grid,
)
from wattmill.operators.metrics import compute_regression_metrics
from wattmill.plans.training import TrainingSplit
from wattmill.plans.training_set import build_training_rows
from wattmill.session import run_concurrently
from wattmill.sources.run import Run
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import materialized, create_small_table


def run_early_stopping(
    inputs: Inputs,
    run: Run,
    settings: BoostingSettings = BoostingSettings(),
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Train with early stopping, save the model from the best round and return the RMSE per round."""
    spark = inputs.spark
    training_df = materialized(build_training_rows(inputs))
    row_count = count_training_rows(training_df)
    features = FeatureSpace.learn(training_df, row_count)
    with prepare_training_examples(training_df, features, row_count) as examples:
        train_df, validation_df = split_holdout(examples)
        (trees, curve), baseline = run_concurrently(
            spark,
            lambda: fit_with_learning_curve(
                train_df, validation_df, settings, patience
            ),
            lambda: baseline_rmse(train_df, validation_df),
        )
    best_trees = truncate_ensemble(trees, curve.best_round)
    ModelStore(spark, run.path("model")).save(
        EnergyModel(best_trees, features), run_id=run.run_id
    )
    return create_small_table(
        spark,
        [
            (
                round_no,
                settings.rounds,
                patience,
                *rmse_values,
                baseline,
                round_no == curve.best_round,
            )
            for round_no, rmse_values in enumerate(
                zip(curve.train_rmse, curve.rmse), start=1
            )
        ],
        "round_no int, round_limit int, patience int, train_rmse double, validation_rmse double, "
        "baseline_rmse double, is_best boolean",
    )


def rank_candidates(
    inputs: Inputs, run: Run, grid: Grid = Grid(), patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Rank grid candidates on one holdout set, then refit the best on the full training set and save it."""
    spark = inputs.spark
    split = TrainingSplit.prepare(inputs)
    with split.examples() as examples:
        holdout = split_holdout(examples)
        trials, baseline = run_concurrently(
            spark,
            lambda: search_grid([holdout], grid, patience),
            lambda: baseline_rmse(*holdout),
        )
        run.record("grid_search", [trial.figures() for trial in trials])
        settings = trials[0].settings_to_refit
        best_model = split.model_of(fit_trees(examples, settings))
    run.record("chosen_parameters", asdict(settings))
    ModelStore(spark, run.path("model")).save(
        best_model, run_id=run.run_id, settings=asdict(settings)
    )
    return create_small_table(
        spark,
        [
            (*astuple(trial.settings), trial.validation_rmse, baseline, rank)
            for rank, trial in enumerate(trials, start=1)
        ],
        "rounds int, depth int, learning_rate double, leaf_penalty double, validation_rmse double, "
        "baseline_rmse double, candidate_rank int",
    )


def cross_validate(inputs: Inputs, run: Run, settings: BoostingSettings) -> DataFrame:
    """Write and return out-of-fold predictions for the balanced readings, and record the RMSE per fold."""
    training_df = materialized(build_training_rows(inputs))
    row_count = count_training_rows(training_df)
    with prepare_training_examples(
        training_df, FeatureSpace.learn(training_df, row_count), row_count
    ) as examples:
        out_of_fold = predict_out_of_fold(examples, settings).select(
            "row_id",
            "meter",
            "fold",
            col("label").alias("actual"),
            clip_at_zero(col("model_output")).alias("predicted"),
        )
        predictions = run.write_table("predictions", out_of_fold)
    rmse_by_fold = (
        compute_regression_metrics(predictions, by=["fold"])
        .select("fold", "rmse")
        .collect()
    )
    run.record("cross_validation", summarize_fold_scores(dict(sorted(rmse_by_fold))))
    return predictions
