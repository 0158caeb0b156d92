"""Grid search and cross-validation for boosting hyperparameters.

MLlib's tuners are not used because they support neither early stopping nor returning
out-of-fold predictions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field, replace
from itertools import product
from statistics import mean, stdev
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattmill.ml.boosting import (
    EARLY_STOPPING_ROUNDS,
    BoostingSettings,
    LearningCurve,
    fit_trees,
    compute_learning_curves,
)
from wattmill.operators.reshaping import union_all
from wattmill.operators.sampling import (
    count_rows_by_class,
    assign_random_fold,
    exact_sample_condition,
)
from wattmill.session import map_concurrently

NUM_FOLDS = 3
FIT_FRACTION = 0.8


@dataclass(frozen=True)
class Grid:
    """Candidate values for each boosting hyperparameter. The default grid has 54 combinations."""

    rounds: Sequence[int] = (1000, 5000)
    depth: Sequence[int] = (4, 6, 8)
    learning_rate: Sequence[float] = (0.01, 0.1, 0.5)
    leaf_penalty: Sequence[float] = (2.0, 20.0, 50.0)

    def __post_init__(self) -> None:
        if not all(astuple(self)):
            raise ValueError("A grid needs at least one value for each setting.")


@dataclass(frozen=True, order=True)
class Trial:
    """Validation result for one candidate. Trials sort best first, with ties broken by smaller settings."""

    validation_rmse: float
    settings: BoostingSettings
    best_round: int
    curves: Sequence[LearningCurve] = field(compare=False, repr=False)

    @classmethod
    def of(cls, settings: BoostingSettings, curves: Sequence[LearningCurve]) -> "Trial":
        """Average the results of runs with a round limit of at least ``settings.rounds``, truncated to that limit."""
        truncated_curves = [curve.up_to(settings.rounds) for curve in curves]
        best_round = round(mean(curve.best_round for curve in truncated_curves))
        return cls(
            mean(curve.best_rmse for curve in truncated_curves),
            settings,
            best_round,
            truncated_curves,
        )

    @property
    def settings_to_refit(self) -> BoostingSettings:
        """The candidate's settings with ``rounds`` set to the best round."""
        return replace(self.settings, rounds=self.best_round)

    def figures(self) -> dict[str, float]:
        """Return the hyperparameters and validation metrics as a flat dict."""
        metrics = {
            "validation_rmse": self.validation_rmse,
            "best_round": self.best_round,
        }
        return asdict(self.settings) | metrics


class HoldoutSplit(NamedTuple):
    """A train/validation split."""

    fitting: DataFrame
    validation: DataFrame


def split_holdout(examples_df: DataFrame) -> HoldoutSplit:
    """Hold out a random 20% for validation. A single example is used for both training and validation."""
    row_count = examples_df.count()
    if row_count < 2:
        return HoldoutSplit(examples_df, examples_df)
    is_train = exact_sample_condition(
        examples_df, FIT_FRACTION, "validation", row_count=row_count
    )
    return HoldoutSplit(examples_df.filter(is_train), examples_df.filter(~is_train))


def split_k_fold(
    examples_df: DataFrame, num_folds: int = NUM_FOLDS
) -> list[HoldoutSplit]:
    """Assign a random ``fold`` and return one split per non-empty fold, or no splits if there are fewer than two."""
    folds_df = examples_df.withColumn("fold", assign_random_fold(num_folds))
    fold_counts = count_rows_by_class(folds_df, "fold")
    if len(fold_counts) < 2:
        return []
    fold = col("fold")
    return [
        HoldoutSplit(folds_df.filter(fold != fold_id), folds_df.filter(fold == fold_id))
        for fold_id in fold_counts
    ]


def search_grid(
    splits: Sequence[HoldoutSplit], grid: Grid, patience: int = EARLY_STOPPING_ROUNDS
) -> list[Trial]:
    """Evaluate the candidates concurrently with early stopping and rank them by mean validation RMSE.

    Candidates that differ only in their number of rounds share one training run, since the shorter run
    is a prefix of the longer one.
    """
    param_combinations = dict.fromkeys(
        product(grid.depth, grid.learning_rate, grid.leaf_penalty)
    )
    run_settings = [
        BoostingSettings(max(grid.rounds), *params) for params in param_combinations
    ]
    curves_by_split = [
        compute_learning_curves(*split, run_settings, patience) for split in splits
    ]
    return sorted(
        Trial.of(replace(settings, rounds=rounds), curves)
        for settings, *curves in zip(run_settings, *curves_by_split)
        for rounds in set(grid.rounds)
    )


def predict_out_of_fold(
    examples_df: DataFrame, settings: BoostingSettings, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return the examples with a random ``fold`` and the ``model_output`` of trees trained on the other folds.

    ``model_output`` is null only if all examples fall in one fold, which leaves no training data.
    """
    splits = split_k_fold(examples_df, num_folds)
    if not splits:
        fallback_cols = {
            "fold": assign_random_fold(num_folds),
            "model_output": lit(None).cast("double"),
        }
        return examples_df.withColumns(fallback_cols).drop("features", "compact")

    def predict_fold(split: HoldoutSplit) -> DataFrame:
        return fit_trees(split.fitting, settings).transform(split.validation)

    return union_all(
        map_concurrently(examples_df.sparkSession, predict_fold, splits)
    ).drop("features", "compact")


def summarize_fold_scores(rmse_by_fold: Mapping[int, float]) -> dict:
    """Return the per-fold RMSEs with their mean and sample standard deviation."""
    return {
        "rmse_by_fold": rmse_by_fold,
        "mean_rmse": mean(rmse_by_fold.values()) if rmse_by_fold else None,
        "stddev_rmse": stdev(rmse_by_fold.values()) if len(rmse_by_fold) > 1 else None,
    }
