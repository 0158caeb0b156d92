"""Distributed training of gradient-boosted regression trees with squared error loss.

*Examples* are DataFrames with a ``features`` vector, a ``label`` and a ``weight``. They are fitted with MLlib
unless they also have a ``compact`` column, which routes large datasets to :mod:`~wattmill.ml.block_boosting`.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark import SparkContext, StorageLevel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattmill.ml.block_boosting import BoostingState, fit_boosters
from wattmill.operators.sampling import SEED
from wattmill.session import map_concurrently
from wattmill.sources.workspace import checkpoint, get_shared_folder

log = logging.getLogger(__name__)

EARLY_STOPPING_ROUNDS = 50
MAX_BINS = 128
# Maximum number of rounds before the loss is logged and the residuals are checkpointed.
BLOCK_ROUNDS = 100

# Every level of every tree is a Spark job, so keep partitions large enough to amortize the task overhead.
_MIN_PARTITION_ROWS = 15_000
_MAX_PARTITION_ROWS = 1_000_000
_ROWS_PER_SQUARED_PARTITION = 2000
# Each concurrent fit on the same compact examples adds eight bytes per example.
_MAX_CONCURRENT_FITS = 9


@dataclass(frozen=True, order=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    MLlib has no L2 penalty on leaf values, which would shrink a leaf of ``n`` rows by
    ``n / (n + penalty)``. Instead, ``leaf_penalty`` sets the minimum number of rows per leaf,
    so leaves that the penalty would shrink by more than half are never created.
    """

    rounds: int = 1000
    depth: int = 6
    learning_rate: float = 0.1
    leaf_penalty: float = 20.0


@dataclass(frozen=True)
class LearningCurve:
    """Per-round RMSE on the validation set, if there is one, and on the training set."""

    rmse: Sequence[float]
    train_rmse: Sequence[float] = ()

    def up_to(self, rounds: int) -> "LearningCurve":
        """Return the curve truncated to the first ``rounds`` rounds."""
        return LearningCurve(self.rmse[:rounds], self.train_rmse[:rounds])

    @property
    def best_rmse(self) -> float:
        """The lowest validation RMSE."""
        return min(self.rmse)

    @property
    def best_round(self) -> int:
        """The earliest round (1-based) with the lowest validation RMSE."""
        return self.rmse.index(self.best_rmse) + 1


def cached_examples(
    examples: DataFrame, key: Sequence[str], row_count: int
) -> AbstractContextManager[DataFrame]:
    """Cache examples for multiple fits, with partitioning and sort order determined only by ``key`` and ``row_count``.

    MLlib samples rows by position to choose its split candidates, so without a deterministic layout the
    model would depend on the input order and the cluster size.
    """
    preferred_partitions = min(
        math.ceil(row_count / _MIN_PARTITION_ROWS),
        math.isqrt(row_count // _ROWS_PER_SQUARED_PARTITION),
    )
    num_partitions = max(
        preferred_partitions, math.ceil(row_count / _MAX_PARTITION_ROWS), 1
    )
    return _cached(
        examples.repartition(num_partitions, *key).sortWithinPartitions(*key)
    )


def fit_trees(examples: DataFrame, settings: BoostingSettings) -> GBTRegressionModel:
    """Train for exactly ``settings.rounds`` rounds. The model's prediction column is ``model_output``."""
    if "compact" in examples.columns:
        return _fit_compact_with_curve([examples], settings)[0]
    # Register the shared folder with the SparkContext so that MLlib can checkpoint long runs there.
    get_shared_folder(examples.sparkSession)
    estimator = GBTRegressor(
        lossType="squared", maxIter=settings.rounds, stepSize=_get_tree_weight(settings)
    )
    return estimator.setParams(**_get_tree_params(settings)).fit(examples)


def rmse_by_round(trees: GBTRegressionModel, examples: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting round in a single pass over the examples."""
    return [math.sqrt(mse) for mse in trees.evaluateEachIteration(examples, "squared")]


def baseline_rmse(train_df: DataFrame, validation_df: DataFrame) -> float:
    """Compute the validation RMSE of a baseline that always predicts the weighted mean training label."""

    def weighted_mean(examples: DataFrame, value: Column) -> float:
        return examples.agg(F.sum(value * col("weight")) / F.sum("weight")).first()[0]

    label = col("label")
    return math.sqrt(
        weighted_mean(validation_df, (label - weighted_mean(train_df, label)) ** 2)
    )


def fit_with_learning_curve(
    train_df: DataFrame,
    validation_df: DataFrame | None,
    settings: BoostingSettings,
    patience: int | None = None,
) -> tuple[GBTRegressionModel, LearningCurve]:
    """Fit the same trees as :func:`fit_trees` in blocks of rounds, evaluating and logging the loss after each block.

    With ``patience``, training stops early after that many consecutive rounds without a new best validation
    RMSE. A block never extends past the earliest possible stopping round, so no extra trees are trained.
    """
    spark = train_df.sparkSession
    datasets = [train_df] if validation_df is None else [train_df, validation_df]
    if "compact" in train_df.columns:
        return _fit_compact_with_curve(datasets, settings, patience)
    train_rmse, validation_rmse = [], []
    initial_rounds = min(
        settings.rounds, BLOCK_ROUNDS, patience + 1 if patience else math.inf
    )
    block_model = fit_trees(train_df, replace(settings, rounds=initial_rounds))
    trees, weights = [], []
    while True:
        trees = trees + block_model.trees
        weights = weights + block_model.treeWeights
        for curve, block_rmse in zip(
            (train_rmse, validation_rmse),
            map_concurrently(spark, partial(rmse_by_round, block_model), datasets),
        ):
            curve += block_rmse
        log.info(
            "%s, round %d: RMSE %.4g, validation %s",
            settings,
            len(trees),
            train_rmse[-1],
            validation_rmse[-1:],
        )
        last_round = min(
            settings.rounds,
            (
                LearningCurve(validation_rmse).best_round + patience
                if patience
                else math.inf
            ),
        )
        if len(trees) == last_round:
            return _build_ensemble(block_model, trees, weights), LearningCurve(
                validation_rmse, train_rmse
            )
        datasets = map_concurrently(
            spark, lambda df: checkpoint(_compute_residuals(block_model, df)), datasets
        )
        with _cached(datasets[0]) as residuals:
            block_model = _resume_boosting(
                block_model,
                residuals,
                replace(settings, rounds=min(last_round - len(trees), BLOCK_ROUNDS)),
            )


def compute_learning_curves(
    train_df: DataFrame,
    validation_df: DataFrame,
    candidates: Sequence[BoostingSettings],
    patience: int | None = None,
) -> list[LearningCurve]:
    """Return each candidate's curve from :func:`fit_with_learning_curve`. Compact examples are read once per batch of candidates."""
    if "compact" not in train_df.columns:
        spark = train_df.sparkSession
        return map_concurrently(
            spark,
            lambda settings: fit_with_learning_curve(
                train_df, validation_df, settings, patience
            )[1],
            candidates,
        )
    booster_batches = (
        _fit_compact_candidates([train_df, validation_df], batch, patience)
        for batch in batched(candidates, _MAX_CONCURRENT_FITS)
    )
    return [
        _build_learning_curve(booster.rmse)
        for boosters in booster_batches
        for booster in boosters
    ]


def truncate_ensemble(trees: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """Return a model containing only the first ``rounds`` trees."""
    return _build_ensemble(trees, trees.trees[:rounds], trees.treeWeights[:rounds])


def _fit_compact_with_curve(
    datasets: Sequence[DataFrame],
    settings: BoostingSettings,
    patience: int | None = None,
) -> tuple[GBTRegressionModel, LearningCurve]:
    """Implement :func:`fit_with_learning_curve` for compact examples, where the loss is available after every round."""
    (booster,) = _fit_compact_candidates(datasets, [settings], patience)
    trees = [build_tree() for build_tree in booster.trees]
    weights = [1.0, *[_get_tree_weight(settings)] * (len(trees) - 1)]
    return _build_ensemble(trees[0], trees, weights), _build_learning_curve(
        booster.rmse
    )


def _fit_compact_candidates(
    datasets: Sequence[DataFrame],
    candidates: Sequence[BoostingSettings],
    patience: int | None,
) -> list[BoostingState]:
    """Train the candidates together, each until it reaches its round limit or stops early."""

    def should_stop(
        settings: BoostingSettings, rmse: Sequence[Sequence[float]]
    ) -> bool:
        log.info(
            "%s, round %d: RMSE %.4g, validation %s",
            settings,
            len(rmse),
            rmse[-1][0],
            rmse[-1][1:],
        )
        return len(rmse) >= min(
            settings.rounds,
            _build_learning_curve(rmse).best_round + patience if patience else math.inf,
        )

    boosters = [
        BoostingState(
            candidate.depth,
            _get_tree_weight(candidate),
            _get_min_leaf_rows(candidate),
            partial(should_stop, candidate),
        )
        for candidate in candidates
    ]
    fit_boosters(datasets, boosters, MAX_BINS)
    return boosters


def _build_learning_curve(rmse: Sequence[Sequence[float]]) -> LearningCurve:
    """Build a learning curve from each round's training RMSE and optional validation RMSE."""
    return LearningCurve(
        [error for round_rmse in rmse for error in round_rmse[1:]],
        [round_rmse[0] for round_rmse in rmse],
    )


@contextmanager
def _cached(examples: DataFrame) -> Iterator[DataFrame]:
    examples.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield examples
    finally:
        examples.unpersist()


def _resume_boosting(
    template_model: GBTRegressionModel, residuals: DataFrame, settings: BoostingSettings
) -> GBTRegressionModel:
    """Continue boosting on examples whose label is the residual from earlier rounds.

    ``GBTRegressor`` has no warm start, and a new one would not apply shrinkage to its first tree. Each round
    therefore fits an MLlib decision tree with the same target and tree weight that ``GBTRegressor`` would use.
    """
    estimator = DecisionTreeRegressor(**_get_tree_params(settings))
    trees = []
    current_residuals = residuals
    for _ in range(settings.rounds):
        trees.append(
            estimator.fit(current_residuals.withColumn("label", 2 * col("label")))
        )
        block_model = _build_ensemble(
            template_model, trees, [_get_tree_weight(settings)] * len(trees)
        )
        current_residuals = _compute_residuals(block_model, residuals)
    return block_model


def _compute_residuals(trees: GBTRegressionModel, examples: DataFrame) -> DataFrame:
    return trees.transform(examples).selectExpr(
        "features", "label - model_output AS label", "weight"
    )


def _build_ensemble(
    template_model: GBTRegressionModel | DecisionTreeRegressionModel,
    trees: Sequence[DecisionTreeRegressionModel],
    weights: Sequence[float],
) -> GBTRegressionModel:
    """Build an MLlib GBT model from the given trees. Only the JVM class exposes a constructor for this."""
    gateway = SparkContext.getOrCreate()._gateway
    tree_class = getattr(
        gateway.jvm, "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
    )
    java_model = template_model._new_java_obj(
        "org.apache.spark.ml.regression.GBTRegressionModel",
        template_model.uid,
        template_model._new_java_array([tree._java_obj for tree in trees], tree_class),
        template_model._new_java_array(list(weights), gateway.jvm.double),
        template_model.numFeatures,
    )
    return (
        GBTRegressionModel(java_model)
        ._resetUid(template_model.uid)
        ._set(predictionCol="model_output", weightCol="weight")
    )


def _get_tree_weight(settings: BoostingSettings) -> float:
    """Return the weight of each tree after the first, halved because MLlib fits those trees to twice the residual."""
    return settings.learning_rate / 2


def _get_min_leaf_rows(settings: BoostingSettings) -> int:
    return max(1, math.ceil(settings.leaf_penalty))


def _get_tree_params(settings: BoostingSettings) -> dict:
    return {
        "weightCol": "weight",
        "predictionCol": "model_output",
        "maxDepth": settings.depth,
        "minInstancesPerNode": _get_min_leaf_rows(settings),
        "maxBins": MAX_BINS,
        "seed": SEED,
    }
