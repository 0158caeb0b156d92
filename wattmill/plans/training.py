"""Training job that builds a tuned, evaluated and saved energy model from raw inputs."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, astuple, dataclass
from itertools import zip_longest

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from wattmill.ml.boosting import (
    EARLY_STOPPING_ROUNDS,
    BoostingSettings,
    LearningCurve,
    fit_with_learning_curve,
    fit_trees,
    compute_learning_curves,
)
from wattmill.ml.features import FeatureSpace
from wattmill.ml.labels import LabelTransform
from wattmill.ml.model import (
    MAX_VECTOR_EXAMPLES,
    EnergyModel,
    count_training_rows,
    prepare_training_examples,
)
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import (
    Grid,
    Trial,
    summarize_fold_scores,
    split_holdout,
    split_k_fold,
    search_grid,
)
from wattmill.operators.metrics import compute_overall_metrics
from wattmill.operators.profiling import missing_values
from wattmill.operators.reshaping import union_with_source
from wattmill.operators.sampling import (
    count_rows_by_class,
    explode_copies,
    exact_sample_condition,
    compute_sample_size,
)
from wattmill.plans.training_set import (
    TrainingOptions,
    get_balanced_row_key,
    build_training_rows,
)
from wattmill.session import map_concurrently, run_concurrently
from wattmill.sources.run import Run
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import materialized, create_small_table

TRAIN_FRACTION = 0.8

_LOSS_HISTORY_SCHEMA = (
    "run_id string, stage string, fit_no int, rounds int, depth int, learning_rate double, leaf_penalty double, "
    "patience int, round_no int, train_rmse double, validation_rmse double"
)


@dataclass(frozen=True)
class TrainingSplit:
    """Train/test split of the balanced rows, with a feature space learned from both sets."""

    train: DataFrame
    test: DataFrame
    train_count: int
    features: FeatureSpace
    scale: LabelTransform

    @classmethod
    def prepare(
        cls,
        inputs: Inputs,
        options: TrainingOptions = TrainingOptions(),
        run: Run | None = None,
    ) -> "TrainingSplit":
        """Build the training rows and split them into training and test sets.

        The split happens after trimming and balancing, so the test set is also trimmed and balanced, and
        oversampled copies of a reading may appear in both sets. See ``plans.validation`` for stricter evaluation.
        """
        balanced_df = materialized(build_training_rows(inputs, options, run))
        row_count = count_training_rows(balanced_df, needed=2)
        exploded_df = (
            explode_copies(balanced_df, count_rows_by_class(balanced_df, "meter"))
            if "copies" in balanced_df.columns
            else balanced_df
        )
        features, is_train = run_concurrently(
            inputs.spark,
            lambda: FeatureSpace.learn(balanced_df, row_count),
            lambda: exact_sample_condition(
                exploded_df,
                TRAIN_FRACTION,
                "test",
                get_balanced_row_key(exploded_df),
                row_count=row_count,
            ),
        )
        train_df = exploded_df.filter(is_train)
        if "copies" in balanced_df.columns:
            train_df = balanced_df.drop("copies").join(
                train_df.groupBy("row_id").count().toDF("row_id", "copies"), "row_id"
            )
        return cls(
            train_df,
            exploded_df.filter(~is_train),
            compute_sample_size(row_count, TRAIN_FRACTION),
            features,
            options.scale,
        )

    def examples(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the training set as examples for boosting."""
        # Large training sets are re-read on every fit, so materialize to avoid recomputing the copy counts and join.
        should_materialize = (
            "copies" in self.train.columns and self.train_count > MAX_VECTOR_EXAMPLES
        )
        return prepare_training_examples(
            materialized(self.train) if should_materialize else self.train,
            self.features,
            self.train_count,
        )

    def model_of(self, trees: GBTRegressionModel) -> EnergyModel:
        """Wrap trees fitted on this split's examples in an ``EnergyModel``."""
        return EnergyModel(trees, self.features, self.scale)

    def fit(self, settings: BoostingSettings) -> EnergyModel:
        """Fit a model on the full training set."""
        with self.examples() as examples:
            return self.model_of(fit_trees(examples, settings))

    def test_predictions(self, model: EnergyModel) -> DataFrame:
        """Return the key, meter, ``actual`` reading and prediction for each test row."""
        test_df = self.test.withColumnRenamed("meter_reading", "actual")
        return model.predict(
            test_df, [*get_balanced_row_key(test_df), "meter", "actual"]
        )


@dataclass(frozen=True)
class TrainingResult:
    """Outputs of a training run. ``predictions`` has one row per test reading.

    ``loss_history`` has one row per boosting round of each fit: the grid search candidates, the best
    candidate's cross-validation folds and the final refit.
    """

    model: EnergyModel
    version: int
    predictions: DataFrame
    loss_history: DataFrame
    run: Run


def train(
    spark: SparkSession,
    readings: str,
    buildings: str,
    weather: str,
    model_folder: str,
    output_folder: str,
    grid: Grid = Grid(),
    options: TrainingOptions = TrainingOptions(),
    patience: int = EARLY_STOPPING_ROUNDS,
    search_on_folds: bool = False,
) -> TrainingResult:
    """Run the training job on inputs from Parquet, CSV with a header row, or catalog tables.

    Runs a grid search on a holdout of the training set, cross-validates the best candidate, refits it on
    the full training set and evaluates it on the test set. Only then does the model replace the current
    one in ``model_folder``. Test predictions, feature importances, loss history and per-step metrics are
    written to ``output_folder``.
    ``search_on_folds`` ranks the candidates by cross-validation instead, at three times the cost.
    """
    inputs = Inputs.read(spark, readings, buildings, weather)
    run = Run(spark, "train", output_folder)
    run.record("options", asdict(options))
    split, reading_count = run_concurrently(
        spark,
        lambda: TrainingSplit.prepare(inputs, options, run),
        lambda: _profile_inputs(inputs, run),
    )

    with split.examples() as examples:
        holdout, folds = run_concurrently(
            spark, lambda: split_holdout(examples), lambda: split_k_fold(examples)
        )
        trials = search_grid(
            folds if search_on_folds and folds else [holdout], grid, patience
        )
        settings = trials[0].settings_to_refit
        run.record("grid_search", [trial.figures() for trial in trials])
        run.record("chosen_parameters", asdict(settings))
        (trees, refit_curve), fold_curves = run_concurrently(
            spark,
            lambda: fit_with_learning_curve(examples, None, settings),
            lambda: map_concurrently(
                spark, lambda fold: compute_learning_curves(*fold, [settings])[0], folds
            ),
        )
    run.record(
        "cross_validation",
        summarize_fold_scores(
            {fold_index: curve.rmse[-1] for fold_index, curve in enumerate(fold_curves)}
        ),
    )

    model = split.model_of(trees)
    predictions_df, importances_df, loss_history_df = run_concurrently(
        spark,
        lambda: run.write_table("test_predictions", split.test_predictions(model)),
        lambda: run.write_table("feature_importance", model.importances()),
        lambda: run.write_table(
            "loss_history",
            _build_loss_history(run, trials, fold_curves, refit_curve, patience),
        ),
    )
    metrics = compute_overall_metrics(predictions_df)
    run.record("metrics", metrics)
    run.record_rows(
        "feature_importance",
        importances_df.filter("importance > 0").orderBy("importance_rank"),
    )
    version = ModelStore(spark, model_folder).save(
        model,
        run_id=run.run_id,
        history_rows=reading_count,
        settings=asdict(settings),
        metrics=metrics,
    )
    run.record("model", {"folder": model_folder, "version": version})
    return TrainingResult(model, version, predictions_df, loss_history_df, run)


def fit_untuned(
    inputs: Inputs,
    settings: BoostingSettings,
    options: TrainingOptions = TrainingOptions(),
) -> EnergyModel:
    """Fit a model on the same rows as :func:`train`, using the given hyperparameters without tuning."""
    return TrainingSplit.prepare(inputs, options).fit(settings)


def _profile_inputs(inputs: Inputs, run: Run) -> int:
    """Record a missing-value profile of each input table and return the number of readings."""
    profiles = union_with_source(
        {name: missing_values(df) for name, df in vars(inputs).items()}
    ).collect()
    run.record("missing_values", [row.asDict() for row in profiles])
    return next(row.row_count for row in profiles if row.table_name == "readings")


def _build_loss_history(
    run: Run,
    trials: Sequence[Trial],
    fold_curves: Sequence[LearningCurve],
    refit: LearningCurve,
    patience: int,
) -> DataFrame:
    best_settings = trials[0].settings
    sorted_trials = sorted(trials, key=lambda trial: trial.settings)
    fits_by_stage = {
        "search": [
            (trial.settings, curve) for trial in sorted_trials for curve in trial.curves
        ],
        "fold": [(best_settings, curve) for curve in fold_curves],
        "refit": [(best_settings, refit)],
    }
    rows = [
        (
            run.run_id,
            stage,
            fit_no,
            *astuple(settings),
            patience,
            round_no,
            *rmse_values,
        )
        for stage, fits in fits_by_stage.items()
        for fit_no, (settings, curve) in enumerate(fits, start=1)
        for round_no, rmse_values in enumerate(
            zip_longest(curve.train_rmse, curve.rmse), start=1
        )
    ]
    return create_small_table(run.spark, rows, _LOSS_HISTORY_SCHEMA).coalesce(1)
