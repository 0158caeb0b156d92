"""Training, evaluation and scoring queries for the energy model.

These queries run only a few boosting rounds to return results quickly. The underlying jobs take
the hyperparameters as arguments, and ``python -m wattmill train`` runs the full grid search.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wattmill.ml.boosting import EARLY_STOPPING_ROUNDS, BoostingSettings
from wattmill.ml.explanation import Explainer
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import Grid
from wattmill.plans import model_selection, validation
from wattmill.plans.backlog import BackfillStore
from wattmill.plans.consumption import compute_daily_excess
from wattmill.plans.demand import compute_site_demand
from wattmill.plans.ingestion import stage_source_files
from wattmill.plans.preparation import Dimensions, enrich
from wattmill.plans.request_files import score_files
from wattmill.plans.scoring import PREDICTION_COLUMNS, predict_requests, score
from wattmill.plans.training import TrainingResult, fit_untuned, train
from wattmill.plans.training_set import Balancing, TrainingOptions
from wattmill.schema import REQUESTS_SCHEMA
from wattmill.session import run_concurrently
from wattmill.sources import filesystem
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder
from wattmill.sources.workspace import new_shared_path
from wattmill.streaming.scoring import score_arrivals

QUICK_SETTINGS = BoostingSettings(
    rounds=6, depth=6, learning_rate=0.5, leaf_penalty=2.0
)
QUICK_GRID = Grid(
    rounds=(3, 6), depth=(4, 6), learning_rate=(0.5,), leaf_penalty=(2.0,)
)
QUICK_ROUND_LIMIT = 10
QUICK_EARLY_STOPPING_ROUNDS = 2
HISTORY_GRID = Grid(
    rounds=(QUICK_ROUND_LIMIT,),
    depth=(4,),
    learning_rate=(0.1, 0.5),
    leaf_penalty=(2.0, 50.0),
)


def train_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and save a model on undersampled readings, and return its test predictions."""
    return _train(spark, data_dir, TrainingOptions()).predictions.drop("model_output")


def train_energy_model_log_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a log-transformed label and oversampling, and evaluate on the original scale."""
    return _train(
        spark, data_dir, TrainingOptions(log_label=True, balancing=Balancing.OVERSAMPLE)
    ).predictions


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-round loss of every fit in the training job: candidates, folds and the refit."""
    return _train(spark, data_dir, TrainingOptions(), HISTORY_GRID).loss_history.drop(
        "run_id"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return its ranked feature importances as percentages."""
    return fit_untuned(
        DataFolder(spark, data_dir).training, QUICK_SETTINGS
    ).importances()


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation error per boosting round, with early stopping."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "learning_curve")
    settings = replace(QUICK_SETTINGS, rounds=QUICK_ROUND_LIMIT)
    return model_selection.run_early_stopping(
        inputs, run, settings, QUICK_EARLY_STOPPING_ROUNDS
    )


def search_boosting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hyperparameter candidates by validation error, then refit and save the best model."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "grid_search")
    return model_selection.rank_candidates(inputs, run, QUICK_GRID)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every reading in the training matrix."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "cross_validation")
    return model_selection.cross_validate(inputs, run, QUICK_SETTINGS)


def evaluate_untouched_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for readings held out before trimming and balancing."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "untouched_holdout")
    return validation.evaluate_raw_holdout(inputs, run, QUICK_SETTINGS)


def backtest_later_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 20% of each meter's time range with a model trained on the first 80%."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "backtest")
    return validation.evaluate_temporal_holdout(inputs, run, QUICK_SETTINGS)


def validate_on_unseen_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for the trimmed readings, with folds grouped by site."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "unseen_sites")
    return validation.cross_validate_by_site(inputs, run, QUICK_SETTINGS)


def train_per_meter_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model for each of the four meter types and return their test predictions."""
    inputs = DataFolder(spark, data_dir).training
    run = Run(spark, "per_meter_models")
    return validation.evaluate_per_meter_models(inputs, run, QUICK_SETTINGS)


def compare_training_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error for each combination of label transform and balancing strategy."""
    return validation.compare_options(
        DataFolder(spark, data_dir).training, QUICK_SETTINGS
    )


def daily_excess_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's actual and predicted daily consumption to identify waste and savings."""
    inputs = DataFolder(spark, data_dir).training
    model, dimensions = run_concurrently(
        spark,
        lambda: fit_untuned(inputs, QUICK_SETTINGS),
        lambda: Dimensions.prepare(inputs.buildings, inputs.weather),
    )
    return compute_daily_excess(model, inputs.readings, dimensions)


def score_meter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then reload it to score every request and write the predictions."""
    return _fit_and_score(spark, data_dir, TrainingOptions()).select(
        *PREDICTION_COLUMNS
    )


def score_with_saved_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a model trained on unit-corrected log labels; both transforms are inverted automatically."""
    predictions = _fit_and_score(
        spark, data_dir, TrainingOptions(log_label=True, fix_units=True)
    )
    return predictions.select(*REQUESTS_SCHEMA.names, "model_output", "predicted")


def score_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scored copy of each meter file, keeping its columns and order and adding the prediction."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "score_files")
    store, landing_dir, dimensions = run_concurrently(
        spark,
        lambda: _fit_and_save_model(data, run),
        lambda: stage_source_files(data_dir, "readings", run),
        lambda: Dimensions.prepare(data["buildings"], data["training_weather"]),
    )
    return score_files(store, landing_dir, dimensions, run)


def forecast_site_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily consumption and peak hour per site and meter type, in kWh."""
    data = DataFolder(spark, data_dir)
    model, dimensions = run_concurrently(
        spark,
        lambda: _fit_and_save_model(data, Run(spark, "site_demand")).load(),
        lambda: Dimensions.prepare(data["buildings"], data["scoring_weather"]),
    )
    return compute_site_demand(
        predict_requests(model, data["scoring_requests"], dimensions), data["buildings"]
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction into a base value plus building, weather, calendar and meter contributions."""
    data = DataFolder(spark, data_dir)
    explainer, requests = run_concurrently(
        spark,
        lambda: Explainer.load(_fit_and_save_model(data, Run(spark, "explain"))),
        lambda: enrich(data.scoring),
    )
    return explainer.explain(requests, REQUESTS_SCHEMA.names)


def score_requests_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions by month in two runs, with the second resuming where the first stopped."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "score_backlog")
    store = _fit_and_save_model(data, run)
    inputs = data.scoring
    initial_backfill = BackfillStore(spark, run.folder)
    initial_backfill.score(
        inputs,
        store,
        max_months=len(initial_backfill.pending_months(inputs.readings)) // 2,
    )
    resumed_backfill = BackfillStore(spark, run.folder)
    resumed_backfill.score(inputs, store)
    return resumed_backfill.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream with a pinned model version and return the predictions table."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_score")
    store, dimensions = run_concurrently(
        spark,
        lambda: _fit_and_save_model(data, run),
        lambda: Dimensions.prepare(data["buildings"], data["scoring_weather"]),
    )
    requests = data.stream("scoring_requests")
    job = score_arrivals(
        requests, dimensions, store, run.folder, store.require_version()
    )
    return job.catch_up().drop("model_version")


def _train(
    spark: SparkSession,
    data_dir: str,
    options: TrainingOptions,
    grid: Grid = QUICK_GRID,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> TrainingResult:
    data = DataFolder(spark, data_dir)
    output_dir = new_shared_path(spark, "train")
    input_paths = map(
        data.location, ("meter_readings", "buildings", "training_weather")
    )
    model_dir = filesystem.join(output_dir, "model")
    return train(spark, *input_paths, model_dir, output_dir, grid, options, patience)


def _fit_and_save_model(
    data: DataFolder, run: Run, options: TrainingOptions = TrainingOptions()
) -> ModelStore:
    store = ModelStore(data.spark, run.path("model"))
    store.save(fit_untuned(data.training, QUICK_SETTINGS, options), run_id=run.run_id)
    return store


def _fit_and_score(
    spark: SparkSession, data_dir: str, options: TrainingOptions
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    run = Run(spark, "fit_and_score")
    store = _fit_and_save_model(data, run, options)
    input_paths = map(
        data.location, ("scoring_requests", "buildings", "scoring_weather")
    )
    return score(spark, store.folder, *input_paths, run.folder)
