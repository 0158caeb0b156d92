"""Holdout evaluation of the model, and comparisons of training options.

The training job evaluates on trimmed, balanced rows from the same buildings and hours it trained
on, so its metrics are optimistic. Here the data is split first, so no test labels leak into training.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, pmod

from wattmill.ml.boosting import BoostingSettings, fit_trees
from wattmill.ml.features import FeatureSpace
from wattmill.ml.labels import LabelTransform
from wattmill.ml.model import (
    EnergyModel,
    count_training_rows,
    prepare_training_examples,
)
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import NUM_FOLDS
from wattmill.operators.joins import lookup_join
from wattmill.operators.metrics import (
    compute_overall_metrics,
    compute_regression_metrics,
)
from wattmill.operators.numbering import with_row_number
from wattmill.operators.reshaping import union_all
from wattmill.operators.sampling import exact_sample_condition
from wattmill.plans.preparation import enrich, trim_outliers, valid_readings
from wattmill.plans.training import TRAIN_FRACTION
from wattmill.plans.training_set import Balancing, balance_meters, with_label
from wattmill.schema import BUILDING_METER_KEY, METER_CODES
from wattmill.session import map_concurrently
from wattmill.sources.run import Run
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import materialized, create_small_table


def evaluate_raw_holdout(
    inputs: Inputs, run: Run, settings: BoostingSettings
) -> DataFrame:
    """Evaluate on a random 20% of the readings, held out before trimming and balancing."""
    enriched_df = materialized(enrich(inputs, valid_readings))
    is_train = exact_sample_condition(enriched_df, TRAIN_FRACTION, "test")
    model = _fit_model(trim_outliers(enriched_df.filter(is_train)), settings)
    scored_df = _predict_test_rows(
        model, enriched_df.filter(~is_train), ["row_id", "meter"]
    )
    predictions = run.write_table("predictions", scored_df)
    run.record("metrics", compute_overall_metrics(predictions))
    return predictions


def evaluate_temporal_holdout(
    inputs: Inputs, run: Run, settings: BoostingSettings
) -> DataFrame:
    """Train on the first 80% of each meter's time range and evaluate on the last 20%."""

    def flag_holdout_period(readings: DataFrame) -> DataFrame:
        valid_df = valid_readings(readings)
        time_ranges = valid_df.groupBy(*BUILDING_METER_KEY).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        )
        elapsed = col("timestamp") - col("first")
        duration = col("last") - col("first")
        flagged_df = lookup_join(valid_df, time_ranges, BUILDING_METER_KEY).withColumn(
            "is_late", elapsed * 5 > duration * 4
        )
        return flagged_df.drop("first", "last")

    enriched_df = materialized(enrich(inputs, flag_holdout_period))
    model = _fit_model(trim_outliers(enriched_df.filter("NOT is_late")), settings)
    scored_df = _predict_test_rows(
        model,
        enriched_df.filter("is_late"),
        ["row_id", "building_id", "meter", "timestamp"],
    )
    predictions = run.write_table("predictions", scored_df)
    run.record("metrics", compute_overall_metrics(predictions))
    return predictions


def cross_validate_by_site(
    inputs: Inputs, run: Run, settings: BoostingSettings
) -> DataFrame:
    """Assign sites to folds round-robin and score each fold with a model trained on the others."""
    enriched_df = materialized(
        enrich(inputs, trim_outliers).filter("site_id IS NOT NULL")
    )
    sites = with_row_number(
        enriched_df.select("site_id").distinct(), ["site_id"], "site_no"
    )
    site_folds = sites.select(
        "site_id", pmod(col("site_no") - 1, NUM_FOLDS).cast("int").alias("fold")
    )
    with_fold_df = lookup_join(enriched_df, materialized(site_folds), ["site_id"])

    def evaluate_fold(fold: int) -> DataFrame:
        is_test = col("fold") == fold
        model = _fit_if_not_empty(
            with_fold_df.filter(~is_test), settings, Balancing.UNDERSAMPLE
        )
        return _predict_test_rows(
            model, with_fold_df.filter(is_test), ["row_id", "site_id", "meter", "fold"]
        )

    scored_df = union_all(
        map_concurrently(inputs.spark, evaluate_fold, range(NUM_FOLDS))
    )
    predictions = run.write_table("predictions", scored_df)
    run.write_table(
        "metrics_by_site", compute_regression_metrics(predictions, by=["site_id"])
    )
    return predictions


def evaluate_per_meter_models(
    inputs: Inputs, run: Run, settings: BoostingSettings
) -> DataFrame:
    """Fit, save and evaluate one model per meter type, so no readings are dropped by balancing."""
    enriched_df = materialized(enrich(inputs, trim_outliers))
    is_train = exact_sample_condition(enriched_df, TRAIN_FRACTION, "test", by="meter")

    def evaluate_meter(meter_code: int) -> DataFrame:
        meter_df = enriched_df.filter(col("meter") == meter_code)
        model = _fit_if_not_empty(meter_df.filter(is_train), settings, Balancing.NONE)
        if model:
            ModelStore(inputs.spark, run.path("models", f"meter_{meter_code}")).save(
                model, run_id=run.run_id
            )
        return _predict_test_rows(
            model, meter_df.filter(~is_train), ["row_id", "meter"]
        )

    scored_df = union_all(map_concurrently(inputs.spark, evaluate_meter, METER_CODES))
    predictions = run.write_table("predictions", scored_df)
    run.record_rows(
        "metrics_by_meter", compute_regression_metrics(predictions, by=["meter"])
    )
    return predictions


def compare_options(inputs: Inputs, settings: BoostingSettings) -> DataFrame:
    """Evaluate raw and log labels with under- and oversampling on the same unbalanced test set."""
    spark = inputs.spark
    enriched_df = materialized(
        enrich(
            inputs,
            lambda readings: trim_outliers(readings).filter("meter_reading > -1"),
        )
    )
    is_train = exact_sample_condition(enriched_df, TRAIN_FRACTION, "test")
    results = map_concurrently(
        spark,
        lambda balancing: _compare_label_transforms(
            enriched_df.filter(is_train),
            enriched_df.filter(~is_train),
            balancing,
            settings,
        ),
        (Balancing.UNDERSAMPLE, Balancing.OVERSAMPLE),
    )
    return create_small_table(
        spark,
        chain.from_iterable(results),
        "log_label boolean, balancing string, train_rows bigint, test_rows bigint, "
        "rmse double, mae double, r2 double",
    )


def _compare_label_transforms(
    train_df: DataFrame,
    test_df: DataFrame,
    balancing: Balancing,
    settings: BoostingSettings,
) -> list[tuple]:
    """Return test metrics for raw-label and log-label models fitted on the same balanced examples."""
    balanced_df = materialized(balance_meters(with_label(train_df), balancing))
    row_count = count_training_rows(balanced_df)
    features = FeatureSpace.learn(balanced_df, row_count)

    def fit_and_evaluate(examples: DataFrame, log_label: bool) -> tuple:
        labelled_df = (
            examples.withColumn("label", log1p("label")) if log_label else examples
        )
        model = EnergyModel(
            fit_trees(labelled_df, settings), features, LabelTransform(log_label)
        )
        metrics = compute_regression_metrics(
            _predict_test_rows(model, test_df, [])
        ).first()
        return (
            log_label,
            balancing.value,
            row_count,
            metrics.row_count,
            metrics.rmse,
            metrics.mae,
            metrics.r2,
        )

    with prepare_training_examples(balanced_df, features, row_count) as examples:
        return map_concurrently(
            train_df.sparkSession, partial(fit_and_evaluate, examples), (False, True)
        )


def _fit_model(
    train_df: DataFrame,
    settings: BoostingSettings,
    balancing: Balancing = Balancing.UNDERSAMPLE,
) -> EnergyModel:
    return EnergyModel.fit(balance_meters(with_label(train_df), balancing), settings)


def _fit_if_not_empty(
    train_df: DataFrame, settings: BoostingSettings, balancing: Balancing
) -> EnergyModel | None:
    return None if train_df.isEmpty() else _fit_model(train_df, settings, balancing)


def _predict_test_rows(
    model: EnergyModel | None, test_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus ``actual`` and ``predicted``, which is null if there is no model."""
    test_df = test_df.withColumnRenamed("meter_reading", "actual")
    if model is None:
        return test_df.select(
            *keep_cols, "actual", lit(None).cast("double").alias("predicted")
        )
    return model.predict(test_df, [*keep_cols, "actual"]).drop("model_output")
