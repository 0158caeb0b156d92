"""Streaming jobs that score incoming requests and retrain the model as labelled readings accumulate."""

import logging
from dataclasses import asdict, replace
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, IntegerType, LongType

from wattmill.errors import NoTrainingRowsError
from wattmill.ml.boosting import BoostingSettings
from wattmill.ml.store import ModelStore
from wattmill.operators.joins import upsert_by_key
from wattmill.operators.metrics import compute_overall_metrics
from wattmill.plans.preparation import Dimensions
from wattmill.plans.scoring import predict_requests
from wattmill.plans.training import TrainingSplit
from wattmill.plans.training_set import TrainingOptions
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    METER_COUNT_COLUMNS,
    REQUESTS_SCHEMA,
    build_schema,
)
from wattmill.sources import filesystem
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import Inputs
from wattmill.sources.workspace import required_task_count, materialized
from wattmill.streaming.job import StreamJob, create_job_table

log = logging.getLogger(__name__)

RETRAIN_GROWTH_THRESHOLD = 0.25

PREDICTIONS = build_schema(
    *REQUESTS_SCHEMA,
    **dict.fromkeys(METER_COUNT_COLUMNS, LongType()),
    predicted=DoubleType(),
    model_version=IntegerType(),
)


def score_arrivals(
    requests: DataFrame,
    dimensions: Dimensions,
    store: ModelStore,
    folder: str,
    version: int | None = None,
) -> StreamJob:
    """Upsert a prediction for each request into ``predictions``.

    Request counts per building-hour are model features, so a new request triggers rescoring of earlier
    requests in the same building-hour. Each batch uses the given model ``version``, defaulting to the
    current version at the start of the batch.
    """
    spark = requests.sparkSession
    table = StoredTable(
        spark,
        filesystem.join(folder, "predictions"),
        PREDICTIONS,
        ["row_id"],
        bucket_by="building_id",
    )
    load_model = lru_cache(maxsize=1)(store.load)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model_version = version or store.require_version()
        new_df = batch_df.select(*REQUESTS_SCHEMA.names)
        existing_df = table.matching(new_df, BUILDING_HOUR_KEY)
        to_score_df = upsert_by_key(new_df, existing_df)
        scored_df = predict_requests(
            load_model(model_version),
            to_score_df,
            dimensions,
            tasks=required_task_count(new_df),
        )
        if 0 <= table.last_batch() < batch_id:
            # The upsert joins on the predictions. Materialize them so Spark does not rerun the model per join key.
            scored_df = materialized(scored_df.drop("model_output"))
        table.upsert(
            scored_df.withColumn("model_version", lit(model_version)),
            batch_id,
            existing_df,
        )

    return StreamJob.per_batch(requests, process_batch, table, folder)


def retrain_on_arrivals(
    inputs: Inputs,
    store: ModelStore,
    folder: str,
    settings: BoostingSettings = BoostingSettings(),
    options: TrainingOptions = TrainingOptions(),
    growth: float = RETRAIN_GROWTH_THRESHOLD,
) -> StreamJob:
    """Append the ``inputs.readings`` stream to ``history`` and retrain the model as the table grows.

    A new model is fitted and saved whenever the history has grown by more than the fraction ``growth``
    since the current model was trained, so total training cost is a constant multiple of the last fit.
    A scoring job using the same ``store`` picks up the new version on its next batch.
    """
    history_table = replace(
        create_job_table(inputs.readings, folder, "history"), read_whole=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.upsert(batch_df, batch_id)
        history_df = history_table.read()
        current_version = store.current_version()
        row_count = history_df.count()
        if current_version and row_count <= (1 + growth) * store.notes(
            current_version
        ).get("history_rows", 0):
            return
        try:
            split = TrainingSplit.prepare(replace(inputs, readings=history_df), options)
        except NoTrainingRowsError as exc:
            log.warning("No new model after batch %d. %s", batch_id, exc)
            return
        model = split.fit(settings)
        metrics = compute_overall_metrics(
            materialized(split.test_predictions(model).select("actual", "predicted"))
        )
        new_version = store.save(
            model, history_rows=row_count, settings=asdict(settings), metrics=metrics
        )
        log.info(
            "Model version %d, from %d readings: %s", new_version, row_count, metrics
        )

    return StreamJob.per_batch(inputs.readings, process_batch, history_table, folder)
