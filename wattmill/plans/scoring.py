"""Batch scoring job: predict the requested hourly meter readings with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, when

from wattmill.functions.columns import all_not_null
from wattmill.ml.features import LEARNED_CATEGORIES, METER_CATEGORY
from wattmill.ml.model import EnergyModel
from wattmill.ml.store import ModelStore
from wattmill.operators.encoding import indicator_name
from wattmill.plans.preparation import Dimensions, enrich, prepare_readings
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    METER_CODES,
    METER_COUNT_COLUMNS,
    NUMERIC_FEATURES,
    REQUESTS_SCHEMA,
    WEATHER_SCHEMA,
)
from wattmill.session import run_concurrently
from wattmill.sources.csv_tables import write_csv
from wattmill.sources.run import Run
from wattmill.sources.tables import Inputs, read_buildings, read_input

PREDICTION_COLUMNS = (*REQUESTS_SCHEMA.names, "predicted")


def score(
    spark: SparkSession,
    model_folder: str,
    requests: str,
    buildings: str,
    weather: str,
    output_folder: str,
) -> DataFrame:
    """Run the scoring job on Parquet files, CSV files with headers, or catalog tables.

    Writes the original request columns and the ``predicted`` reading as CSV to
    ``<output_folder>/predictions``, overwriting previous output, and returns the result of
    :func:`predict_requests`. The label transform is loaded from the saved model.
    """
    store = ModelStore(spark, model_folder)
    version = store.require_version()
    run = Run(spark, "score", output_folder)
    run.record("model", {"folder": model_folder, "version": version})
    model, dimensions, requests_df = run_concurrently(
        spark,
        lambda: store.load(version),
        lambda: Dimensions.prepare(
            read_buildings(spark, buildings), read_input(spark, weather, WEATHER_SCHEMA)
        ),
        lambda: read_input(spark, requests, REQUESTS_SCHEMA, keep_original=True),
    )
    predictions = predict_requests(model, requests_df, dimensions, carried=["original"])
    output_df = predictions.withColumn(
        "original", col("original").dropFields("predicted")
    )
    write_csv(output_df.select("original.*", "predicted"), run.path("predictions"))
    return predictions.drop("original")


def predict_requests(
    model: EnergyModel,
    requests: DataFrame,
    dimensions: Dimensions,
    carried: Sequence[str] = (),
    batch: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return every request with its meter counts, ``model_output`` and ``predicted`` reading.

    Request columns and ``carried`` columns are passed through with the features, so no positional join is
    needed afterwards. ``batch`` lists additional grouping columns for the meter counts, and ``tasks`` sets the
    number of partitions used to compute them. Requests with a null building or timestamp get null outputs.
    """
    requests = requests.select(*REQUESTS_SCHEMA.names, *carried, *batch)
    enriched = dimensions.attach(prepare_readings(requests, batch, tasks))
    predictions = model.predict(enriched, [*requests.columns, *METER_COUNT_COLUMNS])
    null_key_requests = requests.filter(~all_not_null(BUILDING_HOUR_KEY))
    return predictions.unionByName(null_key_requests, allowMissingColumns=True)


def scoring_features(inputs: Inputs) -> DataFrame:
    """Return the features for a batch of requests, before any model-specific defaults are applied.

    ``indicator_names`` lists the row's active one-hot indicators, including any not seen in training.
    """
    meter_indicator = indicator_name(METER_CATEGORY.column, METER_CATEGORY.suffix)
    indicator_names = array(
        *map(indicator_name, LEARNED_CATEGORIES),
        when(col("meter").isin(*METER_CODES), meter_indicator)
    )
    return enrich(inputs, by_day=True).select(
        "row_id",
        *NUMERIC_FEATURES,
        array_compact(indicator_names).alias("indicator_names")
    )
