"""Baseline forecasts that need no trained model, for benchmarking and fallback scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    expr,
    hour,
)

from wattmill.functions.numeric import clip_at_zero
from wattmill.operators.joins import get_latest_per_key, lookup_join
from wattmill.plans.preparation import trim_outliers
from wattmill.plans.training_set import with_label
from wattmill.schema import BUILDING_METER_KEY, METER_HOUR_KEY
from wattmill.sources.workspace import materialized

PROFILE_KEY = (*BUILDING_METER_KEY, "hour")


def predict_seasonal_naive(readings: DataFrame) -> DataFrame:
    """Predict each trimmed reading from the same meter's value 24 hours earlier, dropping rows without one."""
    trimmed = trim_outliers(readings)
    forecasts = get_latest_per_key(
        trimmed, METER_HOUR_KEY, together=METER_HOUR_KEY
    ).select(
        *BUILDING_METER_KEY,
        expr("timestamp + INTERVAL 24 HOURS").alias("timestamp"),
        clip_at_zero(col("meter_reading")).alias("predicted"),
    )
    return lookup_join(trimmed, forecasts, METER_HOUR_KEY, "inner")


def build_hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean (clipped at 0) and count of trimmed readings per meter and hour of day."""
    by_hour = with_hour(trim_outliers(readings)).groupBy(*PROFILE_KEY)
    return by_hour.agg(
        clip_at_zero(avg("meter_reading")).alias("predicted"),
        count("*").alias("history_rows"),
    )


def predict_typical_use(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict each request from its meter's mean usage at that hour of day, averaged on the log scale.

    A meter with no history for that hour falls back to the mean for its meter type, then to null.
    """
    history = with_hour(with_label(trim_outliers(readings), log=True))
    totals = materialized(
        history.groupBy(*PROFILE_KEY).agg(
            F.sum("label").alias("sum"), count("*").alias("count")
        )
    )
    meter_means = totals.select(
        *PROFILE_KEY, (col("sum") / col("count")).alias("own_mean")
    )
    type_means = totals.groupBy("meter", "hour").agg(
        (F.sum("sum") / F.sum("count")).alias("type_mean")
    )
    # Safe to broadcast: four energy types and 24 hours give at most 96 rows.
    joined = lookup_join(with_hour(requests), meter_means, PROFILE_KEY).join(
        broadcast(type_means), ["meter", "hour"], "left"
    )
    predicted = clip_at_zero(expm1(coalesce("own_mean", "type_mean")))
    return joined.select(*requests.columns, predicted.alias("predicted"))


def with_hour(df: DataFrame) -> DataFrame:
    """Add an ``hour`` column with the hour of day from ``timestamp``."""
    return df.withColumn("hour", hour("timestamp"))
