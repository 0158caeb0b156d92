"""Streaming jobs that run until all available input table files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans.baselines import build_hourly_profile
from wattmill.plans.preparation import Dimensions
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder
from wattmill.streaming import readings, weather


def stream_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming reading with building attributes and the imputed weather for its hour."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_enrich")
    dimensions = Dimensions.prepare(data["buildings"], data["training_weather"])
    return readings.enrich_arrivals(
        data.stream("meter_readings"), dimensions, run.folder
    ).catch_up()


def stream_meter_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of readings by meter type for each building-hour."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_meter_counts")
    return readings.count_meters(data.stream("meter_readings"), run.folder).catch_up()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading and the number of versions received for each meter-hour."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_latest")
    return readings.keep_latest(data.stream("meter_readings"), run.folder).catch_up()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, zero and negative readings per site and day."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_feed_quality")
    return readings.monitor_feed(
        data.stream("meter_readings"), data["buildings"], run.folder
    ).catch_up()


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five evaluation metrics of the hourly profile baseline per meter type and day."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_prediction_error")
    profile = build_hourly_profile(data["meter_readings"])
    return readings.track_error(
        data.stream("meter_readings"), profile, run.folder
    ).catch_up()


def stream_weather_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing scoring weather values with daily means, updated as each day's data arrives."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_weather_fill")
    return (
        weather.fill_daily(data.stream("scoring_weather"), run.folder)
        .catch_up()
        .drop("observed")
    )


def stream_match_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and weather streams, matching each request to the latest weather for its hour."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "stream_match_weather")
    streams = data.stream("scoring_requests"), data.stream("scoring_weather")
    return weather.match_requests(*streams, data["buildings"], run.folder).catch_up()
