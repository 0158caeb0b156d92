"""Energy consumption reports and baseline forecasts for benchmarking the model."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators.metrics import compute_regression_metrics
from wattmill.plans import baselines, consumption
from wattmill.plans.preparation import with_building_details
from wattmill.sources.csv_tables import read_csv, write_csv
from wattmill.sources.run import Run
from wattmill.sources.tables import DataFolder


def monthly_energy_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each meter's monthly total, hourly peak and energy per square foot, partitioned by month."""
    data = DataFolder(spark, data_dir)
    monthly_df = consumption.compute_monthly_intensity(
        data["meter_readings"], data["buildings"]
    )
    return Run(spark, "monthly_energy").write_table(
        "monthly_energy", monthly_df, "month_start"
    )


def load_profile_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly load profile for each primary use and meter type."""
    data = DataFolder(spark, data_dir)
    return consumption.build_weekly_profile(data["meter_readings"], data["buildings"])


def meter_combination_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of meter types that report together, per primary use."""
    data = DataFolder(spark, data_dir)
    return consumption.count_meter_combinations(
        data["meter_readings"], data["buildings"]
    )


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each meter's readings on outdoor temperature."""
    inputs = DataFolder(spark, data_dir).training
    return consumption.fit_temperature_regressions(
        inputs.readings, inputs.buildings, inputs.weather
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the readings per site and meter type."""
    data = DataFolder(spark, data_dir)
    return consumption.estimate_reading_quantiles(
        data["meter_readings"], data["buildings"]
    )


def evaluate_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five regression metrics for the seasonal naive (24-hour lag) forecast."""
    forecasts = baselines.predict_seasonal_naive(
        DataFolder(spark, data_dir)["meter_readings"]
    )
    return compute_regression_metrics(forecasts, "meter_reading")


def error_by_site_and_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the seasonal naive forecast per site and meter type."""
    data = DataFolder(spark, data_dir)
    forecasts = baselines.predict_seasonal_naive(data["meter_readings"])
    with_site_df = with_building_details(forecasts, data["buildings"], "site_id")
    return compute_regression_metrics(
        with_site_df, "meter_reading", by=["site_id", "meter"]
    )


def export_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request from typical hourly usage, write the result to CSV and read it back."""
    data = DataFolder(spark, data_dir)
    predictions = baselines.predict_typical_use(
        data["meter_readings"], data["scoring_requests"]
    )
    path = Run(spark, "baseline_predictions").path("predictions")
    write_csv(predictions, path)
    return read_csv(spark, path, predictions.schema)
