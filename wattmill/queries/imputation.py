"""Missing value imputation and imputation quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattmill.functions.calendar import date_of
from wattmill.operators.imputation import FillLevel, Imputation, impute_overall
from wattmill.operators.reshaping import union_with_source
from wattmill.plans import reading_repair
from wattmill.plans.data_quality import compute_daily_imputation_error
from wattmill.plans.preparation import (
    build_year_built_imputation,
    build_weather_imputation,
)
from wattmill.schema import SITE_HOUR_KEY, WEATHER_MEASURES
from wattmill.session import map_concurrently
from wattmill.sources.tables import WEATHER_TABLES, DataFolder


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings with the exact median per building and meter."""
    readings = DataFolder(spark, data_dir)["meter_readings"]
    return reading_repair.fill_readings_single_level(
        readings, reading_repair.METER_MEDIAN
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings with the mean per building, meter and hour of day."""
    readings = DataFolder(spark, data_dir)["meter_readings"]
    return reading_repair.fill_readings_single_level(
        readings, reading_repair.HOURLY_MEAN
    )


def impute_readings_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute readings with the meter's daily mean, then its monthly mean, then the meter type's median."""
    readings = DataFolder(spark, data_dir)["meter_readings"]
    return reading_repair.fill_readings(readings, reading_repair.READING_FILL_CASCADE)


def approx_impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings with the approximate median per site and meter type."""
    data = DataFolder(spark, data_dir)
    imputed_df = reading_repair.fill_with_site_estimate(
        data["meter_readings"], data["buildings"]
    )
    return imputed_df.select(
        "row_id", "site_id", "meter", "meter_reading", "filled_reading", "was_filled"
    )


def impute_group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute low and high variants of cloud coverage and precipitation with the site's daily min and max."""
    source_cols = {
        "cloud_low": "cloud_coverage",
        "cloud_high": "cloud_coverage",
        "precip_low": "precip_depth_1_hr",
        "precip_high": "precip_depth_1_hr",
    }
    levels = (
        FillLevel("day_min", "min", ("site_id", "date"), ("cloud_low", "precip_low")),
        FillLevel("day_max", "max", ("site_id", "date"), ("cloud_high", "precip_high")),
    )
    weather_df = DataFolder(spark, data_dir)["scoring_weather"].select(
        "row_id",
        *SITE_HOUR_KEY,
        date_of().alias("date"),
        *(
            col(source_col).alias(output_col)
            for output_col, source_col in source_cols.items()
        ),
    )
    return Imputation(weather_df, list(source_cols), levels).filled().drop("date")


def impute_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the scoring weather with each column's exact median."""
    return impute_overall(
        DataFolder(spark, data_dir)["scoring_weather"], WEATHER_MEASURES
    )


def imputation_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the building and weather values still missing after each imputation stage."""
    data = DataFolder(spark, data_dir)
    imputations = {
        name: build_weather_imputation(data[name]) for name in WEATHER_TABLES
    }
    imputations["buildings"] = build_year_built_imputation(data["buildings"])
    reports = map_concurrently(spark, Imputation.missing_by_stage, imputations.values())
    return union_with_source(dict(zip(imputations, reports)))


def weather_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of daily mean imputation against observed weather, per site and measure."""
    return compute_daily_imputation_error(
        DataFolder(spark, data_dir)["scoring_weather"]
    )
