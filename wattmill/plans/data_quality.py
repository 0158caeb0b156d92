"""Data quality reports on completeness, the effects of preparation, and training-to-scoring drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from wattmill.functions.calendar import date_of, month_start
from wattmill.functions.columns import all_not_null
from wattmill.functions.numeric import safe_divide
from wattmill.ml.features import LEARNED_CATEGORIES
from wattmill.operators.joins import lookup_join
from wattmill.operators.outliers import compute_spread
from wattmill.operators.reshaping import aggregate_per_column, replace_nan_with_null
from wattmill.plans.preparation import (
    current_weather,
    has_reading_value,
    is_valid_meter_hour,
    trim_outliers,
    valid_readings,
    with_building_details,
)
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    BUILDING_METER_KEY,
    METER_CODES,
    METER_HOUR_KEY,
    NUMERIC_FEATURES,
    SITE_HOUR_KEY,
    WEATHER_MEASURES,
)
from wattmill.sources.workspace import create_small_table

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def compute_row_funnel(readings: DataFrame) -> DataFrame:
    """Report the rows and energy left after each filter, and the class-balanced row counts, per energy type."""
    value = col("meter_reading")
    is_valid = is_valid_meter_hour() & has_reading_value()
    is_inlier = is_valid & compute_spread(
        valid_readings(readings), "meter_reading"
    ).within(value)
    by_meter = (
        readings.filter(col("meter").isin(*METER_CODES))
        .groupBy("meter")
        .agg(
            count("*"),
            count_if(is_valid),
            count_if(is_inlier).alias("kept_rows"),
            F.sum(when(is_valid, value).otherwise(0.0)),
            F.sum(when(is_inlier, value).otherwise(0.0)),
        )
    )
    stats_by_code = {row.meter: row for row in by_meter.collect()}
    class_sizes = {
        code: row.kept_rows for code, row in stats_by_code.items() if row.kept_rows
    }

    def build_funnel_row(code: int) -> tuple:
        balanced_sizes = (
            (min(class_sizes.values()), max(class_sizes.values()))
            if code in class_sizes
            else (0, 0)
        )
        return (*stats_by_code.get(code, (code, 0, 0, 0, 0.0, 0.0)), *balanced_sizes)

    return create_small_table(
        readings.sparkSession,
        map(build_funnel_row, METER_CODES),
        "meter int, raw_rows bigint, valid_rows bigint, kept_rows bigint, valid_energy double, "
        "kept_energy double, undersampled_rows bigint, oversampled_rows bigint",
    )


def compute_weather_coverage(
    readings: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count the readings with missing, partial and complete weather data, per site and month."""
    is_full = all_not_null(WEATHER_MEASURES).alias("is_full")
    hourly_weather = current_weather(
        replace_nan_with_null(weather).select("row_id", *SITE_HOUR_KEY, is_full)
    )
    site_readings = with_building_details(
        readings.filter(all_not_null(BUILDING_HOUR_KEY)), buildings, "site_id"
    )
    hourly_counts = lookup_join(
        site_readings.groupBy(*SITE_HOUR_KEY).count(), hourly_weather, SITE_HOUR_KEY
    )

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return hourly_counts.groupBy("site_id", month_start().alias("month_start")).agg(
        F.sum("count").alias("reading_count"),
        count_readings_if(isnull("is_full")).alias("no_weather"),
        count_readings_if(~col("is_full")).alias("partial_weather"),
        count_readings_if(col("is_full")).alias("full_weather"),
    )


def estimate_reporting_coverage(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count rows and estimate the number of distinct buildings and meter-hours, per site and month.

    Far more rows than meter-hours indicates a feed with duplicates. Only HyperLogLog sketches are shuffled.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    site_readings = with_building_details(
        readings.filter(is_valid_meter_hour()), buildings, "site_id"
    )
    return site_readings.groupBy("site_id", month_start().alias("month_start")).agg(
        count("*").alias("row_count"),
        estimate_distinct_count("building_id").alias("building_count"),
        estimate_distinct_count(*METER_HOUR_KEY).alias("meter_hours"),
    )


def compute_daily_imputation_error(weather: DataFrame) -> DataFrame:
    """Compute the leave-one-out error of daily-mean imputation, per site and weather measure."""
    site_day_key = ("site_id", "date")
    observations = replace_nan_with_null(
        weather.filter(all_not_null(SITE_HOUR_KEY))
    ).withColumn("date", date_of())
    daily_totals = observations.groupBy(*site_day_key).agg(
        *(F.sum(measure).alias(f"{measure}_sum") for measure in WEATHER_MEASURES),
        *(count(measure).alias(f"{measure}_count") for measure in WEATHER_MEASURES),
    )

    def leave_one_out_error(measure: str) -> Column:
        value = col(measure)
        return value - safe_divide(
            col(f"{measure}_sum") - value, col(f"{measure}_count") - 1
        )

    errors = lookup_join(observations, daily_totals, site_day_key).withColumns(
        {m: leave_one_out_error(m) for m in WEATHER_MEASURES}
    )
    aggregations = {
        "trial_count": count,
        "mae": lambda error: avg(F.abs(error)),
        "rmse": lambda error: sqrt(avg(error * error)),
    }
    return (
        aggregate_per_column(errors, WEATHER_MEASURES, aggregations, ["site_id"])
        .filter("trial_count > 0")
        .select("site_id", col("column_name").alias("measure"), *aggregations)
    )


def find_unseen_categories(
    readings: DataFrame, requests: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Find the sites, primary uses and meter codes that appear in requests but not in the trimmed readings."""

    def unpivot_categories(df: DataFrame) -> DataFrame:
        meter_counts = with_building_details(
            df.groupBy(*BUILDING_METER_KEY).count(), buildings, *LEARNED_CATEGORIES
        )
        string_cols = [
            col(name).cast("string") for name in (*LEARNED_CATEGORIES, "meter")
        ]
        return (
            meter_counts.select("building_id", "count", *string_cols)
            .unpivot(["building_id", "count"], None, "column_name", "category")
            .filter("category IS NOT NULL")
        )

    category_key = ["column_name", "category"]
    requested_categories = (
        unpivot_categories(requests.filter(all_not_null(BUILDING_HOUR_KEY)))
        .groupBy(*category_key)
        .agg(
            F.sum("count").alias("request_count"),
            count_distinct("building_id").alias("building_count"),
        )
    )
    seen_categories = (
        unpivot_categories(trim_outliers(readings)).select(*category_key).distinct()
    )
    return requested_categories.join(seen_categories, category_key, "left_anti")


def compute_feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compare each numeric feature between the enriched training and scoring data.

    ``mean_shift`` is the change in the mean, measured in standard deviations of the training data.
    """

    def summarize_features(df: DataFrame, prefix: str) -> DataFrame:
        aggregations = {
            f"{prefix}_missing": lambda value: avg(value.isNull().cast("int")),
            f"{prefix}_mean": avg,
        }
        if prefix == "train":
            aggregations |= {
                "train_stddev": stddev_samp,
                "varies": lambda v: F.min(v) < F.max(v),
            }
        return aggregate_per_column(df, NUMERIC_FEATURES, aggregations).drop(
            "row_count"
        )

    mean_shift = safe_divide(col("scoring_mean") - col("train_mean"), "train_stddev")
    return (
        summarize_features(training, "train")
        .join(summarize_features(scoring, "scoring"), "column_name")
        .select(
            col("column_name").alias("feature"),
            "train_missing",
            "scoring_missing",
            "train_mean",
            "train_stddev",
            "scoring_mean",
            when(col("varies"), mean_shift).alias("mean_shift"),
        )
    )
