"""Reports on energy consumption over time and its relationship to buildings and weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    covar_pop,
    explode,
    expr,
    getbit,
    hour,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_intercept,
    regr_slope,
    stddev_pop,
    weekday,
    when,
)

from wattmill.functions.calendar import date_of, month_start
from wattmill.functions.numeric import safe_divide
from wattmill.functions.units import to_kwh
from wattmill.ml.model import EnergyModel
from wattmill.operators.joins import get_latest_per_key, lookup_join
from wattmill.operators.medians import group_medians
from wattmill.operators.profiling import PERCENTILE_ACCURACY
from wattmill.operators.reshaping import replace_nan_with_null
from wattmill.plans.preparation import (
    Dimensions,
    current_weather,
    has_reading_value,
    is_valid_meter_hour,
    prepare_readings,
    trim_outliers,
    valid_readings,
    with_building_details,
)
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    BUILDING_METER_KEY,
    METER_CODES,
    METER_HOUR_KEY,
    SITE_HOUR_KEY,
)
from wattmill.sources.workspace import required_task_count, materialized

PERCENTILES = (1, 25, 50, 75, 95, 99)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading per meter-hour, so that corrections are not double counted."""
    return get_latest_per_key(
        valid_readings(readings), METER_HOUR_KEY, together=BUILDING_METER_KEY
    )


def compute_monthly_intensity(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute total energy, peak hourly energy and energy per square foot in kWh, per meter and month."""
    monthly_stats = (
        get_latest_readings(readings)
        .groupBy(*BUILDING_METER_KEY, month_start().alias("month_start"))
        .agg(
            count("*").alias("reading_count"),
            F.sum("meter_reading").alias("total_energy"),
            F.max("meter_reading").alias("peak_energy"),
        )
    )
    # A meter's unit never changes, so convert the monthly aggregates instead of every reading.
    total_kwh = to_kwh(col("total_energy"))
    area = col("square_feet")
    return with_building_details(
        monthly_stats, buildings, "site_id", "square_feet"
    ).select(
        *BUILDING_METER_KEY,
        "month_start",
        "reading_count",
        total_kwh.alias("total_energy"),
        to_kwh(col("peak_energy")).alias("peak_energy"),
        when(area > 0, safe_divide(total_kwh, area)).alias("energy_per_square_foot"),
    )


def build_weekly_profile(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute the mean and median trimmed reading in kWh, per primary use, energy type and hour of the week."""
    group_cols = ["primary_use", "meter", "dayofweek", "hour"]
    enriched = materialized(
        with_building_details(
            trim_outliers(readings), buildings, "site_id", "primary_use"
        ).select(
            "building_id",
            "primary_use",
            "meter",
            weekday("timestamp").alias("dayofweek"),
            hour("timestamp").alias("hour"),
            to_kwh(col("meter_reading")).alias("energy"),
        )
    )
    summary = enriched.groupBy(*group_cols).agg(
        count("*").alias("reading_count"),
        count_distinct("building_id").alias("building_count"),
        avg("energy").alias("mean_reading"),
    )
    medians = group_medians(enriched, group_cols, "energy").withColumnRenamed(
        "median", "median_reading"
    )
    return lookup_join(summary, medians, group_cols, match_nulls=True)


def count_meter_combinations(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count how often each combination of energy types, such as ``0+2``, reports in one hour, per primary use."""
    # Encode each building-hour's energy types as a bitmask with one bit per meter code.
    hourly_masks = (
        readings.filter(is_valid_meter_hour())
        .groupBy(*BUILDING_HOUR_KEY)
        .agg(expr("bit_or(shiftleft(1, meter))").alias("codes"))
    )
    per_building = with_building_details(
        hourly_masks.groupBy("building_id", "codes").count(), buildings, "primary_use"
    )
    present_codes = (
        when(getbit("codes", lit(code)) == 1, str(code)) for code in METER_CODES
    )
    summary = per_building.groupBy(
        "primary_use", concat_ws("+", *present_codes).alias("combination")
    ).agg(F.sum("count").alias("building_hours"), count("*").alias("building_count"))
    # Window partitions stay small: each primary use has at most 15 combinations.
    total_hours = F.sum("building_hours").over(Window.partitionBy("primary_use"))
    return summary.withColumn("hour_share", col("building_hours") / total_hours)


def fit_temperature_regressions(
    readings: DataFrame, buildings: DataFrame, weather: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of trimmed readings on observed air temperature for each meter."""
    x, y = "air_temperature", "meter_reading"
    temperatures = current_weather(
        replace_nan_with_null(weather.select("row_id", *SITE_HOUR_KEY, x))
    )
    site_readings = with_building_details(trim_outliers(readings), buildings, "site_id")
    pairs = lookup_join(
        site_readings,
        temperatures.filter(isnotnull(x)).drop("row_id"),
        SITE_HOUR_KEY,
        "inner",
    )

    is_constant = F.min(y) == F.max(y)
    correlation = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    regressions = pairs.groupBy(*BUILDING_METER_KEY).agg(
        count("*").alias("pair_count"),
        when(is_constant, 0.0).otherwise(regr_slope(y, x)).alias("slope"),
        when(is_constant, F.min(y)).otherwise(regr_intercept(y, x)).alias("intercept"),
        when(~is_constant, correlation).alias("correlation"),
        (F.min(x) < F.max(x)).alias("has_a_line"),
    )
    return regressions.filter("has_a_line").drop("has_a_line")


def estimate_reading_quantiles(
    readings: DataFrame, buildings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the readings per site and energy type, including outliers."""
    filtered_readings = readings.filter(
        col("meter").isin(*METER_CODES) & has_reading_value()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        with_building_details(filtered_readings, buildings, "site_id")
        .filter("site_id IS NOT NULL")
        .groupBy("site_id", "meter")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                "meter_reading", probabilities, PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return quantiles.select(
        "*", explode(by_percentile).alias("pct", "estimate")
    ).select("site_id", "meter", "pct", "value_count", "estimate")


def compute_daily_excess(
    model: EnergyModel, readings: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compute actual energy, predicted energy and their difference, per meter and day."""
    # The shuffle for the meter counts also co-locates all versions of each meter-hour for deduplication.
    prepared = prepare_readings(readings, tasks=required_task_count(readings))
    enriched = dimensions.attach(
        get_latest_per_key(valid_readings(prepared), METER_HOUR_KEY)
    )
    actual = F.sum("meter_reading")
    expected = F.sum("predicted")
    return (
        model.predict(enriched, [*METER_HOUR_KEY, "meter_reading"])
        .groupBy(*BUILDING_METER_KEY, date_of().alias("date"))
        .agg(
            count("*").alias("reading_count"),
            actual.alias("actual_energy"),
            expected.alias("expected_energy"),
            (actual - expected).alias("excess_energy"),
        )
    )
