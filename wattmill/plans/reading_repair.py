"""Impute missing meter readings and normalize their units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, percentile_approx

from wattmill.functions.calendar import calendar_columns
from wattmill.functions.units import reports_in_kbtu, to_kwh
from wattmill.operators.imputation import FillLevel, Imputation
from wattmill.operators.joins import lookup_join
from wattmill.operators.profiling import PERCENTILE_ACCURACY
from wattmill.operators.reshaping import replace_nan_with_null
from wattmill.plans.preparation import with_building_details
from wattmill.schema import BUILDING_METER_KEY
from wattmill.sources.workspace import materialized

METER_MEDIAN = FillLevel("meter_median", "median", BUILDING_METER_KEY)
HOURLY_MEAN = FillLevel("hourly_mean", "mean", (*BUILDING_METER_KEY, "hour"))
READING_FILL_CASCADE = (
    FillLevel("day_mean", "mean", (*BUILDING_METER_KEY, "month", "date")),
    FillLevel("month_mean", "mean", (*BUILDING_METER_KEY, "month")),
    FillLevel("energy_type_median", "median", ("meter",)),
)


def fill_readings(readings: DataFrame, levels: Sequence[FillLevel]) -> DataFrame:
    """Impute missing readings from each level in order. Grouping keys may include calendar columns.

    Adds ``fill_level``: 0 for an observed value, the level number for an imputed one, or null if still missing.
    """
    imputation = Imputation(
        readings.withColumns(calendar_columns()), ["meter_reading"], levels
    )
    imputed = imputation.filled(level_suffix="_level")
    return imputed.select(
        *readings.columns, col("meter_reading_level").alias("fill_level")
    )


def fill_readings_single_level(readings: DataFrame, level: FillLevel) -> DataFrame:
    """Impute missing readings from a single level and add a ``was_filled`` flag."""
    imputed = fill_readings(readings, [level])
    return imputed.select(
        *readings.columns, col("fill_level").eqNullSafe(1).alias("was_filled")
    )


def fill_with_site_estimate(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add ``filled_reading``, imputing missing values with the approximate median per site and meter type."""
    group_keys = ["site_id", "meter"]
    readings_with_site = with_building_details(
        replace_nan_with_null(readings), buildings, "site_id"
    )
    medians = readings_with_site.groupBy(*group_keys).agg(
        percentile_approx("meter_reading", 0.5, PERCENTILE_ACCURACY).alias("estimate")
    )
    output_columns = {
        "filled_reading": coalesce("meter_reading", "estimate"),
        "was_filled": isnull("meter_reading") & isnotnull("estimate"),
    }
    return (
        lookup_join(readings_with_site, materialized(medians), group_keys)
        .withColumns(output_columns)
        .drop("estimate")
    )


def convert_readings_to_kwh(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Convert all readings to kWh, adding ``site_id`` and a ``was_scaled`` flag."""
    readings_with_site = with_building_details(
        replace_nan_with_null(readings), buildings, "site_id"
    )
    return readings_with_site.withColumns(
        {"meter_reading": to_kwh(col("meter_reading")), "was_scaled": reports_in_kbtu()}
    )
