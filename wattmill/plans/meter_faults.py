"""Detect meter outages (gaps in the readings) and stuck meters (runs of a constant value).

Outlier trimming catches neither fault, and a stuck meter trains the model on values that do not reflect
real consumption. Readings are first deduplicated to one per meter and hour, so each window partition has
at most 8,784 rows per year of a meter's history, regardless of its reporting frequency.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from wattmill.functions.calendar import hour_start
from wattmill.operators.joins import get_latest_per_key
from wattmill.plans.preparation import valid_readings
from wattmill.schema import BUILDING_METER_KEY, METER_HOUR_KEY

MIN_FAULT_HOURS = 6


def find_outages(readings: DataFrame, min_hours: int = MIN_FAULT_HOURS) -> DataFrame:
    """Return each gap of at least ``min_hours`` between consecutive valid readings of a meter."""
    one_hour = expr("INTERVAL 1 HOUR")
    gaps = _get_latest_hourly_readings(readings).select(
        *BUILDING_METER_KEY,
        (lag("timestamp").over(_meter_time_window()) + one_hour).alias("first_hour"),
        (col("timestamp") - one_hour).alias("last_hour"),
    )
    return gaps.withColumn("hours", _duration_hours()).filter(col("hours") >= min_hours)


def find_stuck_runs(readings: DataFrame, min_hours: int = MIN_FAULT_HOURS) -> DataFrame:
    """Return each run of at least ``min_hours`` consecutive hours in which a meter reports the same value."""
    window = _meter_time_window()
    continues_run = (lag("meter_reading").over(window) == col("meter_reading")) & (
        lag("timestamp").over(window) == expr("timestamp - INTERVAL 1 HOUR")
    )
    runs = (
        _get_latest_hourly_readings(readings)
        .withColumn("starts_run", ~continues_run.eqNullSafe(True))
        .withColumn("run_no", count_if("starts_run").over(window))
        .groupBy(*BUILDING_METER_KEY, "run_no", "meter_reading")
        .agg(
            F.min("timestamp").alias("first_hour"),
            F.max("timestamp").alias("last_hour"),
        )
    )
    return (
        runs.drop("run_no")
        .withColumn("hours", _duration_hours())
        .filter(col("hours") >= min_hours)
    )


def _get_latest_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading, by arrival order, for each meter and clock hour."""
    hourly_readings = valid_readings(readings).withColumn("timestamp", hour_start())
    return get_latest_per_key(
        hourly_readings, METER_HOUR_KEY, together=BUILDING_METER_KEY
    )


def _meter_time_window() -> WindowSpec:
    return Window.partitionBy(*BUILDING_METER_KEY).orderBy("timestamp")


def _duration_hours() -> Column:
    return expr("(last_hour - first_hour) DIV INTERVAL 1 HOUR + 1")
