"""Streaming jobs for meter readings. Each job stores its tables and checkpoint in ``folder``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from wattmill.functions.calendar import date_of
from wattmill.functions.columns import all_not_null
from wattmill.functions.numeric import safe_divide
from wattmill.operators.cooccurrence import count_cooccurrences
from wattmill.operators.joins import salted_join
from wattmill.operators.metrics import compute_regression_metrics
from wattmill.operators.reshaping import replace_nan_with_null
from wattmill.plans.baselines import PROFILE_KEY, with_hour
from wattmill.plans.preparation import (
    METER_CODE_BY_COUNT_COLUMN,
    Dimensions,
    has_reading_value,
    is_valid_meter_hour,
    with_building_details,
)
from wattmill.schema import BUILDING_HOUR_KEY, METER_COUNT_COLUMNS, METER_HOUR_KEY
from wattmill.session import run_concurrently
from wattmill.sources.workspace import materialized
from wattmill.streaming.job import StreamJob, create_job_table


def enrich_arrivals(
    readings: DataFrame, dimensions: Dimensions, folder: str
) -> StreamJob:
    """Enrich each reading with building details and imputed weather, and append it to ``features``."""

    def enrich_batch(df: DataFrame) -> DataFrame:
        return dimensions.attach(
            replace_nan_with_null(df).filter(all_not_null(BUILDING_HOUR_KEY))
        )

    # The rows are wide and the job does no lookups on them, so sorting each batch would only cause spills.
    return StreamJob.of_batches(
        readings, enrich_batch, folder, "features", sort_batches=False
    )


def count_meters(readings: DataFrame, folder: str) -> StreamJob:
    """Maintain reading counts by energy type for each building-hour in ``meter_counts``."""

    def count_by_meter(df: DataFrame) -> DataFrame:
        return count_cooccurrences(
            df, BUILDING_HOUR_KEY, "meter", METER_CODE_BY_COUNT_COLUMN
        )

    merge_aggs = {name: F.sum(name) for name in METER_COUNT_COLUMNS}
    return StreamJob.of_batches(
        readings, count_by_meter, folder, "meter_counts", BUILDING_HOUR_KEY, merge_aggs
    )


def keep_latest(readings: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest reading per meter-hour into ``latest``; write rows with invalid keys to ``quarantine``.

    The latest reading is the one with the highest ``row_id``, regardless of processing order.
    """
    latest_aggs = {
        "row_id": F.max("row_id"),
        "meter_reading": max_by("meter_reading", "row_id"),
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = (
            replace_nan_with_null(df)
            .filter(is_valid_meter_hour())
            .groupBy(*METER_HOUR_KEY)
        )
        return grouped.agg(
            *(expr.alias(name) for name, expr in latest_aggs.items()),
            count("*").alias("version_count")
        )

    merge_aggs = latest_aggs | {"version_count": F.sum("version_count")}
    latest_table = create_job_table(
        deduplicate(readings), folder, "latest", METER_HOUR_KEY, merge_aggs
    )
    quarantine_table = create_job_table(readings, folder, "quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: latest_table.upsert(deduplicate(batch_df), batch_id),
            lambda: quarantine_table.upsert(
                batch_df.filter(~is_valid_meter_hour().eqNullSafe(True)), batch_id
            ),
        )

    return StreamJob.per_batch(readings, process_batch, latest_table, folder)


def monitor_feed(readings: DataFrame, buildings: DataFrame, folder: str) -> StreamJob:
    """Maintain counts of missing, zero and negative readings per site and day in ``feed_quality``."""
    reading_col = col("meter_reading")
    site_day_key = ("site_id", "date")
    count_aggs = {
        "row_count": count("*"),
        "missing_count": count_if(~has_reading_value()),
        "zero_count": count_if(reading_col == 0),
        "negative_count": count_if(reading_col < 0),
    }
    total_aggs = {name: F.sum(name) for name in count_aggs}
    total_aggs["missing_ratio"] = safe_divide(
        total_aggs["missing_count"], total_aggs["row_count"]
    )

    def compute_quality_metrics(df: DataFrame) -> DataFrame:
        daily_counts_df = df.groupBy("building_id", date_of().alias("date")).agg(
            *(expr.alias(name) for name, expr in count_aggs.items())
        )
        grouped = with_building_details(daily_counts_df, buildings, "site_id").groupBy(
            *site_day_key
        )
        return grouped.agg(*(expr.alias(name) for name, expr in total_aggs.items()))

    return StreamJob.of_batches(
        readings,
        compute_quality_metrics,
        folder,
        "feed_quality",
        site_day_key,
        total_aggs,
    )


def track_error(readings: DataFrame, profile: DataFrame, folder: str) -> StreamJob:
    """Maintain the five regression metrics for ``profile`` per energy type and day in ``errors``.

    ``profile`` is the output of ``baselines.build_hourly_profile``.
    """
    scored_df = salted_join(
        with_hour(readings.filter(has_reading_value())),
        materialized(profile),
        PROFILE_KEY,
        "history_rows",
    )
    group_key = ("meter", "date")
    metrics_df = compute_regression_metrics(
        scored_df.withColumn("date", date_of()), "meter_reading", by=group_key
    )
    return StreamJob.of_aggregate(metrics_df, group_key, folder, "errors")
