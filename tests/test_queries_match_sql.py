"""Compare each query that has an exact expected result with its reference SQL."""

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from wattmill.queries import (
    consumption,
    consumption_sql,
    imputation,
    imputation_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from wattmill.session import map_concurrently

SQL_BY_QUERY = {
    preparation.enrich_readings: preparation_sql.ENRICHED_READINGS,
    preparation.prepare_buildings: preparation_sql.PREPARED_BUILDINGS,
    preparation.prepare_weather: preparation_sql.PREPARED_WEATHER,
    preparation.prepare_readings: preparation_sql.PREPARED_READINGS,
    preparation.trim_outliers: preparation_sql.TRIMMED_READINGS,
    preparation.iterative_outlier_trim: preparation_sql.SPIKE_TRIM_PASSES,
    preparation.calendar_features: preparation_sql.CALENDAR_FEATURES,
    preparation.correct_site_units: preparation_sql.READINGS_IN_KWH,
    preparation.one_hot_buildings: preparation_sql.ONE_HOT_BUILDINGS,
    preparation.build_scoring_features: preparation_sql.SCORING_FEATURES,
    preparation.feature_defaults: preparation_sql.FEATURE_DEFAULTS,
    preparation.conform_scoring_features: preparation_sql.CONFORMED_SCORING_FEATURES,
    imputation.impute_group_median: imputation_sql.READINGS_FILLED_BY_MEDIAN,
    imputation.impute_group_mean: imputation_sql.READINGS_FILLED_BY_HOURLY_MEAN,
    imputation.impute_readings_cascade: imputation_sql.READINGS_FILLED_IN_CASCADE,
    imputation.impute_group_min_max: imputation_sql.WEATHER_FILLED_BY_MIN_MAX,
    imputation.impute_global_median: imputation_sql.WEATHER_FILLED_BY_MEDIAN,
    imputation.imputation_stage_report: imputation_sql.MISSING_BY_STAGE,
    imputation.weather_fill_error: imputation_sql.DAILY_FILL_ERROR,
    quality.validate_inputs: quality_sql.FAILED_CHECKS,
    quality.null_profile: quality_sql.MISSING_VALUES,
    quality.drop_sparse_columns: quality_sql.DENSE_COLUMNS,
    quality.column_statistics: quality_sql.COLUMN_STATISTICS,
    quality.meter_class_counts: quality_sql.METER_CLASS_COUNTS,
    quality.training_row_funnel: quality_sql.ROW_FUNNEL,
    quality.meter_outages: quality_sql.METER_OUTAGES,
    quality.stuck_meter_runs: quality_sql.STUCK_RUNS,
    quality.weather_coverage_report: quality_sql.WEATHER_COVERAGE,
    quality.unseen_category_report: quality_sql.UNSEEN_CATEGORIES,
    quality.feature_drift_report: quality_sql.FEATURE_DRIFT,
    consumption.monthly_energy_intensity: consumption_sql.MONTHLY_INTENSITY,
    consumption.load_profile_by_use: consumption_sql.WEEKLY_PROFILE,
    consumption.meter_combination_summary: consumption_sql.METER_COMBINATIONS,
    consumption.temperature_response: consumption_sql.TEMPERATURE_FITS,
    consumption.evaluate_baseline_forecast: consumption_sql.FORECAST_METRICS,
    consumption.error_by_site_and_meter: consumption_sql.FORECAST_METRICS_BY_SITE,
    consumption.export_baseline_predictions: consumption_sql.TYPICAL_USE_PREDICTIONS,
    ingestion.load_weather_files: ingestion_sql.LOADED_WEATHER,
    ingestion.load_building_files: ingestion_sql.LOADED_BUILDINGS,
    ingestion.stream_load_reading_files: ingestion_sql.LOAD_LOG,
    ingestion.infer_file_schemas: ingestion_sql.INFERRED_SCHEMAS,
    streams.stream_enrich_readings: streams_sql.ENRICHED_STREAM_READINGS,
    streams.stream_meter_cooccurrence: streams_sql.METERS_PER_BUILDING_HOUR,
    streams.stream_latest_readings: streams_sql.LATEST_READINGS,
    streams.stream_feed_quality: streams_sql.FEED_QUALITY,
    streams.stream_prediction_error: streams_sql.DAILY_PROFILE_ERROR,
    streams.stream_weather_daily_fill: streams_sql.WEATHER_FILLED_BY_DAY,
    streams.stream_match_weather: streams_sql.MATCHED_WEATHER,
}


@pytest.fixture
def on_every_folder(spark, odd_dir, sample_dir, empty_dir):
    """Return a function that runs a check concurrently on the edge-case, sample and empty datasets."""
    return lambda check: map_concurrently(
        spark, check, [odd_dir, sample_dir, empty_dir]
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, on_every_folder, query):
    on_every_folder(
        lambda data_dir: assert_matches_sql(
            query(spark, data_dir), data_dir, SQL_BY_QUERY[query]
        )
    )


def test_loaded_readings_match_sql_and_have_unique_ids(spark, on_every_folder):
    def check_readings(data_dir):
        readings_df = ingestion.load_reading_files(spark, data_dir)
        assert_matches_sql(
            readings_df.drop("row_id"), data_dir, ingestion_sql.LOADED_READINGS
        )
        assert (
            readings_df.select("row_id").dropna().distinct().count()
            == readings_df.count()
        )

    on_every_folder(check_readings)


def test_loaded_reading_ids_are_stable_across_runs(spark, odd_dir):
    assert_same_rows(
        *map_concurrently(
            spark, lambda _: ingestion.load_reading_files(spark, odd_dir), range(2)
        )
    )
