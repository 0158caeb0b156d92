"""Data profiling and data quality checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators import profiling
from wattmill.operators.reshaping import union_with_source
from wattmill.plans import data_quality, input_checks, meter_faults
from wattmill.plans.preparation import enrich, trim_outliers
from wattmill.schema import WEATHER_MEASURES
from wattmill.session import map_concurrently, run_concurrently
from wattmill.sources.run import Run
from wattmill.sources.tables import METER_TABLES, WEATHER_TABLES, DataFolder
from wattmill.sources.workspace import create_small_table


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with invalid keys, codes or values in each input table, and write their IDs."""
    data = DataFolder(spark, data_dir)
    buildings = data["buildings"]
    checks = {
        "buildings": input_checks.define_building_checks(buildings),
        **{
            name: input_checks.define_meter_checks(data[name], buildings)
            for name in METER_TABLES
        },
        **{
            name: input_checks.define_weather_checks(data[name])
            for name in WEATHER_TABLES
        },
    }
    return input_checks.run_checks(checks, Run(spark, "validate_inputs"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and ratio of missing values for every column of the five input tables."""
    data = DataFolder(spark, data_dir)
    table_names = ("buildings", *METER_TABLES, *WEATHER_TABLES)
    return union_with_source(
        {name: profiling.missing_values(data.as_stored(name)) for name in table_names}
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the buildings and scoring weather without mostly null columns, and list the retained columns."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "drop_sparse_columns")

    def write_dense_table(table_name: str) -> DataFrame:
        dense_table = profiling.without_sparse_columns(data.as_stored(table_name))
        run.write_table(table_name, dense_table.rows)
        return create_small_table(
            spark,
            [
                (column.column_name, column_no, column.missing_ratio, column.row_count)
                for column_no, column in enumerate(dense_table.profile, start=1)
            ],
            "column_name string, column_no int, missing_ratio double, row_count bigint",
        )

    table_names = ("buildings", "scoring_weather")
    return union_with_source(
        dict(zip(table_names, map_concurrently(spark, write_dense_table, table_names)))
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact median of the label and each numeric measure."""
    data = DataFolder(spark, data_dir)
    columns_by_table = {
        "meter_readings": ["meter_reading"],
        "buildings": ["square_feet", "year_built", "floor_count"],
        **dict.fromkeys(WEATHER_TABLES, WEATHER_MEASURES),
    }
    stats_dfs = map_concurrently(
        spark,
        lambda name: profiling.describe_columns(data[name], columns_by_table[name]),
        columns_by_table,
    )
    return union_with_source(dict(zip(columns_by_table, stats_dfs)))


def meter_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of readings for each meter code, ranked by count."""
    return profiling.compute_class_distribution(
        DataFolder(spark, data_dir)["meter_readings"], "meter"
    )


def training_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per meter type after validation, outlier trimming and class balancing."""
    return data_quality.compute_row_funnel(
        DataFolder(spark, data_dir)["meter_readings"]
    )


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least six hours in which a meter reported no value."""
    return meter_faults.find_outages(DataFolder(spark, data_dir)["meter_readings"])


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least six hours in which a meter repeated the same value, including zero."""
    return meter_faults.find_stuck_runs(DataFolder(spark, data_dir)["meter_readings"])


def weather_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings with complete, partial or no weather data per site and month."""
    inputs = DataFolder(spark, data_dir).training
    return data_quality.compute_weather_coverage(
        inputs.readings, inputs.buildings, inputs.weather
    )


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct building and meter-hour counts per site and month."""
    data = DataFolder(spark, data_dir)
    return data_quality.estimate_reporting_coverage(
        data["meter_readings"], data["buildings"]
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites, primary uses and meter codes in the scoring requests but not in the training data."""
    data = DataFolder(spark, data_dir)
    return data_quality.find_unseen_categories(
        data["meter_readings"], data["scoring_requests"], data["buildings"]
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's mean and missing ratio between the training and scoring data."""
    data = DataFolder(spark, data_dir)
    training_df, scoring_df = run_concurrently(
        spark,
        lambda: enrich(data.training, trim_outliers),
        lambda: enrich(data.scoring),
    )
    return data_quality.compute_feature_drift(training_df, scoring_df)
