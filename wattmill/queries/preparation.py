"""Queries that clean and join the input tables and build feature tables from them."""

from pyspark.sql import DataFrame, SparkSession

from wattmill.functions.calendar import calendar_columns
from wattmill.ml.features import (
    LEARNED_CATEGORIES,
    FeatureSpace,
    read_defaults,
    write_defaults,
)
from wattmill.operators.encoding import CategoryIndex
from wattmill.operators.outliers import trim_until_converged
from wattmill.operators.profiling import estimate_medians
from wattmill.operators.reshaping import union_with_source
from wattmill.plans import preparation
from wattmill.plans.reading_repair import convert_readings_to_kwh
from wattmill.plans.scoring import scoring_features
from wattmill.plans.training_set import (
    Balancing,
    TrainingOptions,
    write_training_matrix,
)
from wattmill.schema import METER_CODES, NUMERIC_FEATURES
from wattmill.session import map_concurrently, run_concurrently
from wattmill.sources.run import Run
from wattmill.sources.tables import WEATHER_TABLES, DataFolder
from wattmill.sources.workspace import materialized, create_small_table

SPIKE_STDDEVS = 5.0
MAX_TRIM_PASSES = 20


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with meter counts, building attributes and imputed hourly weather."""
    return preparation.enrich(DataFolder(spark, data_dir).training)


def prepare_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``floor_count`` from the buildings table and impute missing ``year_built`` values."""
    buildings = DataFolder(spark, data_dir)["buildings"]
    return preparation.prepare_buildings(buildings, Run(spark, "prepare_buildings"))


def prepare_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar columns to both weather tables, impute each independently and union them."""
    data = DataFolder(spark, data_dir)
    run = Run(spark, "prepare_weather")
    prepared_dfs = map_concurrently(
        spark,
        lambda name: preparation.prepare_weather(data[name], run, name),
        WEATHER_TABLES,
    )
    return union_with_source(dict(zip(WEATHER_TABLES, prepared_dfs)))


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to each reading the reading count per meter type for its building and hour."""
    return preparation.prepare_readings(DataFolder(spark, data_dir)["meter_readings"])


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings within one standard deviation of the global mean."""
    return preparation.trim_outliers(DataFolder(spark, data_dir)["meter_readings"])


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers per meter type until convergence, write the remaining rows and return per-pass stats."""
    valid_df = preparation.valid_readings(DataFolder(spark, data_dir)["meter_readings"])
    trimmed_df, passes = trim_until_converged(
        valid_df, "meter_reading", "meter", METER_CODES, SPIKE_STDDEVS, MAX_TRIM_PASSES
    )
    Run(spark, "iterative_outlier_trim").write_table("remaining_readings", trimmed_df)
    return create_small_table(
        spark,
        [
            (
                meter,
                pass_number,
                input_stats.count,
                input_stats.mean,
                input_stats.stddev,
                removed_count,
            )
            for meter, pass_number, input_stats, removed_count in passes
        ],
        "meter int, round_no int, row_count bigint, mean_value double, stddev_value double, "
        "removed_rows bigint",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date, time, hour, month, day of year and day of week from each reading's timestamp."""
    readings = DataFolder(spark, data_dir)["meter_readings"]
    return readings.select("row_id", "timestamp").withColumns(calendar_columns())


def correct_site_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in kWh, converting electricity for the one site that reports in kBTU."""
    data = DataFolder(spark, data_dir)
    return convert_readings_to_kwh(data["meter_readings"], data["buildings"])


def one_hot_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each building's site and primary use as sparse indicators, keeping all categories."""
    buildings = DataFolder(spark, data_dir)["buildings"].select(
        "building_id", *LEARNED_CATEGORIES
    )
    return CategoryIndex.learn(buildings, LEARNED_CATEGORIES).encode(
        buildings, drop=False
    )


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: enrich and trim the readings, undersample by meter type and encode."""
    inputs = DataFolder(spark, data_dir).training
    return write_training_matrix(inputs, Run(spark, "training_features"))


def build_training_features_log_oversampled(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the training matrix with a log-transformed label and oversampling by meter type."""
    options = TrainingOptions(log_label=True, balancing=Balancing.OVERSAMPLE)
    inputs = DataFolder(spark, data_dir).training
    return write_training_matrix(inputs, Run(spark, "training_features"), options)


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each request from the scoring weather, without outlier trimming."""
    return scoring_features(DataFolder(spark, data_dir).scoring)


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feature's median over the trimmed readings to the defaults file and read it back."""
    path = Run(spark, "feature_defaults").path("defaults.csv")
    write_defaults(
        _learn_unbalanced_feature_space(DataFolder(spark, data_dir)).defaults, path
    )
    return read_defaults(spark, path)


def approx_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the numeric features in a single pass, without persisting data."""
    enriched_df = preparation.enrich(
        DataFolder(spark, data_dir).training, preparation.trim_outliers
    )
    return estimate_medians(enriched_df, NUMERIC_FEATURES).toDF(
        "feature", "value_count", "default_value"
    )


def conform_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform request features to the training schema, filling nulls with defaults and ignoring unseen categories."""
    data = DataFolder(spark, data_dir)
    features, requests = run_concurrently(
        spark,
        lambda: _learn_unbalanced_feature_space(data),
        lambda: preparation.enrich(data.scoring),
    )
    return features.conform(requests, keep=["row_id"])


def _learn_unbalanced_feature_space(data: DataFolder) -> FeatureSpace:
    enriched_df = preparation.enrich(data.training, preparation.trim_outliers)
    return FeatureSpace.learn(
        materialized(
            enriched_df.select(*NUMERIC_FEATURES, *LEARNED_CATEGORIES, "meter")
        )
    )
