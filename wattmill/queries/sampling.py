"""Class balancing and dataset splits for the readings. All sampling is deterministic across reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wattmill.ml.tuning import NUM_FOLDS
from wattmill.operators import sampling
from wattmill.plans.preparation import trim_outliers
from wattmill.plans.training import TRAIN_FRACTION
from wattmill.schema import METER_CODES
from wattmill.sources.tables import DataFolder


def undersample_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample each meter type to exactly the size of the smallest class."""
    return sampling.undersample(_load_known_meter_readings(spark, data_dir), "meter")


def oversample_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample each meter type to exactly the size of the largest class, numbering the duplicates."""
    return sampling.oversample(_load_known_meter_readings(spark, data_dir), "meter")


def approx_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers, then undersample the readings so that meter types are approximately balanced."""
    trimmed_df = trim_outliers(DataFolder(spark, data_dir)["meter_readings"])
    return sampling.undersample_roughly(trimmed_df, "meter")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each reading to the train or test set, with exactly 80% for training."""
    readings = DataFolder(spark, data_dir)["meter_readings"]
    subset = when(
        sampling.exact_sample_condition(readings, TRAIN_FRACTION, "test"), "train"
    ).otherwise("test")
    return readings.select("row_id", "meter", subset.alias("subset"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each reading to a cross-validation fold."""
    readings = DataFolder(spark, data_dir)["meter_readings"]
    return readings.select(
        "row_id", "meter", sampling.assign_random_fold(NUM_FOLDS).alias("fold")
    )


def _load_known_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["meter_readings"].filter(
        col("meter").isin(*METER_CODES)
    )
