"""Check that hot keys are spread across tasks, even when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import get_executed_plan, settings
from wattmill.operators.cooccurrence import with_cooccurrence_counts
from wattmill.operators.imputation import impute_by_group
from wattmill.operators.joins import lookup_join, salted_join
from wattmill.queries import consumption, imputation, preparation, quality, sampling

NUM_ROWS = 150_000
HOT_KEY_ROWS = NUM_ROWS // 3


@pytest.fixture
def large_cluster(spark):
    """Disable broadcast joins and lower AQE thresholds so small inputs get terabyte-scale plans."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark, large_cluster):
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "xxhash64(id) AS row_id",
        "IF(id % 3 = 0, -1, id % 5000) AS key",
        "int(id % 2) AS code",
    )


def assert_no_partition_skew(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < HOT_KEY_ROWS / 3


def test_lookup_join_with_aggregate_splits_hot_key(skewed):
    assert_no_partition_skew(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_skew_join_applies_when_followed_by_aggregation_on_join_key(spark, skewed):
    joined_df = lookup_join(
        skewed, spark.range(-1, 5000).selectExpr("id AS key", "id AS weight"), ["key"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum("weight"), F.max("row_id"))
    )


def test_cooccurrence_counting_salts_hot_key(skewed):
    counts_df = with_cooccurrence_counts(
        skewed, ["key"], "code", {"evens": 0, "odds": 1}
    )
    assert_no_partition_skew(counts_df)
    hot_key_counts = (
        counts_df.where("key = -1").select("evens", "odds").distinct().collect()
    )
    assert hot_key_counts == [(HOT_KEY_ROWS // 2, HOT_KEY_ROWS // 2)]


def test_impute_by_group_splits_mostly_null_hot_key(skewed):
    df = skewed.withColumn("value", expr("IF(row_id % 50 = 0, 1.0D, NULL)"))
    assert_no_partition_skew(impute_by_group(df, ["key"], ["value"], "mean"))


def test_salted_join_handles_skew_without_aqe(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_no_partition_skew(
            salted_join(skewed, skewed.groupBy("key").count(), ["key"], "count")
        )


@pytest.mark.parametrize(
    "query",
    [
        preparation.enrich_readings,
        imputation.impute_readings_cascade,
        sampling.oversample_by_meter,
        consumption.error_by_site_and_meter,
        quality.weather_coverage_report,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_are_distributed_and_jvm_only(spark, odd_dir, large_cluster, query):
    plan = get_executed_plan(query(spark, odd_dir))
    for forbidden_operator in ("Broadcast", "Cartesian", "SinglePartition", "Python"):
        assert forbidden_operator not in plan


def test_undersampling_splitting_and_trimming_do_not_shuffle(spark, odd_dir):
    for query in (
        sampling.undersample_by_meter,
        sampling.split_train_test,
        preparation.trim_outliers,
    ):
        assert "Exchange" not in get_executed_plan(query(spark, odd_dir))
