"""Data profiling: missing values, column statistics and class distributions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    percentile_approx,
    stddev_samp,
)

from wattmill.functions.columns import named
from wattmill.functions.numeric import safe_divide
from wattmill.operators.medians import compute_column_medians
from wattmill.operators.numbering import with_row_number
from wattmill.operators.reshaping import aggregate_per_column
from wattmill.sources.workspace import checkpoint, create_small_table

MAX_MISSING_RATIO = 0.75

# The relative rank error of approximate percentiles is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2000


class DenseColumns(NamedTuple):
    """A DataFrame with its sparse columns dropped, and the missing-value profile of the remaining columns."""

    rows: DataFrame
    profile: list[Row]


def missing_values(df: DataFrame) -> DataFrame:
    """Return ``row_count`` and the count and ratio of null or NaN values for each column."""
    missing_count = col("row_count") - col("present")
    return aggregate_per_column(df, df.columns, {"present": count}).select(
        "column_name",
        "row_count",
        missing_count.alias("missing_count"),
        safe_divide(missing_count, "row_count").alias("missing_ratio"),
    )


def without_sparse_columns(
    df: DataFrame, max_ratio: float = MAX_MISSING_RATIO
) -> DenseColumns:
    """Drop the columns whose missing-value ratio is strictly above ``max_ratio``."""
    profile = {row.column_name: row for row in missing_values(df).collect()}
    dense_cols = [
        name for name in df.columns if (profile[name].missing_ratio or 0) <= max_ratio
    ]
    return DenseColumns(
        df.select(*map(named, dense_cols)), [profile[name] for name in dense_cols]
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, range and exact median of each numeric column."""
    numeric_df = df.select(
        *(named(name).cast("double").alias(name) for name in columns)
    )
    aggs = {
        "values": count,
        "mean": avg,
        "stddev": stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    summaries = aggregate_per_column(numeric_df, columns, aggs).collect()
    medians = compute_column_medians(
        numeric_df, columns, row_bound=max(s.values for s in summaries)
    )
    return create_small_table(
        df.sparkSession,
        [
            (
                s.column_name,
                s.values,
                s.mean,
                s.stddev,
                s.min,
                medians[s.column_name],
                s.max,
            )
            for s in summaries
        ],
        "column_name string, value_count bigint, mean_value double, stddev_value double, "
        "min_value double, median_value double, max_value double",
    )


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``value_count`` and approximate ``median`` in a single pass."""
    aggs = {
        "value_count": count,
        "median": lambda value: percentile_approx(
            value.cast("double"), 0.5, PERCENTILE_ACCURACY
        ),
    }
    return aggregate_per_column(df, columns, aggs).drop("row_count")


def compute_class_distribution(df: DataFrame, class_col: str) -> DataFrame:
    """Return ``row_count``, ``row_share`` and ``size_rank`` (1 is the largest) for each non-null class."""
    counts_df = checkpoint(
        df.filter(col(class_col).isNotNull())
        .groupBy(class_col)
        .agg(count("*").alias("row_count"))
    )
    total_rows = counts_df.agg(F.sum("row_count")).scalar()
    return with_row_number(
        counts_df, [desc("row_count"), asc(class_col)], "size_rank"
    ).select(
        class_col,
        "row_count",
        safe_divide("row_count", total_rows).alias("row_share"),
        col("size_rank").cast("int"),
    )
