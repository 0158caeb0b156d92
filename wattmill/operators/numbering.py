"""Global row numbers and running totals that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from wattmill.sources.workspace import checkpoint, create_small_table


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running total of the integer ``amount``. ``order_by`` must have no ties.

    The rows are range-partitioned, and each partition is summed by its own task, offset by the total
    of the preceding partitions. Only those offsets, one per partition, are built on the driver and broadcast.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(amount)).collect())
    )
    offsets = zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    offsets_df = create_small_table(
        df.sparkSession, offsets, "_range int, _start bigint"
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("_start") + F.sum(amount).over(cumulative_window)
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties."""
    return with_running_total(df, order_by, lit(1), output_col)
