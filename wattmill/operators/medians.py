"""Exact medians for groups of any size.

Spark's built-in ``median`` collects all distinct values of a group in one task, so it is only used directly
on groups known to be small enough. For larger groups, histogram passes first find narrow bounds around
the median. Values are then clipped to those bounds, which preserves the median while leaving few
distinct values. The passes aggregate before they shuffle, and each one narrows the bounds by a factor
of several thousand, so even a trillion values need only a few passes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    when,
    width_bucket,
)

from wattmill.functions.columns import named
from wattmill.operators.joins import lookup_join
from wattmill.operators.reshaping import stack_values, union_all
from wattmill.sources.workspace import checkpoint, materialized

MAX_VALUES_PER_TASK = 200_000
HISTOGRAM_BINS = 4096


def group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    row_bound: int | None = None,
    max_values: int = MAX_VALUES_PER_TASK,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Return the keys and ``median`` of each non-empty group, averaging the two middle values if needed.

    Null and NaN values are ignored; null keys form groups like any other. ``weight`` optionally names a
    column of positive integer frequencies. ``row_bound`` is a known upper bound on the rows per group;
    if it does not exceed ``max_values``, the pass that computes group sizes is skipped.
    ``ranges`` supplies precomputed statistics: a materialized table of the keys, each group's minimum (``_low``)
    and maximum (``_high``), and an upper bound on its row count (``_inside``). Groups not in it are skipped.
    """
    values = rows.select(
        *keys,
        named(value).cast("double").alias("_value"),
        (named(weight) if weight else lit(1)).cast("long").alias("_weight"),
    ).filter("_value IS NOT NULL AND NOT isnan(_value)")
    if ranges is not None:
        values = lookup_join(
            values, ranges.select(*keys), keys, "left_semi", match_nulls=True
        )
    elif row_bound is None or row_bound > max_values:
        ranges = _find_oversized_groups(values, keys, max_values)
    if ranges is not None and (
        bounds_dfs := _find_median_bounds(values, ranges, keys, max_values)
    ):
        values = _clip_to_bounds(values, union_all(bounds_dfs), keys, "left")
    return values.groupBy(*keys).agg(
        percentile("_value", 0.5, col("_weight")).alias("median")
    )


def compute_column_medians(
    rows: DataFrame,
    columns: Sequence[str],
    row_bound: int | None = None,
    weight: str | None = None,
    together: Sequence[Sequence[str]] = (),
) -> dict[str, float | None]:
    """Return the exact median of each column over the whole table, or None for a column with no values.

    One pass aggregates the table into value counts. Measurements and features have low cardinality, so
    the counts are small and the input is not scanned again. ``weight`` is as in :func:`group_medians`.

    ``together`` optionally splits all the columns into sets with few distinct value combinations. A large
    table is then pre-aggregated by each set, which counts a row once per set instead of once per column.
    """
    count_expr = (F.sum(weight) if weight else count("*")).alias("count")
    is_large = row_bound is None or row_bound > MAX_VALUES_PER_TASK
    if together and is_large:
        values = union_all(
            stack_values(rows.groupBy(*names).agg(count_expr), names, ["count"])
            for names in together
        )
        count_expr = F.sum("count").alias("count")
    else:
        values = stack_values(rows, columns, [weight] if weight else [])
    counts_df = values.groupBy("column_name", "value").agg(count_expr)
    if is_large:
        counts_df = checkpoint(counts_df)
        row_bound = counts_df.count()
    medians = dict(
        group_medians(counts_df, ["column_name"], "value", "count", row_bound).collect()
    )
    return {name: medians.get(name) for name in columns}


def _find_oversized_groups(
    values: DataFrame, keys: Sequence[str], max_values: int
) -> DataFrame:
    aggs = (
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("*").alias("_inside"),
    )
    return materialized(
        values.groupBy(*keys).agg(*aggs).filter(col("_inside") > max_values)
    )


def _find_median_bounds(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], max_values: int
) -> list[DataFrame]:
    """Return DataFrames whose union gives each oversized group median bounds that enclose few values."""
    is_too_wide = (col("_inside") > max_values) & (col("_low") < col("_high"))
    pending_df = ranges.filter(is_too_wide)
    converged_dfs = []
    while not pending_df.isEmpty():
        narrowed_df = materialized(
            _narrow_bounds(_clip_to_bounds(values, pending_df, keys, "inner"), keys)
        )
        converged_dfs.append(narrowed_df.filter(~is_too_wide))
        pending_df = narrowed_df.filter(is_too_wide)
    return converged_dfs


def _clip_to_bounds(
    values: DataFrame, bounds_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Clip values to their group's bounds. With a left join, groups without bounds are unchanged."""
    joined_df = lookup_join(values, bounds_df, keys, how, match_nulls=True)
    return joined_df.withColumn("_value", least(greatest("_value", "_low"), "_high"))


def _narrow_bounds(clipped_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each group's bounds to the histogram bin that contains its median."""
    # The endpoints get their own bins, so the bounds narrow even when one of them is infinite.
    bin_no = (
        when(col("_value") == col("_low"), -1)
        .when(col("_value") == col("_high"), -2)
        .otherwise(width_bucket("_value", "_low", "_high", HISTOGRAM_BINS))
    )
    histogram_df = clipped_df.groupBy(*keys, bin_no.alias("_bin")).agg(
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
        F.sum("_weight").alias("_weight"),
        count("*").alias("_rows"),
    )
    group_window = Window.partitionBy(*keys)
    median_bins_df = histogram_df.withColumns(
        {
            "_through": F.sum("_weight").over(group_window.orderBy("_min")),
            "_total": F.sum("_weight").over(group_window),
        }
    ).filter("_total BETWEEN 2 * (_through - _weight) AND 2 * _through")
    # If the median falls between two bins, the lower bin's max and the upper bin's min are the middle values.
    endpoints = (F.max("_min"), F.min("_max"))
    return median_bins_df.groupBy(*keys).agg(
        least(*endpoints).alias("_low"),
        greatest(*endpoints).alias("_high"),
        when(count("*") == 1, F.sum("_rows")).otherwise(0).alias("_inside"),
    )
