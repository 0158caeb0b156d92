"""Projection, union and unpivot helpers for processing many columns uniformly."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct

from wattmill.functions.columns import named, nan_as_null


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have one representation."""
    return df.select(*(nan_as_null(field).alias(field.name) for field in df.schema))


def conform_to_defaults(
    df: DataFrame, defaults: Mapping[str, float | None], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the columns of ``defaults`` in order, cast to double.

    Missing values, and columns absent from ``df``, are filled with their default.
    """

    def fill_with_default(name: str) -> Column:
        default = lit(defaults[name]).cast("double")
        if name not in df.schema.names:
            return default
        return coalesce(nan_as_null(df.schema[name]).cast("double"), default)

    return df.select(
        *map(named, keep), *(fill_with_default(name).alias(name) for name in defaults)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    tables: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a column with the name of each row's source table."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def stack_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: the keys, ``column_name`` and ``value``."""
    value_cols = [named(name).cast("double").alias(name) for name in columns]
    return df.select(*keys, *value_cols).unpivot(
        list(keys), None, "column_name", "value"
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggs: Mapping[str, Callable[[Column], Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for several columns in one pass, treating NaN as null.

    Returns one row per group and column: the keys, ``row_count``, ``column_name`` and the aggregates.
    """

    def build_agg_struct(name: str) -> Column:
        value = nan_as_null(df.schema[name])
        agg_exprs = (agg_fn(value).alias(agg_name) for agg_name, agg_fn in aggs.items())
        return struct(lit(name).alias("column_name"), *agg_exprs)

    wide_df = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        array(*map(build_agg_struct, columns)).alias("_records"),
    )
    return wide_df.select(*keys, "row_count", inline("_records"))
