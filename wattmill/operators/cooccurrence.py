"""Count co-occurrences of categorical values within each key."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, count_if, when

from wattmill.functions.columns import all_not_null, named
from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import required_task_count, materialized

CROWDED_GROUP_ROWS = 20_000

# Expected number of sampled rows for a group exactly at the skew threshold. A group three times
# that size is missed by the sample with a probability below 1e-20.
_SAMPLE_HITS_AT_SKEW_THRESHOLD = 50


def count_cooccurrences(
    rows: DataFrame,
    keys: Sequence[str],
    category_col: str,
    values_by_alias: Mapping[str, Any],
) -> DataFrame:
    """Return one row per non-null key, with row counts by value of ``category_col``.

    ``values_by_alias`` maps each output column name to the value it counts.
    """
    count_exprs = [
        expr.alias(name)
        for name, expr in _build_count_exprs(category_col, values_by_alias).items()
    ]
    return rows.filter(all_not_null(keys)).groupBy(*keys).agg(*count_exprs)


def with_cooccurrence_counts(
    rows: DataFrame,
    keys: Sequence[str],
    category_col: str,
    values_by_alias: Mapping[str, Any],
    row_id: str = "row_id",
    crowded_rows: int = CROWDED_GROUP_ROWS,
    tasks: int | None = None,
    few_kept: bool = False,
    row_bound: int | None = None,
) -> DataFrame:
    """Add the :func:`count_cooccurrences` counts for each row's key. Rows with a null key are dropped.

    A window needs one shuffle, versus three for aggregating and joining back, but it processes each
    group in a single task. Skewed keys are therefore aggregated separately, and their rows are salted
    with ``row_id`` to spread them across the window's tasks. Sampling is used only to detect skew; the
    counts are exact on both paths. ``tasks`` sets the number of shuffle partitions for the window.
    ``row_bound`` is a known upper bound on group size; if it is below the skew threshold ``crowded_rows``,
    sampling is skipped.

    Set ``few_kept`` if a highly selective filter follows. Filters cannot be pushed down through a window, so
    a large table without skewed keys is then aggregated and joined back, in partitions of bounded size.
    This avoids a sort, and only the key and category columns of filtered-out rows are shuffled.
    """

    def partition_for_window(
        df: DataFrame, *cols: Column | str
    ) -> tuple[DataFrame, WindowSpec]:
        return df.repartition(tasks, *cols) if tasks else df, Window.partitionBy(*cols)

    rows = rows.filter(all_not_null(keys)).drop(*values_by_alias)
    count_exprs = _build_count_exprs(category_col, values_by_alias)
    skip_skew_check = row_bound is not None and row_bound < crowded_rows
    if (
        skip_skew_check
        or (
            skewed_keys_df := materialized(_crowded_keys(rows, keys, crowded_rows))
        ).isEmpty()
    ):
        if few_kept and (num_partitions := required_task_count(rows)):
            counts_df = count_cooccurrences(
                rows.repartition(num_partitions, *keys),
                keys,
                category_col,
                values_by_alias,
            )
            joined_df = rows.hint("shuffle_hash").join(counts_df, list(keys), "left")
            return joined_df.select(*map(named, [*rows.columns, *values_by_alias]))
        rows, window = partition_for_window(rows, *keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in count_exprs.items()}
        )

    skewed_df = lookup_join(rows, skewed_keys_df, keys, "left_semi")
    counts_df = count_cooccurrences(skewed_df, keys, category_col, values_by_alias)
    salt = when(all_not_null(values_by_alias), col(row_id))
    salted_df, window = partition_for_window(
        lookup_join(rows, materialized(counts_df), keys).withColumn("_salt", salt),
        *keys,
        "_salt",
    )
    return salted_df.withColumns(
        {name: coalesce(name, expr.over(window)) for name, expr in count_exprs.items()}
    ).drop("_salt")


def _build_count_exprs(
    category_col: str, values_by_alias: Mapping[str, Any]
) -> dict[str, Column]:
    return {
        name: count_if(col(category_col) == value)
        for name, value in values_by_alias.items()
    }


def _crowded_keys(rows: DataFrame, keys: Sequence[str], crowded_rows: int) -> DataFrame:
    fraction = min(1.0, _SAMPLE_HITS_AT_SKEW_THRESHOLD / crowded_rows)
    sample_counts_df = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    )
    return sample_counts_df.filter(col("count") >= fraction * crowded_rows).drop(
        "count"
    )
