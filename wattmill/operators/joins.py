"""Joins and deduplication that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from wattmill.functions.columns import named
from wattmill.sources.workspace import (
    checkpoint,
    required_task_count,
    default_task_count,
)

_DEDUP_SALT_BUCKETS = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with at most one row per key, preserving column order.

    Spark broadcasts ``lookup_df`` when it is small enough and shuffles both sides otherwise. Adaptive
    query execution (AQE) then splits skewed partitions, but only if no upstream or downstream aggregate
    shares the join's shuffle. Adding a hash of the keys to the join condition gives the join its own
    partitioning, so that skew handling is always available.

    Null keys never match unless ``match_nulls`` is set.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    # Equal numbers of different widths hash differently, so cast both sides to their common type.
    key_schema = (
        df.select(*map(named, keys)).union(lookup_df.select(*map(named, keys))).schema
    )
    left_keys = [named(key.name).cast(key.dataType) for key in key_schema]
    right_keys = [col(aliases[key.name]).cast(key.dataType) for key in key_schema]
    key_conditions = [
        a.eqNullSafe(b) if match_nulls else a == b
        for a, b in zip(left_keys, right_keys)
    ]
    condition = [xxhash64(*left_keys) == xxhash64(*right_keys), *key_conditions]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    row_id_col: str = "row_id",
) -> DataFrame:
    """Run a salted equivalent of an inner :func:`lookup_join` for stateful streams, which cannot use AQE.

    ``weight_col`` in ``lookup_df`` holds the expected row count per key. A hot key, one with more than a
    single task's share of rows, is replicated with one salt per share, and its rows are distributed across
    the salts. There are fewer hot keys than tasks, so they are safe to broadcast.
    """
    total_weight = lookup_df.agg(F.sum(weight_col)).first()[0] or 1
    num_salts = greatest(
        ceil(
            col(weight_col) / total_weight * default_task_count(lookup_df.sparkSession)
        ),
        lit(1),
    )
    hot_keys_df = checkpoint(
        lookup_df.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")
    )
    salted_df = df.join(broadcast(hot_keys_df), list(keys), "left").withColumn(
        "_salt", zeroifnull(pmod(xxhash64(row_id_col), "_salts"))
    )
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"]).drop(
        "_salts", "_salt", weight_col
    )


def upsert_by_key(
    updates_df: DataFrame, existing_df: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Return all rows of ``updates_df``, plus the rows of ``existing_df`` whose unique key is not among them."""
    return updates_df.unionByName(
        existing_df.join(updates_df, key, "left_anti").select(*updates_df.columns)
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = "row_id",
    together: Sequence[str] = (),
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_col``, which must have no ties.

    By default this uses an aggregate rather than a window, so hot keys are reduced before the shuffle.

    That keeps every key of an input partition in memory, which can be millions when scanning narrow rows.
    Passing a subset of the keys as ``together`` bounds the rows per task instead: rows are first deduplicated
    within salted groups, and the result is repartitioned by that subset for downstream steps.

    If the input is already ``partitioned_by`` columns determined by the keys, it is ranked without a shuffle.
    """
    if partitioned_by:
        window = Window.partitionBy(*dict.fromkeys([*partitioned_by, *keys])).orderBy(
            desc(order_col)
        )
        return (
            df.withColumn("_rank", row_number().over(window))
            .filter("_rank = 1")
            .drop("_rank")
        )
    latest_aggs = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    versions_df = df
    if together and (num_partitions := required_task_count(df)):
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(order_col), _DEDUP_SALT_BUCKETS)
        ).repartition(num_partitions, *keys, "_salt")
        versions_df = (
            salted_df.groupBy(*keys, "_salt")
            .agg(*latest_aggs)
            .repartition(num_partitions, *together)
        )
    return versions_df.groupBy(*keys).agg(*latest_aggs).select(*df.columns)
