"""Incrementally upsert incoming batches into the stored table of prepared readings."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from wattmill.errors import InputError
from wattmill.functions.columns import all_not_null
from wattmill.plans.preparation import prepare_readings
from wattmill.schema import (
    BUILDING_HOUR_KEY,
    METER_COUNT_COLUMNS,
    METER_HOUR_KEY,
    READINGS_SCHEMA,
    build_schema,
)
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.workspace import (
    required_task_count,
    materialized,
    scratch_scope,
    repartition_for_grouping,
)

PREPARED_READINGS_SCHEMA = build_schema(
    *READINGS_SCHEMA, **dict.fromkeys(METER_COUNT_COLUMNS, LongType())
)


class _BatchStats(NamedTuple):
    """Row counts, ``row_id`` range and affected table partitions (``cells``) for a batch of readings."""

    row_count: int
    most_in_a_cell: int
    lowest_id: int | None
    highest_id: int | None
    cells: list[int]


def open_prepared_readings_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the prepared readings table at ``path``, which need not exist yet."""
    return StoredTable(
        spark, path, PREPARED_READINGS_SCHEMA, key=["row_id"], bucket_by="building_id"
    )


def upsert_readings(table: StoredTable, batch: DataFrame) -> None:
    """Upsert readings by ``row_id`` and recompute the meter counts of the affected building-hours.

    A ``row_id`` always identifies the same reading, so ids that are already stored are skipped, and
    a batch that reuses one for another meter-hour is rejected. New and updated rows are committed
    together, so an interrupted merge is safe to retry.
    """
    with scratch_scope():
        incoming = batch.select(*READINGS_SCHEMA.names).filter(
            all_not_null(BUILDING_HOUR_KEY)
        )
        new_readings, new_stats = _find_new_readings(table, incoming)
        if new_stats.row_count:
            existing = table.matching(new_readings, BUILDING_HOUR_KEY, new_stats.cells)
            existing_stats = _compute_batch_stats(table, existing)
            affected = new_readings.unionByName(existing.select(*READINGS_SCHEMA.names))
            num_tasks = required_task_count(
                affected, new_stats.row_count + existing_stats.row_count
            )
            # All readings of a building-hour share one table partition, so partition size is an upper bound.
            row_bound = new_stats.most_in_a_cell + existing_stats.most_in_a_cell
            table.upsert(
                prepare_readings(affected, tasks=num_tasks, row_bound=row_bound),
                stored=existing,
            )


def _compute_batch_stats(table: StoredTable, readings: DataFrame) -> _BatchStats:
    """Compute the statistics needed to plan a merge in a single pass."""
    partition_stats = table.by_cell(readings).agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("lowest"),
        F.max("row_id").alias("highest"),
    )
    count_aggs = zeroifnull(F.sum("row_count")), zeroifnull(F.max("row_count"))
    return _BatchStats(
        *partition_stats.agg(
            *count_aggs, F.min("lowest"), F.max("highest"), collect_list("stored_cell")
        ).first()
    )


def _find_new_readings(
    table: StoredTable, incoming: DataFrame
) -> tuple[DataFrame, _BatchStats]:
    """Return the readings not yet in the table, deduplicated by ``row_id``, and their batch statistics.

    Only ids are shuffled unless there are duplicates.
    """
    incoming_stats = _compute_batch_stats(table, incoming)
    # A batch's ids are clustered, so filtering on their range lets the scan skip nearly all stored files.
    existing = table.unmerged().filter(
        col("row_id").between(incoming_stats.lowest_id, incoming_stats.highest_id)
    )
    existing_count, min_existing_id = existing.agg(count("*"), F.min("row_id")).first()
    existing_keys = existing.select(
        "row_id", *METER_HOUR_KEY, lit(True).alias("is_stored")
    )
    combined = incoming.unionByName(
        existing_keys if existing_count else existing_keys.limit(0),
        allowMissingColumns=True,
    )
    combined_count = incoming_stats.row_count + existing_count
    duplicate_ids = (
        repartition_for_grouping(combined.select("row_id"), ["row_id"], combined_count)
        .groupBy("row_id")
        .count()
        .filter("count > 1")
    )
    # A replayed batch starts with an id that is already stored, so the duplicate search can be skipped.
    starts_with_duplicate = (
        existing_count > 0 and min_existing_id == incoming_stats.lowest_id
    )
    if not starts_with_duplicate and duplicate_ids.isEmpty():
        return incoming, incoming_stats

    key_hash = xxhash64(*METER_HOUR_KEY)
    deduplicated = (
        repartition_for_grouping(combined, ["row_id"], combined_count)
        .groupBy("row_id")
        .agg(
            *(
                first(name).alias(name)
                for name in READINGS_SCHEMA.names
                if name != "row_id"
            ),
            (F.min(key_hash) != F.max(key_hash)).alias("differs"),
            (count("is_stored") == 0).alias("is_new"),
        )
    )
    new_or_conflicting = materialized(deduplicated.filter("is_new OR differs"))
    if conflict := new_or_conflicting.filter("differs").first():
        raise InputError(
            f"row_id {conflict.row_id} already stands for a reading of another meter or hour."
        )
    new_readings = new_or_conflicting.select(*READINGS_SCHEMA.names)
    return new_readings, _compute_batch_stats(table, new_readings)
