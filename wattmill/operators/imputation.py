"""Impute missing values from progressively coarser groups, where each level includes earlier fills.

The rows are first aggregated into *cells*: the groups defined by the keys of all levels combined. All nulls
in one column of one cell get the same fill value, so the levels are computed on that much smaller table.
Only rows with missing values are joined back to it; complete rows are shuffled only when a row selector is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from wattmill.functions.columns import all_not_null, named, nan_as_null
from wattmill.functions.numeric import safe_divide
from wattmill.operators.cooccurrence import CROWDED_GROUP_ROWS
from wattmill.operators.joins import lookup_join
from wattmill.operators.medians import group_medians
from wattmill.operators.reshaping import aggregate_per_column, stack_values
from wattmill.sources.workspace import (
    checkpoint,
    required_task_count,
    materialized,
    create_small_table,
    default_task_count,
)

# Statistics that can be rolled up from cells to a coarser group. The median cannot.
_CELL_AGGREGATES = {"mean": avg, "min": F.min, "max": F.max}
SUPPORTED_STATISTICS = ("median", *_CELL_AGGREGATES)

# Selects rows within each cell, given the DataFrame and the columns it is partitioned by, if any.
RowSelector = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class FillLevel:
    """An imputation step that fills nulls with a statistic grouped by ``keys``, or global if there are none.

    Rows with a null key are neither aggregated nor filled at this level. ``columns`` restricts the level
    to a subset of the imputed columns. Set ``recurring`` for medians of low-cardinality data, such as
    sensor readings: one pass counts the distinct values, and the median is computed from those counts.
    """

    name: str
    statistic: str
    keys: tuple[str, ...] = ()
    columns: tuple[str, ...] | None = None
    recurring: bool = False

    def __post_init__(self) -> None:
        if self.statistic not in SUPPORTED_STATISTICS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; choose from {SUPPORTED_STATISTICS}."
            )


class Imputation:
    """Impute numeric columns by applying a sequence of fill levels. NaN is treated as missing."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], levels: Sequence[FillLevel]
    ):
        self._rows = rows.withColumns(
            {name: nan_as_null(rows.schema[name]).cast("double") for name in columns}
        )
        self._columns = list(columns)
        self._levels = list(levels)
        self._cell_keys = list(
            dict.fromkeys(key for level in levels for key in level.keys)
        )

    def filled(
        self, level_suffix: str | None = None, choose: RowSelector | None = None
    ) -> DataFrame:
        """Return the rows with missing values imputed. Existing values are never changed.

        With ``level_suffix``, each imputed column gets an indicator column that holds 0 for an original
        value, the 1-based number of the level that supplied a fill, or null if the value is still missing.

        With ``choose``, only the rows it selects among those with non-null keys are returned, although all
        rows contribute to the fill values. Selection and imputation then share one shuffle.
        """
        value_exprs, level_exprs = {}, {}
        for index, name in enumerate(self._columns):
            value_exprs[name] = coalesce(named(name), f"_fill_{index}")
            if level_suffix:
                source_level = col(f"_level_{index}")
                level_exprs[name + level_suffix] = when(
                    named(name).isNull(), source_level
                ).otherwise(0)
        output_cols = [*map(named, self._rows.columns), *map(named, level_exprs)]

        fills_df = self._fills_by_cell()
        if not self._cell_keys:
            global_fills = fills_df.first()
            literals = {
                f.name: lit(global_fills[f.name]).cast(f.dataType)
                for f in fills_df.schema
            }
            df = choose(self._rows, ()) if choose else self._rows
            return (
                df.withColumns(literals)
                .withColumns(value_exprs | level_exprs)
                .select(*output_cols)
            )
        if choose:
            return (
                self._chosen_with_fills(choose, fills_df)
                .withColumns(value_exprs | level_exprs)
                .select(*output_cols)
            )

        is_complete = all_not_null(self._columns)
        complete_df = self._rows.filter(is_complete).withColumns(
            dict.fromkeys(level_exprs, lit(0))
        )
        incomplete_df = lookup_join(
            self._rows.filter(~is_complete), fills_df, self._cell_keys, match_nulls=True
        )
        return complete_df.unionByName(
            incomplete_df.withColumns(value_exprs | level_exprs).select(*output_cols)
        )

    def missing_by_stage(self) -> DataFrame:
        """Return each column's missing count and ratio before imputation ("raw") and after each level."""
        stage_names = ["raw", *(level.name for level in self._levels)]
        stages_df = create_small_table(
            self._rows.sparkSession,
            [
                (column, name, stage_no)
                for column in self._columns
                for stage_no, name in enumerate(stage_names)
            ],
            "column_name string, stage string, stage_no int",
        )
        level_counts_df = self._cells.groupBy("column_name", "_level").agg(
            F.sum("_gaps").alias("_gaps"), F.sum("row_count").alias("row_count")
        )
        is_filled_by_stage = col("_level") <= col("stage_no")
        missing_count = F.sum(
            when(is_filled_by_stage, 0).otherwise(zeroifnull("_gaps"))
        )
        return (
            stages_df.join(level_counts_df, "column_name", "left")
            .groupBy("column_name", "stage")
            .agg(
                missing_count.alias("missing_count"),
                safe_divide(missing_count, F.sum("row_count")).alias("missing_ratio"),
            )
        )

    @cached_property
    def _cells(self) -> DataFrame:
        """The null count (``_gaps``), fill value (``_fill``) and source ``_level`` per cell and column."""
        required_stats = {level.statistic for level in self._levels}
        if "median" in required_stats:
            required_stats |= {"min", "max"}
        aggs = {"_present": count} | {
            f"_{name}": fn
            for name, fn in _CELL_AGGREGATES.items()
            if name in required_stats
        }
        cells_df = aggregate_per_column(
            self._rows, self._columns, aggs, self._cell_keys
        ).selectExpr(
            "*",
            "row_count - _present AS _gaps",
            "double(NULL) AS _fill",
            "int(NULL) AS _level",
        )
        pending_levels = list(enumerate(self._levels, start=1))
        first_level = self._levels[0]
        if first_level.statistic in _CELL_AGGREGATES and set(first_level.keys) == set(
            self._cell_keys
        ):
            # This level groups by the cell keys, so no join is needed.
            candidates_df = cells_df.withColumn(
                "_offer", col(f"_{first_level.statistic}")
            )
            cells_df = self._accept_offers(candidates_df, *pending_levels.pop(0))
        if pending_levels:
            cells_df = checkpoint(cells_df)
        for level_no, level in pending_levels:
            cells_df = checkpoint(
                self._accept_offers(self._with_offers(cells_df, level), level_no, level)
            )
        return cells_df

    def _takes_part(self, level: FillLevel) -> Column:
        return all_not_null(level.keys) & col("column_name").isin(
            *level.columns or self._columns
        )

    def _with_offers(self, cells_df: DataFrame, level: FillLevel) -> DataFrame:
        """Add each cell's group statistic at this level as the candidate fill value, ``_offer``."""
        group_keys = [*level.keys, "column_name"]
        if level.statistic == "median":
            candidates_df = self._group_medians(cells_df, level).withColumnRenamed(
                "median", "_offer"
            )
        else:
            candidates_df = cells_df.groupBy(*group_keys).agg(
                _build_pooled_statistic(level.statistic).alias("_offer")
            )
        if not level.keys:
            # There is only one row per column, so it is safe to broadcast.
            candidates_df = broadcast(candidates_df)
        return lookup_join(cells_df, candidates_df, group_keys)

    def _accept_offers(
        self, cells_df: DataFrame, level_no: int, level: FillLevel
    ) -> DataFrame:
        """Apply a level's candidate value (``_offer``) to the cells that still have unfilled nulls."""
        should_fill = expr(
            "_gaps > 0 AND _fill IS NULL AND _offer IS NOT NULL"
        ) & self._takes_part(level)
        updates = {
            "_fill": when(should_fill, col("_offer")).otherwise(col("_fill")),
            "_level": when(should_fill, level_no).otherwise(col("_level")),
        }
        return cells_df.withColumns(updates).drop("_offer")

    def _group_medians(self, cells_df: DataFrame, level: FillLevel) -> DataFrame:
        """Compute the medians of groups that still have nulls, taking their sizes and ranges from the cells."""
        group_keys = [*level.keys, "column_name"]
        ranges_df = (
            cells_df.filter(self._takes_part(level))
            .groupBy(*group_keys)
            .agg(
                _build_pooled_statistic("min").alias("_low"),
                _build_pooled_statistic("max").alias("_high"),
                (F.sum("_present") + count("_fill")).alias("_inside"),
                expr("bool_or(_gaps > 0 AND _fill IS NULL)").alias("_is_open"),
            )
        )
        unfilled_groups_df = materialized(ranges_df.filter("_is_open").drop("_is_open"))
        observed_df = stack_values(
            self._rows, level.columns or self._columns, level.keys
        )
        prior_fills_df = cells_df.select(
            *group_keys, col("_fill").alias("value"), "_gaps"
        )
        values_df = observed_df.withColumn("_gaps", lit(1)).unionByName(prior_fills_df)
        if level.recurring:
            counts_df = values_df.groupBy(*group_keys, "value").agg(
                F.sum("_gaps").alias("_gaps")
            )
            counts_df = checkpoint(
                lookup_join(
                    counts_df,
                    unfilled_groups_df.select(*group_keys),
                    group_keys,
                    "left_semi",
                )
            )
            return group_medians(
                counts_df, group_keys, "value", "_gaps", counts_df.count()
            )
        return group_medians(
            values_df, group_keys, "value", "_gaps", ranges=unfilled_groups_df
        )

    def _chosen_with_fills(self, choose: RowSelector, fills_df: DataFrame) -> DataFrame:
        """Select rows with ``choose`` and join them to the fill values of their cell.

        Spark cannot split a hot key in a shuffle shared by two steps, so skewed cells run each step separately.
        """
        keys = self._cell_keys
        df = self._rows.filter(all_not_null(keys))
        cells_df = self._cells.filter(
            all_not_null(keys) & (col("column_name") == self._columns[0])
        )
        is_skewed = col("row_count") >= CROWDED_GROUP_ROWS
        row_count, skewed_count = cells_df.agg(
            zeroifnull(F.sum("row_count")), count_if(is_skewed)
        ).first()
        num_partitions = max(
            default_task_count(df.sparkSession), required_task_count(df, row_count) or 1
        )
        # Materialize first, so the tasks that sort the rows do not also hold the fill aggregation in memory.
        fills_df = materialized(fills_df)

        def select_and_join(subset_df: DataFrame) -> DataFrame:
            return choose(subset_df.repartition(num_partitions, *keys), keys).join(
                fills_df, keys, "left"
            )

        if not skewed_count:
            return select_and_join(df)
        skewed_keys_df = materialized(cells_df.filter(is_skewed).select(*keys))
        skewed_df = lookup_join(
            choose(lookup_join(df, skewed_keys_df, keys, "left_semi"), ()),
            fills_df,
            keys,
        )
        return select_and_join(
            lookup_join(df, skewed_keys_df, keys, "left_anti")
        ).unionByName(skewed_df)

    def _fills_by_cell(self) -> DataFrame:
        """Pivot to one row per filled cell, with ``_fill_<n>`` and ``_level_<n>`` for the n-th column."""
        pivot_exprs = [
            F.max(when(col("column_name") == name, col(field))).alias(
                f"{field}_{index}"
            )
            for index, name in enumerate(self._columns)
            for field in ("_fill", "_level")
        ]
        return (
            self._cells.filter("_fill IS NOT NULL")
            .groupBy(*self._cell_keys)
            .agg(*pivot_exprs)
        )


def _build_pooled_statistic(statistic: str) -> Column:
    """Build an aggregate that pools a statistic across cells, including both observed and imputed values."""
    if statistic == "min":
        return F.min(least("_min", "_fill"))
    if statistic == "max":
        return F.max(greatest("_max", "_fill"))
    total = expr("sum(zeroifnull(_mean * _present) + zeroifnull(_fill * _gaps))")
    return safe_divide(total, expr("sum(_present + IF(_fill IS NULL, 0, _gaps))"))


def impute_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistic: str = "median",
    level_suffix: str | None = None,
) -> DataFrame:
    """Impute missing values with the group's median, mean, min or max. All-null groups stay null."""
    level = FillLevel(f"group_{statistic}", statistic, tuple(keys))
    return Imputation(rows, columns, [level]).filled(level_suffix)


def impute_overall(
    rows: DataFrame, columns: Sequence[str], statistic: str = "median"
) -> DataFrame:
    """Impute missing values with a statistic of the whole column."""
    return impute_by_group(rows, (), columns, statistic)
