"""One-hot encoding, as named columns for low cardinality or via a lookup join for any cardinality.

Levels are matched exactly and sorted numerically or by code point. No reference level is dropped, and
nulls encode as all zeros.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    when,
    zeroifnull,
)

from wattmill.errors import InputError
from wattmill.functions.columns import named
from wattmill.operators.joins import lookup_join
from wattmill.operators.numbering import with_row_number
from wattmill.sources.workspace import materialized

# Default cardinality limit for named columns, since each level adds an expression to the query plan.
MAX_NAMED_LEVELS = 10_000


@dataclass(frozen=True)
class Category:
    """A categorical column and the levels to encode. Indicators are named ``<column>_<level><suffix>``."""

    column: str
    levels: tuple[Any, ...]
    suffix: str = ""

    @property
    def names(self) -> list[str]:
        """The indicator column names, in level order."""
        return [f"{self.column}_{level}{self.suffix}" for level in self.levels]

    def indicators(self) -> Column:
        """Return a one-hot array with one element per level. Unknown values encode as all zeros."""
        return array(
            *(named(self.column).eqNullSafe(level) for level in self.levels)
        ).cast("array<int>")

    def level_number(self) -> Column:
        """Return the 1-based index of the matching level, or 0 if there is no match."""
        return zeroifnull(
            array_position(lit(list(self.levels)), named(self.column))
        ).cast("int")


def indicator_name(column: str, suffix: str = "") -> Column:
    """Return the indicator name for each row's value, or null if the value is null."""
    return concat(lit(f"{column}_"), named(column).cast("string"), lit(suffix))


def count_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_NAMED_LEVELS
) -> dict[str, dict[Any, int]]:
    """Return each column's sorted levels and their row counts, computed in a single scan."""
    level_rows = _levels(df, columns).take(max_levels + 1)
    if len(level_rows) > max_levels:
        raise InputError(
            f"{', '.join(columns)} have more than {max_levels} levels, too many to give each a column."
        )
    return {
        column: dict(
            sorted(
                (row[column], row.row_count) for row in level_rows if row.column_no == i
            )
        )
        for i, column in enumerate(columns)
    }


def learn_categories(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_NAMED_LEVELS
) -> list[Category]:
    """Collect each column's distinct levels, for use with :func:`one_hot_encode` on this or another DataFrame."""
    return [
        Category(name, tuple(levels))
        for name, levels in count_levels(df, columns, max_levels).items()
    ]


def one_hot_encode(
    df: DataFrame, categories: Sequence[Category], drop: bool = True
) -> DataFrame:
    """Append one named 0/1 column per level, dropping the source columns unless ``drop`` is false."""
    drop_cols = {category.column for category in categories} if drop else set()
    passthrough_cols = [name for name in df.columns if name not in drop_cols]
    output_cols = passthrough_cols + [
        name for category in categories for name in category.names
    ]
    duplicate_names = [
        name
        for name, count in Counter(map(str.lower, output_cols)).items()
        if count > 1
    ]
    if duplicate_names:
        raise InputError(
            f"Spark cannot tell apart columns that differ only in case: {duplicate_names}. "
            "Use Category.indicators or CategoryIndex, which need no column per level."
        )
    indicator_cols = [
        named(category.column).eqNullSafe(level).cast("long").alias(name)
        for category in categories
        for level, name in zip(category.levels, category.names)
    ]
    return df.select(*map(named, passthrough_cols), *indicator_cols)


@dataclass(frozen=True)
class CategoryIndex:
    """Maps the levels of several columns to indicator positions, using a lookup table to support any cardinality.

    ``table`` has one row per indicator: its 1-based ``position``, its ``row_count`` in the training
    data, and its level in the corresponding column, with null in the others. Save it like any other
    table to encode new data later.
    """

    table: DataFrame

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], weight_col: str | None = None
    ) -> "CategoryIndex":
        """Fit the index, assigning consecutive positions ordered by column and then by level."""
        indexed_df = with_row_number(
            _levels(df, columns, weight_col), ["column_no", *columns], "position"
        )
        return cls(
            materialized(
                indexed_df.select(col("position").cast("int"), "row_count", *columns)
            )
        )

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each column."""
        levels_df = self.table.drop("position", "row_count")
        return (
            levels_df.agg(
                *(F.count(column).alias(column) for column in levels_df.columns)
            )
            .first()
            .asDict()
        )

    def encode(self, df: DataFrame, drop: bool = True) -> DataFrame:
        """Add a sparse encoding: ``indicator_count`` and the active indicators' ``set_positions`` and ``set_names``."""
        joined_df, positions = self._locate(df)
        names = (
            when(position.isNotNull(), indicator_name(column))
            for column, position in positions.items()
        )
        return joined_df.select(
            *(named(name) for name in df.columns if not (drop and name in positions)),
            lit(sum(self.sizes.values())).cast("int").alias("indicator_count"),
            array_compact(array(*positions.values())).alias("set_positions"),
            array_compact(array(*names)).alias("set_names"),
        )

    def encode_densely(
        self,
        df: DataFrame,
        with_level_numbers: bool = False,
        prunable_joins: bool = False,
    ) -> DataFrame:
        """Add ``indicators``, a dense array with a 0 or 1 for every level.

        ``with_level_numbers`` also adds ``level_numbers``: each column's 1-based level index, or 0 if unmatched.
        ``prunable_joins`` groups the lookup tables by join key. Spark then knows that the joins add no rows
        and can eliminate them from any query that uses neither output column.
        """
        joined_df, positions = self._locate(df, prunable_joins)
        one_hot_arrays, level_numbers, offset = [], [], 0
        for column, size in self.sizes.items():
            level_numbers.append(zeroifnull(positions[column] - offset))
            offset += size
            # Build each one-hot array by slicing a zero-padded array with a single 1 in the middle.
            zeros = array_repeat(lit(0), size)
            start = coalesce(offset + 2 - positions[column], lit(1))
            one_hot_arrays.append(F.slice(concat(zeros, lit([1]), zeros), start, size))
        extra_cols = (
            [array(*level_numbers).alias("level_numbers")] if with_level_numbers else []
        )
        return joined_df.select(
            *map(named, df.columns),
            concat(*one_hot_arrays).alias("indicators"),
            *extra_cols,
        )

    def _locate(
        self, df: DataFrame, prunable_joins: bool = False
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Join ``df`` to the index and return it with the indicator position expression for each column."""
        for column in self.sizes:
            position_col = f"_{column}_position"
            lookup_df = self.table.select(
                column, col("position").alias(position_col)
            ).dropna()
            if prunable_joins:
                lookup_df = lookup_df.groupBy(column).agg(
                    F.min(position_col).alias(position_col)
                )
            df = lookup_join(df, lookup_df, [column])
        return df, {column: col(f"_{column}_position") for column in self.sizes}


def _levels(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return one row per column and distinct non-null value, with its row count and null in the other columns."""
    counts_df = df.groupingSets([[column] for column in columns], *columns).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("row_count")
    )
    column_no = coalesce(*(when(col(c).isNotNull(), i) for i, c in enumerate(columns)))
    return counts_df.withColumn("column_no", column_no).filter("column_no IS NOT NULL")
