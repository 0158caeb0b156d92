"""Remove outliers by their distance from the mean in standard deviations."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_samp

from wattmill.functions.columns import named, nan_as_null
from wattmill.sources.workspace import checkpoint

TRIM_STDDEVS = 1.0


@dataclass(frozen=True)
class Spread:
    """Summary statistics: count, mean, sample standard deviation, minimum and maximum."""

    count: int = 0
    mean: float | None = None
    stddev: float | None = None
    low: float | None = None
    high: float | None = None

    @property
    def varies(self) -> bool:
        """Whether the values have a finite, non-zero standard deviation.

        Checks the range, because floating-point error can give constant values a slightly positive stddev.
        """
        return self.count > 1 and self.low < self.high and math.isfinite(self.stddev)

    def within(self, value: Column, num_stddevs: float = TRIM_STDDEVS) -> Column:
        """Return a condition that ``value`` is strictly within ``num_stddevs`` standard deviations of the mean."""
        if not self.varies:
            return lit(False)
        return F.abs(value - self.mean) < num_stddevs * self.stddev

    def spans(self, value: Column) -> Column:
        """Return a condition that ``value`` is between the minimum and maximum, inclusive."""
        return value.between(self.low, self.high)

    def cuts_into(self, other: "Spread", num_stddevs: float) -> bool:
        """Return whether ``other`` has a value at least ``num_stddevs`` standard deviations from this mean."""
        if not (self.varies and other.count):
            return False
        return (
            max(other.high - self.mean, self.mean - other.low)
            >= num_stddevs * self.stddev
        )

    def together_with(self, other: "Spread") -> "Spread":
        """Merge two summaries into the statistics of their combined values."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        sum_squares = sum(
            (part.count - 1) * (part.stddev or 0) ** 2 for part in (self, other)
        )
        sum_squares += delta**2 * self.count * other.count / count
        mean = self.mean + delta * other.count / count
        stddev = math.sqrt(sum_squares / (count - 1))
        return Spread(
            count, mean, stddev, min(self.low, other.low), max(self.high, other.high)
        )


class TrimPass(NamedTuple):
    """The input statistics and number of rows removed for one class in one trimming pass."""

    label: Any
    number: int
    entering: Spread
    removed: int


def compute_spread(df: DataFrame, column: str) -> Spread:
    """Compute summary statistics for a column, ignoring null and NaN."""
    return Spread(*df.agg(*_build_spread_aggregates(df, column)).collect()[0])


def trim_by_stddev(
    df: DataFrame, column: str, num_stddevs: float = TRIM_STDDEVS
) -> DataFrame:
    """Keep the rows strictly within ``num_stddevs`` sample standard deviations of the overall mean.

    Rows with a missing value are also dropped. A constant column yields an empty result.
    """
    return df.filter(compute_spread(df, column).within(named(column), num_stddevs))


def trim_until_converged(
    df: DataFrame,
    column: str,
    class_col: str,
    classes: Sequence[Any],
    num_stddevs: float,
    max_passes: int,
) -> tuple[DataFrame, list[TrimPass]]:
    """Iteratively trim outliers from each given class until none are removed or ``max_passes`` is reached.

    Returns the remaining rows and per-pass statistics. A pass can only remove values far from the mean, so
    the *core* of each class (the values near the mean) is summarized once and passes scan only the tails. The
    full table is rescanned only when the standard deviation shrinks enough for the cutoff to reach the core.
    """
    dataset = _Classes(df, column, class_col)
    value = named(column)
    spreads = dataset.spreads(dict.fromkeys(classes, lit(True)))
    active_labels = [label for label, spread in spreads.items() if spread.count]
    # Each core starts as the whole class, so the first trim triggers a split into core and tails.
    cores, tails, passes = dict(spreads), dataset, []
    for pass_no in range(1, max_passes + 1):
        input_spreads = {label: spreads[label] for label in active_labels}
        to_trim = {
            label: s
            for label, s in input_spreads.items()
            if s.cuts_into(s, num_stddevs)
        }
        if any(
            spread.cuts_into(cores[label], num_stddevs)
            for label, spread in to_trim.items()
        ):
            cores, tails = dataset.split(to_trim, num_stddevs / 3)
        inlier_conditions = {
            label: s.spans(value) & s.within(value, num_stddevs)
            for label, s in to_trim.items()
        }
        for label, tail in tails.spreads(inlier_conditions).items():
            spreads[label] = cores[label].together_with(tail)
        for label, before in input_spreads.items():
            passes.append(
                TrimPass(label, pass_no, before, before.count - spreads[label].count)
            )
        active_labels = list(to_trim)
    return (
        dataset.select(
            {label: spread.spans(value) for label, spread in spreads.items()}
        ),
        passes,
    )


@dataclass(frozen=True)
class _Classes:
    """A DataFrame whose classes are filtered and summarized in one pass, each with its own condition."""

    rows: DataFrame
    column: str
    by: str

    def select(self, conditions: Mapping[Any, Column]) -> DataFrame:
        class_filters = (
            (named(self.by) == label) & condition
            for label, condition in conditions.items()
        )
        return self.rows.filter(reduce(operator.or_, class_filters, lit(False)))

    def spreads(self, conditions: Mapping[Any, Column]) -> dict[Any, Spread]:
        if not conditions:
            return {}
        stats_df = (
            self.select(conditions)
            .groupBy(self.by)
            .agg(*_build_spread_aggregates(self.rows, self.column))
        )
        return dict.fromkeys(conditions, Spread()) | {
            row[0]: Spread(*row[1:]) for row in stats_df.collect()
        }

    def split(
        self, spreads: Mapping[Any, Spread], num_stddevs: float
    ) -> tuple[dict[Any, Spread], "_Classes"]:
        """Split the values covered by ``spreads`` into per-class core statistics and checkpointed tail rows."""
        value = named(self.column)
        in_core = {
            label: s.spans(value) & s.within(value, num_stddevs)
            for label, s in spreads.items()
        }
        in_tail = {
            label: s.spans(value) & ~s.within(value, num_stddevs)
            for label, s in spreads.items()
        }
        return self.spreads(in_core), replace(
            self, rows=checkpoint(self.select(in_tail).select(self.by, value))
        )


def _build_spread_aggregates(df: DataFrame, column: str) -> list[Column]:
    value = nan_as_null(df.schema[column])
    return [agg_fn(value) for agg_fn in (F.count, avg, stddev_samp, F.min, F.max)]
