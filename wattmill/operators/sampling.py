"""Exact-size random samples and splits that do not depend on row order or partitioning.

Randomness comes from a hash of each row's key, which must be unique. Task retries, reruns and
repartitioned copies of the table therefore all select the same rows.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from wattmill.errors import InputError
from wattmill.operators.reshaping import union_all
from wattmill.sources.workspace import partition_count

SEED = 42
ROW_KEY = ("row_id",)

# Default cardinality limit, since class sizes are held on the driver and embedded in query plans.
MAX_CLASSES = 1000

_HISTOGRAM_BINS = 65_536
_COPIES_PER_CHUNK = 1000
_MAX_COPIES_WITHOUT_SHUFFLE = 16
_MAX_COPIES_PER_TASK = 5_000_000
_HASH_RANGE = 2**64

ClassSizes = Mapping[Any, int]


class _Bin(NamedTuple):
    lowest: int
    highest: int
    size: int


def count_rows_by_class(
    rows: DataFrame, by: str, max_classes: int = MAX_CLASSES
) -> dict[Any, int]:
    """Return the row count for each non-null value of a class column.

    Every sampler accepts the result as ``sizes``, which also allows sampling more than ``MAX_CLASSES`` classes.
    """
    counts = rows.filter(col(by).isNotNull()).groupBy(by).count().take(max_classes + 1)
    if len(counts) > max_classes:
        raise InputError(
            f"{by} has more than {max_classes} values and is not a class column."
        )
    return dict(sorted(counts))


def undersample(
    rows: DataFrame,
    by: str,
    key: Sequence[str] = ROW_KEY,
    seed: int = SEED,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Undersample every class to exactly the size of the smallest, without shuffling the rows.

    Rows with a null class are dropped. ``sizes`` is an optional precomputed :func:`count_rows_by_class` result.
    """
    sizes = count_rows_by_class(rows, by) if sizes is None else sizes
    target_sizes = dict.fromkeys(sizes, min(sizes.values(), default=0))
    return rows.filter(
        _lowest_hashes_condition(
            rows, col(by), _hash_key("undersample", key, seed), sizes, target_sizes
        )
    )


def undersample_roughly(
    rows: DataFrame,
    by: str,
    key: Sequence[str] = ROW_KEY,
    seed: int = SEED,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Undersample every class to approximately the size of the smallest, using Bernoulli sampling."""
    sizes = count_rows_by_class(rows, by) if sizes is None else sizes
    min_size = min(sizes.values(), default=0)
    thresholds = {
        label: _get_hash_threshold(min_size / size) for label, size in sizes.items()
    }
    return rows.filter(
        _hash_key("thin", key, seed) <= _map_class_to_literal(col(by), thresholds)
    )


def oversample(
    rows: DataFrame,
    by: str,
    key: Sequence[str] = ROW_KEY,
    seed: int = SEED,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Oversample every class to exactly the size of the largest, sampling with replacement.

    Adds ``copy_no``: 0 for each original row, then 1, 2 and so on for its copies. Rows with a null
    class are dropped. ``sizes`` is an optional precomputed :func:`count_rows_by_class` result.
    """
    sizes = count_rows_by_class(rows, by) if sizes is None else sizes
    originals = rows.filter(col(by).isNotNull()).withColumn(
        "copy_no", lit(0).cast("long")
    )
    if len(set(sizes.values())) < 2:
        return originals
    copies = _explode_copy_range(
        _sample_extra_copies(rows, by, key, seed, sizes), 1, col("_copies"), key, sizes
    )
    return originals.unionByName(copies.select(*originals.columns))


def with_copy_counts(
    rows: DataFrame,
    by: str,
    key: Sequence[str] = ROW_KEY,
    seed: int = SEED,
    sizes: ClassSizes | None = None,
) -> DataFrame:
    """Add ``copies``: how many times :func:`oversample` would emit each row, including the original.

    This lets joins and model fitting run on the original rows. Call :func:`explode_copies` last to expand them.
    """
    sizes = count_rows_by_class(rows, by) if sizes is None else sizes
    rows = rows.filter(col(by).isNotNull())
    if len(set(sizes.values())) < 2:
        return rows.withColumn("copies", lit(1).cast("long"))
    extra_copies = _sample_extra_copies(
        rows.select(by, *key), by, key, seed, sizes
    ).select(*key, "_copies")
    return rows.join(extra_copies, list(key), "left").select(
        *rows.columns, (zeroifnull("_copies") + 1).alias("copies")
    )


def explode_copies(
    rows: DataFrame, sizes: ClassSizes, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Explode each row into ``copies`` rows numbered by ``copy_no``. ``sizes`` are the original class sizes."""
    return _explode_copy_range(rows, 0, col("copies") - 1, key, sizes).drop("copies")


def exact_sample_condition(
    rows: DataFrame,
    fraction: float,
    salt: str,
    key: Sequence[str] = ROW_KEY,
    by: str | None = None,
    seed: int = SEED,
    row_count: int | None = None,
    sizes: ClassSizes | None = None,
) -> Column:
    """Return a predicate that randomly selects exactly ``floor(fraction * n)`` of the ``n`` input rows.

    With ``by``, the sample is stratified by class. Samples with different ``salt`` values are
    independent. Pass ``row_count`` (``n``) or ``sizes`` (``n`` per class) if already known.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, unlike {fraction}.")
    if by:
        label, sizes = col(by), (
            count_rows_by_class(rows, by) if sizes is None else sizes
        )
    else:
        label, sizes = lit("all"), {
            "all": rows.count() if row_count is None else row_count
        }
    target_sizes = {
        name: compute_sample_size(size, fraction) for name, size in sizes.items()
    }
    return _lowest_hashes_condition(
        rows, label, _hash_key(salt, key, seed), sizes, target_sizes
    )


def bernoulli_sample_condition(
    fraction: float, salt: str, key: Sequence[str] = ROW_KEY, seed: int = SEED
) -> Column:
    """Return a predicate that selects each row with probability ``fraction``, or all rows if it is at least 1."""
    return _hash_key(salt, key, seed) <= _get_hash_threshold(fraction)


def compute_sample_size(count: int, fraction: float) -> int:
    """Return ``floor(fraction * count)`` without floating-point error."""
    return math.floor(Fraction(str(fraction)) * count)


def assign_random_fold(
    num_folds: int, key: Sequence[str] = ROW_KEY, seed: int = SEED
) -> Column:
    """Return a random fold number from 0 to ``num_folds - 1``."""
    return pmod(_hash_key("fold", key, seed), num_folds).cast("int")


def _hash_key(salt: str, key: Sequence[str], seed: int) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def _get_hash_threshold(fraction: float) -> int:
    """Return the inclusive upper bound of the lowest ``fraction`` of the hash range."""
    return min(max(int(fraction * _HASH_RANGE), 0), _HASH_RANGE - 1) - _HASH_RANGE // 2


def _map_class_to_literal(label: Column, values: Mapping[Any, Any]) -> Column:
    """Look up each row's class in ``values``, returning null if it is missing."""
    if not values:
        return lit(None)
    return create_map(*map(lit, chain.from_iterable(values.items())))[label]


def _lowest_hashes_condition(
    rows: DataFrame,
    label: Column,
    row_hash: Column,
    sizes: ClassSizes,
    target_sizes: ClassSizes,
) -> Column:
    """Return a non-null predicate that selects the ``target_sizes`` rows with the lowest hashes per class.

    The threshold is found with histograms to avoid a sort. Hashes are uniform, so the quantile of the m-th
    lowest of n almost surely lies within ``3 / sqrt(n)`` of ``m / n``. One histogram of that range is
    enough for millions of rows, and a second pass over a single bin is enough for trillions.
    """
    thresholds = {
        name: _get_hash_threshold(1)
        for name, count in target_sizes.items()
        if count >= sizes[name]
    }
    hash_ranges = {
        name: tuple(
            _get_hash_threshold(count / sizes[name] + sign * 3 / sizes[name] ** 0.5)
            for sign in (-1, 1)
        )
        for name, count in target_sizes.items()
        if 0 < count < sizes[name]
    }
    while hash_ranges:
        histograms = _build_hash_histograms(rows, label, row_hash, hash_ranges)
        hash_ranges = {}
        for name, bins in histograms.items():
            low, high = _find_hash_range_for_rank(bins, target_sizes[name])
            if low == high:
                thresholds[name] = low
            else:
                hash_ranges[name] = (low, high)
    return coalesce(row_hash <= _map_class_to_literal(label, thresholds), lit(False))


def _build_hash_histograms(
    rows: DataFrame,
    label: Column,
    row_hash: Column,
    hash_ranges: Mapping[Any, tuple[int, int]],
) -> dict[Any, list[_Bin]]:
    """Build a sorted histogram per class: an underflow bin, fine bins within its range, and an overflow bin."""
    low, high = (
        _map_class_to_literal(
            label, {name: bounds[i] for name, bounds in hash_ranges.items()}
        )
        for i in (0, 1)
    )
    max_bins = max(2, _HISTOGRAM_BINS // len(hash_ranges))
    shifts = {
        name: ((upper - lower) // max_bins).bit_length()
        for name, (lower, upper) in hash_ranges.items()
    }
    fine_bin = when(
        row_hash.between(low, high),
        call_function("shiftright", row_hash, _map_class_to_literal(label, shifts)),
    )
    bins = (
        rows.filter(label.isin(*hash_ranges))
        .groupBy(label, row_hash > high, fine_bin)
        .agg(F.min(row_hash), F.max(row_hash), F.count("*"))
    )
    histograms = defaultdict(list)
    for name, _, _, *stats in bins.collect():
        histograms[name].append(_Bin(*stats))
    return {name: sorted(class_bins) for name, class_bins in histograms.items()}


def _find_hash_range_for_rank(bins: Sequence[_Bin], rank: int) -> tuple[int, int]:
    """Return the tightest bounds that the bins give for the hash with this rank."""
    for lowest, highest, size in bins:
        if rank <= size:
            return (highest if rank == size else lowest), (
                lowest if rank == 1 else highest
            )
        rank -= size
    raise InputError("The table has fewer rows than it had when it was counted.")


def _sample_extra_copies(
    rows: DataFrame, by: str, key: Sequence[str], seed: int, sizes: ClassSizes
) -> DataFrame:
    """Sample the minority classes with replacement, returning each sampled row with its count in ``_copies``."""
    max_size = max(sizes.values())
    minority_sizes = {label: size for label, size in sizes.items() if size < max_size}
    sampled_positions = union_all(
        rows.sparkSession.range(
            0, max_size - size, 1, _count_explode_partitions(rows, sizes)
        )
        .withColumn(by, lit(label))
        .withColumn("_position", pmod(_hash_key("oversample", [by, "id"], seed), size))
        for label, size in minority_sizes.items()
    )
    copy_counts = sampled_positions.groupBy(by, "_position").agg(
        F.count("*").alias("_copies")
    )
    candidates = _with_class_positions(
        rows.filter(col(by).isin(*minority_sizes)),
        by,
        key,
        max(minority_sizes.values()),
    )
    return candidates.join(copy_counts, [by, "_position"])


def _explode_copy_range(
    rows: DataFrame, first: int, last: Column, key: Sequence[str], sizes: ClassSizes
) -> DataFrame:
    """Repeat each row once per ``copy_no`` from ``first`` to ``last``, inclusive."""
    # Rows in a tiny class get a huge number of copies. Explode in chunks to spread the work across tasks.
    chunks = rows.withColumn(
        "_first", explode(sequence(lit(first), last, lit(_COPIES_PER_CHUNK)))
    )
    if sizes and max(sizes.values()) > _MAX_COPIES_WITHOUT_SHUFFLE * min(
        sizes.values()
    ):
        chunks = chunks.repartition(
            _count_explode_partitions(rows, sizes), *key, "_first"
        )
    copy_numbers = sequence(
        "_first", least(last, col("_first") + (_COPIES_PER_CHUNK - 1))
    )
    return chunks.withColumn("copy_no", explode(copy_numbers)).drop("_first")


def _count_explode_partitions(rows: DataFrame, sizes: ClassSizes) -> int:
    return partition_count(
        rows.sparkSession, max(sizes.values()), _COPIES_PER_CHUNK, _MAX_COPIES_PER_TASK
    )


def _with_class_positions(
    rows: DataFrame, by: str, key: Sequence[str], max_class_size: int
) -> DataFrame:
    """Add ``_position``, a contiguous zero-based row index within each class.

    A class of n rows is hashed into about ``sqrt(n)`` buckets, so neither the window within a bucket
    nor the window across buckets processes more than about ``sqrt(n)`` rows.
    """
    bucketed = rows.withColumn(
        "_bucket", pmod(xxhash64(*key), math.isqrt(max_class_size))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(by).orderBy("_bucket"))
    bucket_ends = (
        bucketed.groupBy(by, "_bucket")
        .count()
        .select(by, "_bucket", cumulative_count.alias("_end"))
    )
    rank_in_bucket = row_number().over(Window.partitionBy(by, "_bucket").orderBy(*key))
    return bucketed.join(bucket_ends, [by, "_bucket"]).withColumn(
        "_position", col("_end") - rank_in_bucket
    )
