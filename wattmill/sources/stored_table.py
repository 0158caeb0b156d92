"""A merge-on-read Parquet table that applies numbered batches of upserts exactly once.

Parquet files are immutable, and late-arriving rows touch nearly every month, so overwriting
partitions would rewrite the table for each batch. Instead, each batch writes only its changed rows
to its own directory (a *part*), and the versions of each key are merged on read::

    batch=7/kind=snapshot/   the full table as of batch 7
    batch=15/kind=last_8/    the compacted changes of batches 8 to 15
    batch=16/kind=changes/   the rows that batch 16 inserted or updated
    _LATEST                  the number of the most recently started batch

A part is visible only once it has a ``_COMMITTED`` marker. Readers follow the markers back from the
latest batch without listing directories. Every 8th batch compacts the last 8, every 64th the last 64,
and so on, so both the live part count and write amplification grow logarithmically with the batch count.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import pairwise
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, pmod, unix_date, xxhash64
from pyspark.sql.types import DateType, LongType, StringType, StructType

from wattmill.functions.calendar import date_of, is_in_dates, month_start
from wattmill.operators.joins import lookup_join
from wattmill.operators.reshaping import union_all
from wattmill.schema import build_schema
from wattmill.sources import filesystem
from wattmill.sources.workspace import (
    materialized,
    create_small_table,
    repartition_for_grouping,
)

FOLDED_BATCHES = 8
BUCKETS_PER_DAY = 64
# Parquet skips pages using their min/max cell statistics, for filters of up to MAX_CELL_RANGES ranges.
PAGE_ROWS = 1024
MAX_CELL_RANGES = 128

_MARKER, _LATEST = "_COMMITTED", "_LATEST"


class _Part(NamedTuple):
    batch: int
    kind: str


@dataclass(frozen=True)
class StoredTable:
    """A table with one row per ``key``, or an append-only table if there is no key.

    Each column takes its value from the latest batch, unless ``merge`` defines a custom aggregate
    for it, such as a sum. This lets a batch increment a row without reading it first. Rows with a
    ``timestamp`` are partitioned by month and sorted by *cell*: their day combined with a hash bucket
    of the ``bucket_by`` column. This lets :meth:`matching` skip irrelevant cells. Set ``read_whole`` for
    tables that are mostly scanned in full; they are only partitioned by month, which is faster to write and scan.

    Both layouts make a task buffer all its rows before writing. With ``sort_batches=False``, batches
    are written as is and partitioned and sorted only during compaction, which suits append-only tables.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    merge: Mapping[str, Column] = field(default_factory=dict)
    bucket_by: str | None = None
    read_whole: bool = False
    sort_batches: bool = True
    _folding: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def upsert(
        self, rows: DataFrame, batch: int | None = None, stored: DataFrame | None = None
    ) -> None:
        """Commit ``rows``, which must be unique by key, as ``batch`` (by default, the next batch).

        An already committed batch is skipped, and a partially written one is overwritten. Rows
        identical to their version in ``stored``, a result of :meth:`matching`, are not rewritten.
        """
        last_committed = self.last_batch()
        batch = last_committed + 1 if batch is None else batch
        if batch <= last_committed:
            return
        rows = self._typed(rows, self.schema.names)
        if stored is not None and last_committed >= 0:
            rows = lookup_join(
                rows, stored, self.schema.names, "left_anti", match_nulls=True
            )
        self._write(rows, _Part(batch, "changes"))
        if spans := _due_compaction_spans(batch):
            self._fold(spans[0])

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return next((part.batch for part in self._live_parts()), -1)

    def read(self) -> DataFrame:
        """Return the current rows, merging the versions of each key."""
        return self._all_current(list(self._live_parts()))

    def unmerged(self) -> DataFrame:
        """Return every stored version of every row. Use this to read immutable columns without a shuffle."""
        return self._versions(list(self._live_parts())).select(*self.schema.names)

    def by_cell(self, rows: DataFrame) -> GroupedData:
        """Group ``rows``, which have a subset of the table's columns, by their computed ``stored_cell``."""
        return self._with_cells(self._typed(rows, rows.columns)).groupBy("stored_cell")

    def matching(
        self, probe_df: DataFrame, on: Sequence[str], cells: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current rows that match a row of ``probe_df`` by day and by the join keys ``on``.

        Only the relevant cells are scanned, and only matching rows are merged. ``on`` must therefore include
        ``bucket_by``, and the join keys and timestamp must be the same in all versions of a row. The result is
        materialized because callers reuse it. Passing the probe's ``cells``, from :meth:`by_cell`, saves a scan.
        """
        parts = list(self._live_parts())
        if not parts:
            return self.read()
        probe_keys_df = self._with_cells(
            self._typed(probe_df, list({*on, "timestamp"}))
        ).dropna()
        if cells is None:
            cells = [
                row.stored_cell
                for row in probe_keys_df.select("stored_cell").distinct().collect()
            ]
        candidates_df = self._versions(parts).filter(
            is_in_dates("stored_month", set(map(_cell_month_start, cells)))
            & _cell_range_filter(sorted(cells))
        )
        # Joining on the cell would propagate the range filter to the probe side and recompute its cell for each range.
        candidates_df, probe_keys_df = (
            df.withColumn("stored_day", date_of())
            for df in (candidates_df, probe_keys_df)
        )
        join_keys = [*on, "stored_day"]
        return materialized(
            self._current(
                lookup_join(
                    candidates_df,
                    probe_keys_df.select(*join_keys).distinct(),
                    join_keys,
                    "left_semi",
                ),
                parts,
            )
        )

    def compact(self) -> list[str]:
        """Compact all batches into a snapshot, which can be read without merging.

        Returns the superseded directories. These, and all older ones, may be expired once no reader
        is using them.
        """
        return self._fold(None)

    def _fold(self, span: int | None) -> list[str]:
        """Compact the last ``span`` batches (all if None) into one part and return the superseded directories."""
        with self._folding:
            live_parts = list(self._live_parts())
            parts = [
                part
                for part in live_parts
                if span is None or part.batch > live_parts[0].batch - span
            ]
            if len(parts) < 2:
                return []
            compacted_part = _Part(
                parts[0].batch, "snapshot" if parts == live_parts else f"last_{span}"
            )
            self._write(self._all_current(parts), compacted_part)
            return list(map(self._folder, parts))

    def _folder(self, part: _Part) -> str:
        return filesystem.join(self.path, f"batch={part.batch}", f"kind={part.kind}")

    def _live_parts(self) -> Iterator[_Part]:
        """Yield the minimal set of committed parts that make up the table, latest first."""
        batch = self._latest_begun()
        while batch >= 0:
            span_by_kind = {
                "snapshot": batch + 1,
                **{f"last_{span}": span for span in _due_compaction_spans(batch)},
                "changes": 1,
            }
            part = next(
                filter(
                    self._is_committed, (_Part(batch, kind) for kind in span_by_kind)
                ),
                None,
            )
            if part:
                yield part
            batch -= span_by_kind[part.kind] if part else 1

    def _is_committed(self, part: _Part) -> bool:
        return filesystem.exists(
            self.spark, filesystem.join(self._folder(part), _MARKER)
        )

    def _latest_begun(self) -> int:
        """Return the batch number in ``_LATEST``, listing directories only if that file is missing or truncated."""
        path = filesystem.join(self.path, _LATEST)
        if filesystem.exists(self.spark, path) and (
            content := filesystem.read_text(self.spark, path)
        ).endswith("\n"):
            return int(content)
        folders = filesystem.glob(self.spark, filesystem.join(self.path, "batch=*"))
        return max(
            (int(re.findall(r"\d+", folder)[-1]) for folder in folders), default=-1
        )

    def _versions(self, parts: Sequence[_Part]) -> DataFrame:
        storage_schema = build_schema(
            *self.schema,
            stored_cell=LongType(),
            stored_month=DateType(),
            batch=LongType(),
            kind=StringType(),
        )
        if not parts:
            return create_small_table(self.spark, [], storage_schema)
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        folders = map(self._folder, parts)
        if self.key and self.sort_batches:
            return reader.parquet(*folders)
        # A single scan cannot mix month-partitioned and unpartitioned directories.
        return union_all(map(reader.parquet, folders))

    def _all_current(self, parts: Sequence[_Part]) -> DataFrame:
        # Each key has at most one version per part, so there is no key skew.
        versions = self._versions(parts)
        return self._current(
            (
                repartition_for_grouping(versions, self.key)
                if self.key and len(parts) > 1
                else versions
            ),
            parts,
        )

    def _current(self, versions: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        if self.key and len(parts) > 1:
            merge_exprs = [
                self.merge.get(name, max_by(name, "batch")).alias(name)
                for name in self.schema.names
                if name not in self.key
            ]
            versions = versions.groupBy(*self.key).agg(*merge_exprs)
        return versions.select(*self.schema.names)

    def _typed(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        return rows.select(
            *(col(name).cast(self.schema[name].dataType) for name in names)
        )

    def _with_cells(self, rows: DataFrame) -> DataFrame:
        bucket = (
            pmod(xxhash64(self.bucket_by), BUCKETS_PER_DAY) if self.bucket_by else 0
        )
        cell = unix_date(date_of()).cast("long") * BUCKETS_PER_DAY + bucket
        return rows.withColumns({"stored_cell": cell, "stored_month": month_start()})

    def _write(self, rows: DataFrame, part: _Part) -> None:
        # Deltas are written without a shuffle; compaction merges their small files later.
        is_delta = part.kind == "changes"
        if is_delta:
            filesystem.write_text(
                self.spark, filesystem.join(self.path, _LATEST), f"{part.batch}\n"
            )
        if "timestamp" in self.schema.names:
            rows = self._with_cells(rows)
            rows = (
                rows
                if is_delta
                else rows.repartitionByRange(
                    "stored_cell", xxhash64(*self.schema.names)
                )
            )
            if is_delta and not self.sort_batches:
                writer = rows.write
            elif self.read_whole:
                writer = rows.write.partitionBy("stored_month")
            else:
                writer = rows.sortWithinPartitions(
                    "stored_month", "stored_cell"
                ).write.partitionBy("stored_month")
                writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        else:
            writer = (rows if is_delta else rows.hint("rebalance")).write
        folder = self._folder(part)
        writer.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite"
        )
        filesystem.write_text(self.spark, filesystem.join(folder, _MARKER))


def _due_compaction_spans(batch: int) -> list[int]:
    """Return the size, in batches, of each compaction due after ``batch``, largest first."""
    spans, span = [], FOLDED_BATCHES
    while (batch + 1) % span == 0:
        spans = [span, *spans]
        span = span * FOLDED_BATCHES
    return spans


def _cell_month_start(cell: int) -> date:
    """Return the first day of the month that contains ``cell``."""
    return (date(1970, 1, 1) + timedelta(days=cell // BUCKETS_PER_DAY)).replace(day=1)


def _cell_range_filter(cells: Sequence[int]) -> Column:
    """Build a filter of up to ``MAX_CELL_RANGES`` ranges that covers the sorted cells and excludes the widest gaps."""
    if not cells:
        return lit(False)
    gaps = sorted(
        ((high - low, low, high) for low, high in pairwise(cells) if high > low + 1),
        reverse=True,
    )
    bounds = sorted(
        [
            cells[0],
            cells[-1],
            *(bound for gap in gaps[: MAX_CELL_RANGES - 1] for bound in gap[1:]),
        ]
    )
    predicates = (
        f"stored_cell >= {low} AND stored_cell <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(predicates))
