"""Exact substring deduplication using a range-partitioned suffix array."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from wattmill.llm.buffers import (
    sizes_to_offsets,
    from_flat_buffer,
    to_flat_buffer,
    iter_row_slices,
    split_batches_by_bytes,
)
from wattmill.llm.corpus import (
    select_texts_with_id,
    broadcast_with_code,
    text_bytes,
    with_struct_fields,
    join_lookup_column,
    working_space,
)
from wattmill.llm.suffixes import SPAN_DTYPE, AnchorScheme, merge_spans
from wattmill.sources.workspace import materialized

MIN_BYTES = 100
SUFFIXES_PER_BUCKET = 1 << 17
SAMPLES_PER_BUCKET = 64
# Caps the number of broadcast splitters. Past this limit, buckets grow in size rather than in number.
MAX_BUCKETS = 1 << 20
SEND_BUFFER_BYTES = 16 << 20

_PACKET_SCHEMA = "bucket int, is_spans boolean, payload binary"
_MATCH_SCHEMA = "doc_id bigint, start int, end int, window binary"


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Add the duplicate byte ranges of each ``text`` as ``spans``, and the remaining bytes as ``kept``.

    A byte is a duplicate if it belongs to a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier,
    either in a smaller ``doc_id`` or at a smaller offset in the same text. Substrings may overlap, never
    cross documents and are matched against the original input. Spans are maximal and ``end`` is exclusive.
    ``whole_characters`` expands spans to character boundaries so that ``kept`` is valid UTF-8.

    Null text is treated as empty. Rows with the same id are treated as one document and have the same
    ranges removed, so duplicate rows do not match each other. Nothing is removed from rows with a null id.
    Empty input produces empty output.
    """
    with working_space(docs_df.sparkSession) as materialize:
        matches_df = _find_repeated_spans(
            select_texts_with_id(docs_df, text_bytes()),
            AnchorScheme(min_bytes),
            bucket_suffixes,
        )
        spans_df = materialize(
            matches_df.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )

    @arrow_udf("struct<spans: array<struct<start: int, end: int>>, kept: binary>")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            for rows in iter_row_slices(texts):
                yield _remove_spans(texts[rows], ranges[rows], whole_characters)

    joined_df, spans_col = join_lookup_column(docs_df, spans_df, "spans")
    return with_struct_fields(
        joined_df, remove_spans_udf(text_bytes(), spans_col)
    ).drop(spans_col)


def _find_repeated_spans(
    texts_df: DataFrame, anchoring: AnchorScheme, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows.

    The suffixes of equal windows share a prefix, so they land in the same bucket unless that prefix is a
    splitter. Those suffixes are distributed round-robin over all buckets adjacent to the splitter, which
    reduces skew from hot keys. Each bucket's first occurrences are then compared across bucket boundaries.
    """
    splitters = sample_splitters(texts_df, anchoring, bucket_suffixes)
    splitters_bc = broadcast_with_code(texts_df.sparkSession, splitters)
    # Bucket assignment depends on row order, so sort to keep task retries deterministic.
    sorted_df = texts_df.sortWithinPartitions("doc_id")
    packets_df = sorted_df.mapInArrow(
        partial(_partition_suffixes, anchoring=anchoring, splitters=splitters_bc),
        _PACKET_SCHEMA,
    )
    buckets_df = packets_df.repartitionById(len(splitters) + 1, "bucket")
    matches_df = materialized(
        buckets_df.mapInArrow(
            partial(_sort_bucket, anchoring=anchoring, splitters=splitters_bc),
            _MATCH_SCHEMA,
        )
    )
    occurrence_rank = rank().over(
        Window.partitionBy("window").orderBy("doc_id", "start")
    )
    cross_bucket_df = (
        matches_df.filter("window IS NOT NULL")
        .withColumn("age", occurrence_rank)
        .filter("age > 1")
        .drop("age")
    )
    return matches_df.filter("window IS NULL").union(cross_bucket_df).drop("window")


def sample_splitters(
    texts_df: DataFrame, anchoring: AnchorScheme, bucket_suffixes: int
) -> np.ndarray:
    """Return sorted prefixes that range-partition the suffixes into buckets of about ``bucket_suffixes`` each.

    Suffixes are sampled from short excerpts taken at a fixed byte stride across the corpus.
    The sample is sorted in Spark, and only the splitters are collected to the driver.
    """
    excerpt_windows = anchoring.reach + 1
    stride = excerpt_windows * max(bucket_suffixes // SAMPLES_PER_BUCKET, 1)
    first = pmod(xxhash64("doc_id"), stride) - excerpt_windows
    last = length("text") - anchoring.window
    offsets_df = texts_df.withColumn(
        "at", explode(when(first <= last, sequence(first, last, lit(stride))))
    )
    start = greatest("at", lit(0))
    excerpt = substring(
        "text", start + 1, col("at") + excerpt_windows + anchoring.window - start
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes in anchoring.suffixes(
                batch["at"].to_numpy(), *to_flat_buffer(batch["text"])
            ):
                # Sample a suffix only if its first window starts after ``at``, so all suffixes are equally likely.
                is_sampled = (suffixes["position"] > suffixes["farthest"]) | (
                    suffixes["doc_id"] < 0
                )
                prefixes = anchoring.leads(suffixes[is_sampled])
                yield pa.record_batch(
                    {
                        "lead": from_flat_buffer(
                            prefixes, np.arange(len(prefixes) + 1) * anchoring.lead
                        )
                    }
                )

    sample_df = materialized(
        offsets_df.select("at", excerpt.alias("text")).mapInArrow(
            extract_prefixes, "lead binary"
        )
    )
    step = max(
        min(SAMPLES_PER_BUCKET, bucket_suffixes), sample_df.count() // MAX_BUCKETS + 1
    )
    # Offset each partition's row index differently so that small partitions are sampled proportionally.
    row_index = monotonically_increasing_id() + pmod(F.hash(spark_partition_id()), step)
    splitters_df = (
        sample_df.orderBy("lead")
        .withColumn("turn", row_index)
        .filter(col("turn") % step == 0)
    )
    return np.array(
        [bytes(row.lead) for row in splitters_df.collect()], f"S{anchoring.lead}"
    )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorScheme, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield compressed packets of suffixes by bucket. For duplicates within a buffer, only the spans are shuffled."""
    compressor = zstandard.ZstdCompressor(level=1)
    for buffered in _buffer_suffixes(batches, anchoring):
        suffixes, spans = anchoring.drop_copies(buffered)
        prefixes = anchoring.leads(suffixes)
        low, high = (
            np.searchsorted(splitters.value, prefixes, side)
            for side in ("left", "right")
        )
        buckets = low + np.arange(len(prefixes)) % (high - low + 1)
        order = np.argsort(buckets, kind="stable")
        bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
        payloads = [
            *np.split(suffixes.take(order), bucket_starts[1:]),
            merge_spans(spans),
        ]
        yield pa.record_batch(
            {
                "bucket": np.append(bucket_ids, buckets[-1]).astype(np.int32),
                "is_spans": np.arange(len(payloads)) == len(bucket_ids),
                "payload": [
                    compressor.compress(payload.view(np.uint8)) for payload in payloads
                ],
            }
        )


def _buffer_suffixes(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[np.ndarray]:
    pending = bytearray()
    for batch in split_batches_by_bytes(batches):
        for suffixes in anchoring.suffixes(
            batch["doc_id"].to_numpy(), *to_flat_buffer(batch["text"])
        ):
            pending += suffixes.view(np.uint8).data
            if len(pending) >= SEND_BUFFER_BYTES:
                yield np.frombuffer(pending, anchoring.record)
                pending = bytearray()
    if pending:
        yield np.frombuffer(pending, anchoring.record)


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorScheme, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    received = bytearray()
    for batch in batches:
        for is_spans, payload in zip(batch["is_spans"].to_pylist(), batch["payload"]):
            decompressed = decompressor.decompress(payload.as_buffer())
            if is_spans:
                yield _to_match_batch(np.frombuffer(decompressed, SPAN_DTYPE))
            else:
                received += decompressed
    if received:
        suffixes, spans = anchoring.drop_copies(
            np.frombuffer(received, anchoring.record)
        )
        del received
        yield _to_match_batch(spans)
        bucket = TaskContext.get().partitionId()
        on_boundary = np.isin(
            anchoring.leads(suffixes), splitters.value[max(bucket - 1, 0) : bucket + 1]
        )
        for spans, windows in anchoring.compare(suffixes, on_boundary):
            yield _to_match_batch(spans, windows)


def _to_match_batch(
    spans: np.ndarray, windows: np.ndarray | None = None
) -> pa.RecordBatch:
    if windows is None:
        window_bytes = pa.nulls(len(spans), pa.binary())
    else:
        window_bytes = from_flat_buffer(
            windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
        )
    return pa.record_batch(
        {
            **{name: spans[name].copy() for name in SPAN_DTYPE.names},
            "window": window_bytes,
        }
    )


def _remove_spans(
    texts: pa.Array, ranges: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    data, offsets = to_flat_buffer(texts)
    row = np.repeat(
        np.arange(len(texts)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        np.minimum(offsets[row] + endpoint.to_numpy(), offsets[row + 1])
        for endpoint in ranges.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]
    spans = np.empty(len(row), SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["end"] = (
        row,
        start - offsets[row],
        end - offsets[row],
    )
    spans = merge_spans(spans[start < end])

    endpoints = (
        offsets[spans["doc_id"], None] + np.column_stack([spans["start"], spans["end"]])
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(endpoints) + 1) % 2 == 0,
        np.diff(endpoints, prepend=0, append=len(data)),
    )
    list_offsets = np.searchsorted(spans["doc_id"], np.arange(len(offsets)))
    deduped_texts = from_flat_buffer(
        data[keep_mask],
        offsets - sizes_to_offsets(spans["end"] - spans["start"])[list_offsets],
    )
    span_structs = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["end"].copy()], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(list_offsets, span_structs), deduped_texts],
        ["spans", "kept"],
    )
