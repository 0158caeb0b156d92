"""Deduplicate lines across documents, using Bloom filters so that only candidate duplicates are shuffled.

Two filters track which line hashes were seen once and which twice. Both are blocked Bloom filters: each
line sets a few bits in one 64-bit word. A filter is stored as a table of words and scales with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from wattmill.llm.buffers import as_list, split_batches_by_bytes
from wattmill.llm.corpus import (
    select_texts_with_id,
    broadcast_with_code,
    text_bytes,
    text_or_empty,
    with_struct_fields,
    join_lookup_column,
    working_space,
)
from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import materialized, default_task_count

# These settings give a false positive rate of about 1 in 80 unique lines.
BITS_PER_LINE = 12
BITS_SET_PER_KEY = 4
FILTER_WORDS_PER_TASK = 1 << 20
MAX_BROADCAST_WORDS = 1 << 23

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BLOOM_FILTER_SCHEMA = "word bigint, once bigint, twice bigint"
_CANDIDATE_SCHEMA = "doc_id bigint, key binary, numbers array<int>"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep_last: bool = False,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove frequently repeated lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    A line's key is the line stripped of ASCII whitespace, with A to Z lowercased. A key of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in the one
    with the smallest ``doc_id``, or the largest with ``keep_last``. Candidates are verified on their full
    keys, so false positives never affect the result. The seen-twice filter is broadcast if it has at
    most ``max_broadcast_words`` words, and joined otherwise.

    A null or empty text counts as one empty line and is returned empty. Rows that share an id count as
    one document and have the same line numbers removed. Rows with a null id keep all their lines. Empty
    input returns an empty DataFrame.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    texts = select_texts_with_id(docs, text_bytes())
    with working_space(docs.sparkSession) as persist_result:
        candidates = materialized(
            find_candidate_lines(texts, min_chars, max_broadcast_words)
        )
        retained_doc_id = (F.max if keep_last else F.min)("doc_id")
        key_counts = candidates.groupBy("key").agg(
            retained_doc_id.alias("keeper"), count_distinct("doc_id").alias("found")
        )
        repeated_keys = materialized(key_counts.filter(col("found") >= min_documents))
        duplicates = lookup_join(candidates, repeated_keys, ["key"], "inner").filter(
            "doc_id != keeper"
        )
        lines_to_drop = persist_result(
            duplicates.groupBy("doc_id").agg(
                flatten(collect_list("numbers")).alias("numbers")
            )
        )

    joined, temp_col = join_lookup_column(docs, lines_to_drop, "numbers")
    dropped_indices = coalesce(temp_col, array().cast("array<int>"))
    joined = joined.withColumn(
        temp_col,
        struct(
            split(text_or_empty(), "\n").alias("lines"),
            dropped_indices.alias("dropped"),
        ),
    )
    lines = col(temp_col)["lines"]
    retained_indices = array_except(
        sequence(lit(0), size(lines) - 1), col(temp_col)["dropped"]
    )
    result = struct(
        array_join(transform(retained_indices, lambda index: lines[index]), "\n").alias(
            "text"
        ),
        size(lines).cast("bigint").alias("n_lines"),
        (size(lines) - size(retained_indices)).cast("bigint").alias("n_dropped"),
    )
    return with_struct_fields(joined, result).drop(temp_col)


def find_candidate_lines(
    texts: DataFrame, min_chars: int, max_broadcast_words: int
) -> DataFrame:
    """Return each document's candidate duplicate keys and their line ``numbers``, with no false negatives."""
    n_lines = (
        texts.agg(F.sum(size(split(col("text").cast("string"), "\n")))).first()[0] or 0
    )
    n_words = n_lines * BITS_PER_LINE // 64 + 1
    hash_lines = partial(_hash_lines, min_chars=min_chars, words=n_words)
    partial_filters = texts.mapInArrow(
        lambda batches: _merge_filter_batches(
            map(_to_bloom_filters, hash_lines(batches))
        ),
        _BLOOM_FILTER_SCHEMA,
    )
    n_partitions = max(
        default_task_count(texts.sparkSession), n_words // FILTER_WORDS_PER_TASK
    )
    merged = partial_filters.repartition(n_partitions, "word").mapInArrow(
        partial(_merge_filter_batches, to_the_end=True), _BLOOM_FILTER_SCHEMA
    )
    seen_twice = merged.filter("twice != 0").select("word", "twice")

    if n_words <= max_broadcast_words:
        bloom_filter = _broadcast_filter(seen_twice, n_words)

        def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for hashed in hash_lines(batches):
                word = hashed["word"].to_numpy()
                mask = hashed["mask"].to_numpy()
                yield hashed.filter(bloom_filter.value[word] & mask == mask).select(
                    ["doc_id", "key", "numbers"]
                )

        return texts.mapInArrow(probe_filter, _CANDIDATE_SCHEMA)

    def hash_without_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (hashed.drop_columns(["key"]) for hashed in hash_lines(batches))

    probes = texts.mapInArrow(
        hash_without_keys, "doc_id bigint, numbers array<int>, word bigint, mask bigint"
    )
    hits = lookup_join(probes, materialized(seen_twice), ["word"], "inner").filter(
        "twice & mask = mask"
    )
    hits_by_doc = hits.groupBy("doc_id").agg(collect_list("numbers").alias("wanted"))
    return texts.join(hits_by_doc, "doc_id").mapInArrow(
        _extract_candidate_lines, _CANDIDATE_SCHEMA
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int, words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and key of at least ``min_chars``, with its filter word index and bit mask."""
    for batch in split_batches_by_bytes(batches):
        doc_ids, keys, line_numbers = [], [], []
        for doc_id, text in zip(as_list(batch["doc_id"]), as_list(batch["text"])):
            line_numbers_by_key: dict[bytes, list[int]] = {}
            for line_number, key in enumerate(_line_keys(text)):
                if (
                    len(key[: 4 * min_chars].translate(None, _CONTINUATION_BYTES))
                    >= min_chars
                ):
                    line_numbers_by_key.setdefault(key, []).append(line_number)
            doc_ids += [doc_id] * len(line_numbers_by_key)
            keys += line_numbers_by_key
            line_numbers += line_numbers_by_key.values()
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)
        bits = [np.uint64(1) << (hashes >> 6 * i & 63) for i in range(BITS_SET_PER_KEY)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "key": pa.array(keys, pa.binary()),
                "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                "word": ((hashes >> 6 * BITS_SET_PER_KEY) % words).view(np.int64),
                "mask": np.bitwise_or.reduce(bits).view(np.int64),
            }
        )


def _extract_candidate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        hits = batch["wanted"]
        documents = zip(map(_line_keys, as_list(batch["text"])), hits.to_pylist())
        keys = [
            doc_keys[line_numbers[0]]
            for doc_keys, doc_hits in documents
            for line_numbers in doc_hits
        ]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), hits.value_lengths().to_numpy())
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "key": pa.array(keys, pa.binary()),
                "numbers": hits.flatten(),
            }
        )


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _to_bloom_filters(lines: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "word": lines["word"],
            "once": lines["mask"],
            "twice": np.zeros(len(lines), np.int64),
        }
    )


def _merge_filter_batches(
    batches: Iterator[pa.RecordBatch], to_the_end: bool = False
) -> Iterator[pa.RecordBatch]:
    """Merge seen-once and seen-twice filters, flushing large partial results unless ``to_the_end`` is set."""
    pending, new_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        new_rows += len(batch)
        if new_rows >= FILTER_WORDS_PER_TASK:
            pending, new_rows = [_merge_filters(pending)], 0
            if not to_the_end:
                yield pending.pop()
    if pending:
        yield _merge_filters(pending)


def _merge_filters(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Reduce to one row per word. A ``twice`` bit is set if any row has it, or if two rows have it in ``once``."""
    table = pa.Table.from_batches(batches).sort_by("word")
    word, once, twice = (column.to_numpy() for column in table.columns)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    # A bit's second occurrence is detected because it is already set in the XOR of the word's earlier rows.
    parity = np.bitwise_xor.accumulate(once) ^ once
    parity ^= np.repeat(parity[starts], np.diff(starts, append=len(word)))
    filters = (
        np.bitwise_or.reduceat(bits, starts) for bits in (once, twice | once & parity)
    )
    return pa.record_batch([word[starts], *filters], table.schema)


def _broadcast_filter(seen_twice: DataFrame, words: int) -> Broadcast:
    table = seen_twice.toArrow()
    dense = np.zeros(words, np.int64)
    dense[table["word"].to_numpy()] = table["twice"].to_numpy()
    return broadcast_with_code(seen_twice.sparkSession, dense)
