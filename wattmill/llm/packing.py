"""Pack tokenized documents into fixed-length training sequences with little padding."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    substring,
    when,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattmill.errors import InputError
from wattmill.llm.buffers import (
    as_list,
    sizes_to_offsets,
    from_flat_buffer,
    to_flat_buffer,
    positions_within_runs,
    split_batches_by_bytes,
)
from wattmill.llm.corpus import broadcast_with_code, valid_utf8_text
from wattmill.llm.packing_plan import Slot, plan_packing
from wattmill.llm.words import TOKEN_ID_DTYPE, CachingTokenizer, find_safe_split_points
from wattmill.sources.workspace import materialized, create_small_table

CONTEXT_WINDOW = 1024
# Pieces of the same length are ranked in salted groups. These set the target group size, which grows
# as needed to keep the number of groups to roughly MAX_GROUPS.
PIECES_PER_GROUP = 256
MAX_GROUPS = 1 << 16
WORDS_PER_CALL = 256

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str,
    window: int = CONTEXT_WINDOW,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into pieces of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, its ``ids`` as
    little-endian unsigned 32-bit integers, and their ``ids_crc32``. ``tokenizer_file`` is a local
    byte-level ``tokenizers`` file. Special token strings are encoded as plain text, so documents cannot
    inject special tokens.

    A null or empty text yields one piece containing only ``end_id``. Every row is processed, including
    duplicates and rows with a null ``doc_id``.
    """
    broadcast_tokenizer = broadcast_with_code(
        docs_df.sparkSession, _ByteLevelTokenizer(tokenizer_file)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            id_bytes, byte_offsets = to_flat_buffer(
                broadcast_tokenizer.value.memo.encode(batch["text"])
            )
            token_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(id_bytes.view(TOKEN_ID_DTYPE), token_offsets[1:], end_id)
            doc_tokens = np.diff(token_offsets) + 1
            piece_counts = -(-doc_tokens // window)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            start = positions_within_runs(piece_counts) * window
            length = np.minimum(doc_tokens[doc_idx] - start, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": from_flat_buffer(
                        ids, sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )
        # The Python worker is reused across tasks and would otherwise hold freed buffers while idle.
        pa.default_memory_pool().release_unused()

    pieces = docs_df.select(
        col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
    ).mapInArrow(chunk_batches, _PIECE_SCHEMA)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, depth: int = 3
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``doc_id``, ``start`` and ``length``.

    Non-negative least squares on the length histogram determines how often to repeat each combination
    of up to ``depth`` lengths that fills the window. The remaining pieces are packed greedily. Only the
    histogram is collected to the driver; each piece is matched to a slot by its rank within its length.
    There are about ``window ** 2 / 12`` combinations at depth 3, so prefer depth 2 for windows above 2048.

    Sequence ids start at 0, and neither they nor the offsets have gaps. The result is independent of
    the partitioning. Duplicate rows are all packed, and empty input yields empty output. Raises
    ``InputError`` if a length is null or outside 1 to ``window``.
    """
    return _assign_slots(pieces, window, depth, may_cut=False).select(
        "piece.*", "sequence_id", "offset"
    )


def pack_tightly(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, depth: int = 3
) -> DataFrame:
    """Pack like :func:`pack_pieces`, but keep total padding below one window for any length distribution.

    Expects the output of :func:`tokenize_and_chunk`. A residual piece that fits in no sequence is split
    to fill the remaining capacity. Each part is a row with its own ``start``, ``length``, ``ids`` and
    ``ids_crc32``. If the result's ``ids`` are not read, they are shuffled only for lengths the plan splits.
    """

    def slice_ids(column_name: str) -> Column:
        return substring(
            column_name,
            col("skipped") * TOKEN_ID_DTYPE.itemsize + 1,
            col("taken") * TOKEN_ID_DTYPE.itemsize,
        )

    piece = (
        col("piece")
        .withField("start", col("piece.start") + col("skipped"))
        .withField("length", col("taken"))
        .withField(
            "ids_crc32", coalesce(crc32(slice_ids("ids_to_cut")), "piece.ids_crc32")
        )
    )
    split_df = _assign_slots(pieces, window, depth, may_cut=True).withColumns(
        {"piece": piece, "ids": slice_ids("ids")}
    )
    return split_df.select("piece.*", "ids", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, padded to the window, and the ``lengths`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes()),
    )
    return packed_df.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


def _assign_slots(
    pieces: DataFrame, window: int, depth: int, may_cut: bool
) -> DataFrame:
    """Join pieces to the packing plan, returning one row per assigned slot with the input in a ``piece`` struct."""
    pieces = materialized(pieces.drop("sequence_id", "offset"))
    length = (
        when(col("length").between(1, window), col("length")).otherwise(0).cast("int")
    )
    histogram = np.zeros(window + 1, np.int64)
    for piece_length, count in pieces.groupBy(length).count().collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise InputError(
            f"{histogram[0]} pieces have no length between 1 and {window}."
        )
    plan = plan_packing(histogram, depth, may_cut)

    payload_cols = [struct("*").alias("piece")]
    if may_cut:
        ids_to_cut = when(
            length.isin(sorted({slot.length for slot in plan if slot.skipped})),
            col("ids"),
        )
        payload_cols = [
            struct("*").dropFields("ids").alias("piece"),
            "ids",
            ids_to_cut.alias("ids_to_cut"),
        ]
    group_counts = -(-histogram // max(PIECES_PER_GROUP, histogram.sum() // MAX_GROUPS))
    salt = pmod(xxhash64("doc_id", "start"), lit(group_counts)[length])
    salted_df = pieces.select(length.alias("length"), salt.alias("salt"), *payload_cols)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked_df = salted_df.join(
        broadcast(rank_offsets_df), ["length", "salt"]
    ).withColumn("rank", col("before") + row_number().over(group_window) - 1)

    slots_df = create_small_table(
        pieces.sparkSession, plan, ", ".join(f"{name} bigint" for name in Slot._fields)
    )
    joined_df = ranked_df.join(broadcast(slots_df), "length").withColumn(
        "seat", expr("rank - first_rank")
    )
    return joined_df.filter("seat >= 0 AND seat < pieces").withColumns(
        {
            "sequence_id": expr("first_sequence + seat DIV copies"),
            "offset": expr("offset + seat % copies * taken"),
        }
    )


class _ByteLevelTokenizer:
    """A serialized tokenizer definition that each worker loads lazily."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            not is_plain_byte_level
            or tokenizer.normalizer
            or not all(token.special for token in added_tokens)
        ):
            raise InputError(f"{path} is not a plain byte-level tokenizer.")

    @cached_property
    def memo(self) -> CachingTokenizer:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

        def encode_words(words: pa.Array) -> pa.Array:
            # Concatenate words that meet at safe split points, which is much faster than encoding each one.
            data, offsets = to_flat_buffer(words)
            is_boundary = ~find_safe_split_points(data, offsets)[offsets] | (
                np.arange(len(offsets)) % WORDS_PER_CALL == 0
            )
            segments = as_list(
                from_flat_buffer(data, offsets[is_boundary], pa.string())
            )
            id_lists = (
                tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0].ids
                for segment in segments
            )
            ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
            return from_flat_buffer(
                ids,
                np.searchsorted(sizes_to_offsets(token_byte_lengths[ids]), offsets)
                * TOKEN_ID_DTYPE.itemsize,
            )

        return CachingTokenizer(encode_words)
