"""Linear-time byte-level BPE using longest-match tokenization with backtracking.

A token sequence equals the output of rank-ordered BPE merging if and only if every adjacent pair is
what merging produces for that pair's own bytes. The encoder therefore does not need to merge the
whole text. It picks the longest token compatible with the previous one and backtracks if there is
none. Only one valid sequence ends at any position, so a failed position is never retried.
"""

import base64
import struct
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from wattmill.errors import InputError
from wattmill.llm.buffers import (
    as_list,
    from_flat_buffer,
    to_flat_buffer,
    split_arrays_by_bytes,
)
from wattmill.llm.corpus import broadcast_with_code, valid_utf8_text, with_struct_fields
from wattmill.llm.words import TOKEN_ID_DTYPE, CachingTokenizer

# Pre-tokenization pattern: byte-level vocabularies encode each match separately.
SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PAIR_CACHE_SIZE = 1 << 18


class Vocabulary:
    """A token-to-rank mapping. Each task builds its lookup structures lazily and caches them."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        return self._memo.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        id_bytes, offsets = to_flat_buffer(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise InputError("Packed ids must have four bytes each.")
        ids, tokens = self._token_table
        decoded_tokens = tokens.take(
            pc.index_in(pa.array(id_bytes.view(TOKEN_ID_DTYPE)), ids)
        )
        if decoded_tokens.null_count:
            raise InputError("An id is not in the vocabulary.")
        data, token_offsets = to_flat_buffer(decoded_tokens)
        return from_flat_buffer(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])

    @cached_property
    def _memo(self) -> CachingTokenizer:
        return CachingTokenizer(BacktrackingEncoder(self.ranks).encode_words)

    @cached_property
    def _token_table(self) -> tuple[pa.Array, pa.Array]:
        return pa.array(self.ranks.values(), pa.uint32()), pa.array(
            list(self.ranks), pa.binary()
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token IDs of the full ``text``, packed as little-endian uint32.

    Rows are encoded independently, without a shuffle, so duplicate rows and nulls in other columns
    are preserved. Null or empty text produces no IDs. There is no special-token handling.
    """
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    @arrow_udf("binary")
    def encode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.value.encode, split_arrays_by_bytes(arrays))

    return docs.withColumn("ids", encode_udf(valid_utf8_text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes for ``ids``. Null decodes to empty; unknown IDs raise an error."""
    broadcast_vocab = broadcast_with_code(df.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocab.value.decode, split_arrays_by_bytes(arrays))

    return df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocabulary)

    @arrow_udf("struct<ids: binary, decoded: binary>")
    def round_trip_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(broadcast_vocab.value.encode, split_arrays_by_bytes(arrays)):
            yield pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(docs, round_trip_udf(valid_utf8_text()))


class BacktrackingEncoder:
    """BPE encoder for pre-tokenized pieces. Bytes are stored as Latin-1 because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._next_shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return packed token IDs for each string, encoding its pre-tokenized pieces separately."""
        packed_ids = []
        for word in as_list(words):
            ids = []
            for piece in (
                SPLIT_PATTERN.findall(word)
                if word.isascii() or word.isprintable()
                else _pretokenize(word)
            ):
                ids += self._encode_piece(
                    piece if piece.isascii() else piece.encode().decode("latin-1")
                )
            packed_ids.append(struct.pack(f"<{len(ids)}I", *ids))
        return pa.array(packed_ids, pa.binary())

    def _encode_piece(self, piece: str) -> list[int]:
        ranks = self._ranks
        is_compatible = self._compatible
        next_shorter = self._next_shorter
        if piece in ranks:
            return [ranks[piece]]
        length = len(piece)
        longest_match = [""] * (length + 1)
        for last_index, (offset, token) in self._automaton.iter(piece):
            longest_match[last_index - offset] = token

        tokens, position, token = [""], 0, longest_match[0]
        failed = bytearray(length + 1)
        while position < length:
            if not token:
                failed[position] = True
                position -= len(tokens[-1])
                token = next_shorter[tokens.pop()]
            elif not failed[end := position + len(token)] and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return [ranks[token] for token in tokens[1:]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE merging two tokens' bytes reproduces them. ``left`` is empty for the first token."""
        parts = list(left + right)
        ranks = [
            self._ranks.get(first + second, inf) for first, second in pairwise(parts)
        ]
        while (min_rank := min(ranks, default=inf)) < inf:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = self._ranks.get(parts[i] + parts[i + 1], inf)
        return parts == ([left, right] if left else [right])

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")


def _pretokenize(word: str) -> list[str]:
    """Split a word that may contain characters missing from Python's Unicode database.

    The regex module adopts new Unicode letters sooner than the libraries these vocabularies are used
    with. To match those libraries, characters also unknown to Arrow are split as unassigned symbols.
    """
    masked = "".join(
        "\ufffd" if _is_unassigned_char(character) else character for character in word
    )
    return [word[slice(*match.span())] for match in SPLIT_PATTERN.finditer(masked)]


@lru_cache(1 << 16)
def _is_unassigned_char(character: str) -> bool:
    return (
        unicodedata.category(character) == "Cn"
        and not pc.utf8_is_alnum(character).as_py()
    )
