"""Vectorized word splitting with dictionary encoding, so each distinct word is processed only once."""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.errors import InputError
from wattmill.llm.buffers import sizes_to_offsets, from_flat_buffer, to_flat_buffer

# Token IDs are packed as little-endian uint32, the format that trainers memory-map from disk.
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 8 << 20

_WORD_CHARACTER = r"[\pL\pN\pM]"
_UNSPACED_CHARACTER = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_IS_ASCII_WORD_BYTE = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)

# False for every byte that can start a whitespace character in UTF-8.
_IS_NON_SPACE_BYTE = np.ones(256, bool)
_IS_NON_SPACE_BYTE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = (
    False
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase texts and split them into runs of letters, digits and combining marks.

    Chinese and Japanese are written without spaces, so each of their characters counts as a word. Returns
    the distinct words, the dictionary index of each occurrence, and each text's offsets into those indices.
    """
    data, text_offsets = to_flat_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    is_word_byte, split_points = _classify_word_bytes(data)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    if len(split_points):
        boundaries = np.sort(np.concatenate([boundaries, split_points, split_points]))
    starts, ends = boundaries[::2], boundaries[1::2]
    words = from_flat_buffer(
        data[is_word_byte], sizes_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def _classify_word_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word bytes and the split points between adjacent words that have no separator."""
    is_word_byte = _IS_ASCII_WORD_BYTE[data]
    non_ascii_positions = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_positions]
    char_offsets = np.append(
        np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_positions)
    )
    characters = from_flat_buffer(
        non_ascii_bytes, char_offsets, pa.string()
    ).dictionary_encode()

    def match_characters(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(characters.dictionary, pattern)
        return matches.to_numpy(zero_copy_only=False)[characters.indices.to_numpy()]

    is_word_byte[non_ascii_positions] = np.repeat(
        match_characters(_WORD_CHARACTER), np.diff(char_offsets)
    )
    is_unspaced = match_characters(_UNSPACED_CHARACTER)
    is_split_point = np.zeros(len(data), bool)
    is_split_point[non_ascii_positions[char_offsets[:-1][is_unspaced]]] = (
        is_split_point[non_ascii_positions[char_offsets[1:][is_unspaced] - 1] + 1]
    ) = True
    split_points = np.flatnonzero(is_split_point)
    return (
        is_word_byte,
        split_points[is_word_byte[split_points - 1] & is_word_byte[split_points]],
    )


def get_vocabulary_path(file_name: str) -> str:
    """Return the path of a file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, marking spaces followed by non-whitespace in the same text."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_BYTE[data[1:]]
    is_split_point[text_offsets - 1] = False
    return is_split_point


class CachingTokenizer:
    """Tokenizes texts by encoding each distinct word once.

    In the byte-level BPE pre-tokenization pattern, a space followed by non-whitespace always starts a new
    match, so texts can be split there without changing their token IDs. ``encode_words`` maps an array of
    these segments to their packed token IDs. The first ``MAX_CACHE_BYTES`` of distinct words, which tend
    to include the frequent ones, are cached across calls.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text."""
        data, text_offsets = to_flat_buffer(texts)
        is_split_point = find_safe_split_points(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)

        cached_count = len(self._words)
        words = pa.concat_arrays(
            [self._words, from_flat_buffer(data, split_points, pa.string())]
        ).dictionary_encode()
        token_ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[cached_count:])]
        )
        new_cached_count = (
            np.searchsorted(
                to_flat_buffer(words.dictionary)[1], MAX_CACHE_BYTES, "right"
            )
            - 1
        )
        self._words, self._ids = (
            words.dictionary[:new_cached_count],
            token_ids[:new_cached_count],
        )

        id_bytes, id_offsets = to_flat_buffer(
            token_ids.take(words.indices[cached_count:])
        )
        return from_flat_buffer(
            id_bytes, id_offsets[np.searchsorted(split_points, text_offsets)]
        )
