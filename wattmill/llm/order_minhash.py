"""Order MinHash sketching and pairwise sequence alignment for near-duplicate text detection.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wattmill.llm.buffers import as_list, positions_within_runs
from wattmill.llm.words import split_words

MAX_PARITY_BITS = 1 << 16
RANK_BATCH_SIZE = 1 << 22
ALIGNED_AT_ONCE = 1024
NARROWEST_BAND = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and locality-sensitive hashing parameters for near-duplicate detection.

    A text is represented as a sequence of k-mers (shingles of ``words`` words). If the optimal alignment
    of n and m k-mers has c matches, the similarity is c / (n + m - c). This equals the Jaccard similarity
    when nothing is reordered, and is lower otherwise. Texts are similar at or above ``threshold``.

    Each of the ``sketches`` holds the ``minima`` lowest-ranked k-mers under a random permutation, in text
    order. Texts with similarity s collide on a given sketch with probability about ``s ** minima``. At the
    threshold, the default false negative rate is about three in a million for long texts and six in 100,000
    for twelve-word texts. If a text has at most ``sketches`` possible sketches, all are enumerated, so the
    shortest pairs are never missed.
    """

    words: int = 5
    threshold: float = 0.8
    minima: int = 4
    sketches: int = 24
    seed: int = 42

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's k-mers as 64-bit hashes. A text with too few words, or none, yields one k-mer."""
        vocabulary, word_indices, offsets = split_words(texts)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, as_list(vocabulary.cast(pa.binary()))), np.uint64
        )[word_indices]
        weights = _multiplier_powers(self.words)
        return [
            (
                np.correlate(hashes[start:end], weights[: end - start])
                if start < end
                else np.array(
                    [xxh3_64_intdigest(texts[row].as_py().strip().encode())], np.uint64
                )
            )
            for row, (start, end) in enumerate(pairwise(offsets.tolist()))
        ]

    def sketch(self, kmers: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return one hash key per sketch, and the parity bitmap used by :meth:`may_be_similar`."""
        labelled = _hash_with_occurrence_counts(kmers)
        keys = []
        if self._has_few_sketches(len(kmers)):
            keys.append(
                _sketch_keys(
                    kmers,
                    list(combinations(range(len(kmers)), min(self.minima, len(kmers)))),
                )
            )
        if not self._has_few_sketches(int(len(kmers) / self.threshold + 1e-6)):
            keys.append(
                _sketch_keys(kmers, self._first_ranked(labelled)) + self._orders
            )

        num_bits = min(max(1 << (2 * len(kmers) - 1).bit_length(), 64), MAX_PARITY_BITS)
        counts = np.bincount((labelled % num_bits).view(np.int64), minlength=num_bits)
        parities = np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()
        return np.concatenate(keys).view(np.int64), parities

    def may_be_similar(
        self, sizes: np.ndarray, parities: Sequence[bytes], pairs: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidate pairs, returning a mask that is false only where the texts cannot be similar.

        Each column of ``pairs`` holds two text indices. Each k-mer flips one parity bit, so an unmatched
        k-mer accounts for at most one differing bit and the Hamming distance is a lower bound on the edit
        distance. The wider bitmap of a pair is XOR-folded to the width of the narrower one.
        """
        widths = np.fromiter(map(len, parities), np.int64) // 8
        pair_widths, (left_sizes, right_sizes) = widths[pairs].min(axis=0), sizes[pairs]
        min_edits = np.abs(left_sizes - right_sizes)
        for width in np.unique(pair_widths):
            folded = np.zeros((len(parities), width), np.uint64)
            for text_idx in np.flatnonzero(widths >= width):
                folded[text_idx] = np.bitwise_xor.reduce(
                    np.frombuffer(parities[text_idx], np.uint64).reshape(-1, width)
                )
            mask = pair_widths == width
            hamming = np.bitwise_count(
                folded[pairs[0, mask]] ^ folded[pairs[1, mask]]
            ).sum(axis=1, dtype=np.int64)
            min_edits[mask] = np.maximum(min_edits[mask], hamming)
        return left_sizes + right_sizes - min_edits >= 2 * self._matches_needed(
            left_sizes + right_sizes
        )

    def is_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check whether two k-mer sequences are similar, doubling the alignment band until conclusive."""
        min_matches = int(self._matches_needed(len(first) + len(second)))
        first, second = first[_is_in(first, second)], second[_is_in(second, first)]
        first, second = sorted((first, second), key=len)
        max_skips = len(first) - min_matches
        band = NARROWEST_BAND
        while max_skips >= 0:
            if count_banded_matches(first, second, min(band, max_skips)) >= min_matches:
                return True
            if band >= max_skips:
                break
            band *= 2
        return False

    def _has_few_sketches(self, size: int) -> bool:
        return comb(size, self.minima) <= self.sketches

    def _first_ranked(self, labelled: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the lowest-ranked k-mers under each random permutation."""
        hashes32 = (labelled >> 32).astype(np.uint32)
        batch_size = max(RANK_BATCH_SIZE // len(labelled), 1)
        batches = (
            self._orders[start : start + batch_size]
            for start in range(0, self.sketches, batch_size)
        )
        return np.concatenate(
            [
                _bottom_k_indices(np.outer(multipliers, hashes32), self.minima)
                for multipliers in batches
            ]
        )

    def _matches_needed(self, total_size: int | np.ndarray) -> np.ndarray:
        return np.ceil(total_size * self.threshold / (1 + self.threshold) - 1e-6)

    @cached_property
    def _orders(self) -> np.ndarray:
        """One odd multiplier per sketch, each defining a permutation of the 32-bit hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.sketches, dtype=np.uint32
            )
            | 1
        )


def count_banded_matches(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Count matches with a banded, bit-parallel longest common subsequence (LCS) alignment.

    The result is a lower bound on the LCS length, and is exact if the optimal alignment skips at most
    ``band`` elements of ``shorter``. Each row of the band is stored as one integer, with a zero bit
    where the score increases, and is updated with a single addition.
    """
    if np.array_equal(shorter, longer):
        return len(shorter)
    matches = low = high = row = 0
    for block_start in range(0, len(shorter), ALIGNED_AT_ONCE):
        block = shorter[block_start : block_start + ALIGNED_AT_ONCE]
        shift = max(block_start - band, 0) - low
        matches += shift - (row & (1 << shift) - 1).bit_count()
        low += shift
        prev_high = high
        high = min(
            block_start + len(block) + len(longer) - len(shorter) + band, len(longer)
        )
        band_mask = (1 << high - low) - 1
        row = row >> shift | band_mask >> prev_high - low << prev_high - low

        match_masks = dict.fromkeys(block.tolist(), 0)
        columns = np.flatnonzero(_is_in(longer[low:high], block))
        for column, kmer in zip(columns.tolist(), longer[low + columns].tolist()):
            match_masks[kmer] |= 1 << column
        for kmer in block.tolist():
            match_bits = row & match_masks[kmer]
            row = (row + match_bits | row - match_bits) & band_mask
    return matches + high - low - row.bit_count()


def _hash_with_occurrence_counts(kmers: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash of each k-mer combined with its number of prior occurrences."""
    labelled = kmers.copy()
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        prior_counts = positions_within_runs(np.unique_counts(sorted_kmers).counts)
        labelled[np.argsort(kmers, kind="stable")] += (
            prior_counts.astype(np.uint64) * _HASH_MULTIPLIER
        )
    return _mixed(labelled)


def _sketch_keys(kmers: np.ndarray, indices: Sequence[Sequence[int]]) -> np.ndarray:
    """Return an order-sensitive hash of the k-mers selected by each row of ``indices``."""
    return _mixed(kmers.take(indices)) @ _multiplier_powers(len(indices[0]))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 29


def _bottom_k_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted column indices of each row's ``count`` lowest values, overwriting them in ``ranks``."""
    rows = np.arange(len(ranks))
    indices = np.empty((len(ranks), min(count, ranks.shape[1])), np.int64)
    for i in range(indices.shape[1]):
        indices[:, i] = min_columns = ranks.argmin(axis=1)
        ranks[rows, min_columns] = 0xFFFFFFFF
    return np.sort(indices)


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


@cache
def _multiplier_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _HASH_MULTIPLIER))
