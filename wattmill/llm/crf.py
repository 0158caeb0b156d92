"""A linear-chain conditional random field (CRF) for word-level language identification."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattmill.llm.buffers import sizes_to_offsets, to_flat_buffer, positions_within_runs
from wattmill.llm.words import split_words

HASH_BITS = 18
# With many languages, each gets fewer hash buckets so that the hashed weights never exceed 256 MB.
TOTAL_WEIGHT_BITS = 26
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_SIZE = 1000
LEXICON_MIN_COUNT = 3
# Longer chains are split into segments so all texts in a batch advance together. Results are unaffected.
SEGMENT_WORDS = 512

MAX_TRAINING_RUN_LENGTH = 40
TRAINING_CHAIN_WORDS = 64
TRAINING_STEPS = 150
WORDS_PER_STEP = 8192
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.3

_AdjacentSlices = list[tuple[slice, slice]]


def split_words_with_letters(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts like :func:`split_words`, keeping only occurrences of words that contain a letter."""
    distinct_words, occurrences, offsets = split_words(texts)
    has_letter = pc.match_substring_regex(distinct_words, r"\pL").to_numpy(
        zero_copy_only=False
    )[occurrences]
    return (
        distinct_words,
        occurrences[has_letter],
        sizes_to_offsets(has_letter)[offsets],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with per-language feature weights and transition weights between adjacent words' languages.

    The features are hashed prefixes, suffixes and character n-grams, plus membership in each lexicon.
    """

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    hash_bits: int
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: Sequence[str], seed: int = 42
    ) -> "LanguageModel":
        """Train on monolingual texts, concatenating random runs of words to simulate code-switching."""
        distinct_words, words, offsets = split_words_with_letters(texts)
        languages, text_labels = np.unique(
            np.array(labels, object), return_inverse=True
        )
        word_labels = np.repeat(text_labels, np.diff(offsets))
        num_labels = len(languages)
        lexicons = tuple(
            _build_lexicon(distinct_words, words[word_labels == label])
            for label in range(num_labels)
        )
        hash_bits = min(HASH_BITS, TOTAL_WEIGHT_BITS - num_labels.bit_length())
        weights = np.zeros((num_labels, (1 << hash_bits) + num_labels), np.float32)
        model = cls(
            tuple(languages),
            lexicons,
            hash_bits,
            weights,
            np.zeros((num_labels, num_labels), np.float32),
        )
        if len(words):
            model._ascend(
                distinct_words, words, word_labels, np.random.default_rng(seed)
            )
        return model

    def marginals(
        self, distinct_words: pa.Array, words: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each language (rows) for each word occurrence (columns)."""
        potentials = self._potentials(
            self._features(distinct_words), len(distinct_words)
        )
        return forward_backward(
            potentials, words, offsets[:-1], np.exp(self.transitions)
        )[0]

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and feature indices."""
        code_points = np.frombuffer(
            to_flat_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        pairs, ngrams = [], np.zeros(len(code_points) + 1, np.uint32)
        for size in range(1, MAX_AFFIX_LENGTH + 1):
            ngrams = (
                ngrams[:-1] ^ ngrams[:-1] >> 15 ^ code_points[size - 1 :]
            ) * np.uint32(0x9E3779B1)
            eligible_rows = np.flatnonzero(lengths >= size)
            pairs.append((eligible_rows, ngrams[offsets[eligible_rows]] * np.uint32(3)))
            pairs.append(
                (
                    eligible_rows,
                    ngrams[offsets[eligible_rows + 1] - size] * np.uint32(5),
                )
            )
            if size <= MAX_NGRAM_LENGTH:
                within_word = word_indices[: len(ngrams)] == word_indices[size - 1 :]
                pairs.append(
                    (word_indices[size - 1 :][within_word], ngrams[within_word])
                )
        pairs = [(rows, hashes >> 32 - self.hash_bits) for rows, hashes in pairs]
        for label, lexicon in enumerate(self.lexicons):
            lexicon_rows = np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            )
            pairs.append(
                (
                    lexicon_rows,
                    np.full(len(lexicon_rows), (1 << self.hash_bits) + label),
                )
            )
        rows, features = zip(*pairs)
        return np.concatenate(rows), np.concatenate(features)

    def _potentials(
        self, pairs: tuple[np.ndarray, np.ndarray], num_words: int
    ) -> np.ndarray:
        rows, features = pairs
        scores = np.stack(
            [
                np.bincount(rows, weights[features], num_words)
                for weights in self.weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30)).astype(np.float32)

    def _ascend(
        self,
        distinct_words: pa.Array,
        words: np.ndarray,
        word_labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Maximize the conditional likelihood with AdaGrad. The gradient is observed minus expected feature counts."""
        num_labels = len(self.languages)
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        num_runs = (
            min(WORDS_PER_STEP, 4 * len(words)) * 2 // MAX_TRAINING_RUN_LENGTH + 8
        )
        for _ in range(TRAINING_STEPS):
            sizes = rng.integers(1, MAX_TRAINING_RUN_LENGTH, num_runs, endpoint=True)
            sample = (
                np.repeat(rng.integers(len(words), size=num_runs), sizes)
                + positions_within_runs(sizes)
            ) % len(words)
            sampled_word_ids, occurrences = np.unique(
                words[sample], return_inverse=True
            )
            rows, features = pairs = self._features(
                distinct_words.take(sampled_word_ids)
            )
            starts = np.arange(0, len(sample), TRAINING_CHAIN_WORDS)
            potentials = self._potentials(pairs, len(sampled_word_ids))
            marginals, expected_counts = forward_backward(
                potentials, occurrences, starts, np.exp(self.transitions)
            )

            labels = word_labels[sample]
            for label, errors in enumerate(
                (labels == np.arange(num_labels)[:, None]) - marginals
            ):
                word_errors = np.bincount(occurrences, errors)
                gradient = np.bincount(
                    features, word_errors[rows], self.weights.shape[1]
                ).astype(np.float32)
                weight_grad_sq[label] += gradient**2
                self.weights[label] += (
                    LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[label])
                )
            transition_ids = np.delete(
                labels[:-1] * num_labels + labels[1:], starts[1:] - 1
            )
            gradient = (
                np.bincount(transition_ids, minlength=num_labels**2).reshape(
                    num_labels, num_labels
                )
                - expected_counts
            )
            transition_grad_sq += gradient**2
            self.transitions[:] += (
                TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )


def forward_backward(
    potentials: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    transitions: np.ndarray,
    segment_words: int = SEGMENT_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each position and the expected transition counts.

    ``words`` selects a column of ``potentials`` for each position, and chains begin at ``starts``. Chains
    are split into segments and positions are grouped by their offset within the segment, so one matrix
    product advances all segments. Messages are then propagated across split points until they converge.
    """
    segment_counts = -(-np.diff(starts, append=len(words)) // segment_words)
    segment_starts = (
        np.repeat(starts, segment_counts)
        + positions_within_runs(segment_counts) * segment_words
    )
    order, adjacent_slices = _interleave_segments(segment_starts, len(words))
    emissions = potentials.take(words[order], axis=1)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    is_boundary = np.zeros(len(words) + 1, bool)
    is_boundary[np.append(starts, len(words))] = True
    splits = segment_starts[~is_boundary[segment_starts]]

    def propagate(
        matrix: np.ndarray,
        steps: _AdjacentSlices,
        pending: np.ndarray,
        direction: int,
        is_end: np.ndarray,
    ) -> np.ndarray:
        def compute_message(senders: slice | np.ndarray) -> np.ndarray:
            message = matrix @ (emissions[:, senders] * incoming[:, senders])
            return message / message.sum(axis=0)

        incoming = np.ones_like(emissions)
        for senders, receivers in steps:
            incoming[:, receivers] = compute_message(senders)
        while len(pending):
            message = compute_message(inverse_order[pending - direction])
            has_converged = np.isclose(
                message, incoming[:, inverse_order[pending]], atol=0
            ).all(axis=0)
            incoming[:, inverse_order[pending]] = message
            pending = pending[~(has_converged | is_end[pending])] + direction
        return incoming

    forward = (
        propagate(transitions.T, adjacent_slices, splits, 1, is_boundary[1:])
        * emissions
    )
    marginals = (
        propagate(
            transitions,
            [(curr, prev) for prev, curr in reversed(adjacent_slices)],
            splits - 1,
            -1,
            is_boundary,
        )
        * forward
    )
    marginals /= marginals.sum(axis=0)
    expected_counts = np.zeros(transitions.shape)
    for prev, curr in [
        *adjacent_slices,
        (inverse_order[splits - 1], inverse_order[splits]),
    ]:
        expected_counts += (
            forward[:, prev]
            @ (marginals[:, curr] / (transitions.T @ forward[:, prev])).T
        )
    return marginals.take(inverse_order, axis=1), expected_counts * transitions


def _interleave_segments(
    starts: np.ndarray, num_positions: int
) -> tuple[np.ndarray, _AdjacentSlices]:
    """Return positions in time-major order, longest segments first, and slice pairs for consecutive time steps."""
    lengths = np.diff(starts, append=num_positions)
    batch_sizes = len(starts) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    order = starts[np.argsort(-lengths)][
        positions_within_runs(batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    slices = [
        slice(*bounds) for bounds in pairwise(sizes_to_offsets(batch_sizes).tolist())
    ]
    return order, [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(slices)
    ]


def _build_lexicon(distinct_words: pa.Array, words: np.ndarray) -> pa.Array:
    counts = np.bincount(words)
    most_frequent = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
    return distinct_words.take(
        most_frequent[counts[most_frequent] >= LEXICON_MIN_COUNT]
    )
