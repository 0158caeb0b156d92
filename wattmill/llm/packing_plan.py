"""Compute a sequence packing plan from a histogram of piece lengths.

Runtime and plan size depend only on the window size, not on the number of pieces. The
least-squares step follows Krell et al., "Efficient Sequence Packing without Cross-contamination".
"""

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np

# The solver stops when no strategy would gain more than this many pieces; rounding loses as much.
TOLERANCE = 0.25
STEPS_PER_LENGTH = 8


class Slot(NamedTuple):
    """Placement of ``pieces`` pieces of the same length, with consecutive ranks from ``first_rank``.

    Each sequence from ``first_sequence`` onward holds ``copies`` of them, contiguously from ``offset``.
    Each piece contributes ``taken`` tokens after its first ``skipped``, which is all of them unless it is split.
    """

    length: int
    first_rank: int
    pieces: int
    copies: int
    first_sequence: int
    offset: int
    skipped: int
    taken: int


def plan_packing(
    histogram: np.ndarray, depth: int, may_cut: bool = False
) -> list[Slot]:
    """Assign every piece to a slot. ``histogram[n]`` counts pieces of length n, up to the window size.

    With ``may_cut``, pieces may be split and the plan uses the fewest sequences that can hold the tokens.
    """
    plan = _PackingPlan(histogram)
    strategies = enumerate_packing_strategies(histogram, depth)
    # Exclude full-window pieces: they cannot be combined and would dominate the other counts.
    repeats = solve_repeat_counts(strategies, np.append(histogram[:-1], 0))
    for strategy_idx in sorted(
        np.flatnonzero(repeats), key=lambda index: -repeats[index]
    ):
        plan.repeat(
            Counter(filter(None, strategies[strategy_idx].tolist())),
            round(repeats[strategy_idx]),
        )
    plan.pack_rest(may_cut)
    return plan.slots


def enumerate_packing_strategies(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return every combination of up to ``depth`` observed lengths that sums to the window, padded with 0."""
    window = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    lengths = np.flatnonzero(is_usable)
    prefixes = np.zeros((1, 0), np.int64)
    for remaining_depth in range(depth, 1, -1):
        min_length = prefixes.max(axis=1, initial=0)[:, None]
        capacity = window - prefixes.sum(axis=1)[:, None]
        rows, columns = np.nonzero(
            (lengths >= min_length) & (lengths * remaining_depth <= capacity)
        )
        prefixes = np.column_stack([prefixes[rows], lengths[columns]])
    last_length = window - prefixes.sum(axis=1)
    return np.column_stack([prefixes, last_length])[is_usable[last_length]]


def solve_repeat_counts(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each strategy that best fits the length histogram.

    Uses the Lawson-Hanson active-set method for non-negative least squares. The solution has no more
    strategies than there are lengths, so little is lost in rounding.
    """
    active_set = _ActiveSet(strategies, histogram)
    lengths_by_position = np.ascontiguousarray(strategies.T)
    for _ in range(STEPS_PER_LENGTH * len(histogram) if len(strategies) else 0):
        gains = active_set.residual()[lengths_by_position].sum(axis=0)
        best_idx = int(gains.argmax())
        if gains[best_idx] <= TOLERANCE or not active_set.admit(best_idx):
            break
        active_set.settle()
    repeats = np.zeros(len(strategies))
    repeats[active_set.members] = active_set.repeats
    return repeats


class _ActiveSet:
    """The strategies with positive repeat counts, and their inverse Gram matrix, updated in place."""

    def __init__(self, strategies: np.ndarray, histogram: np.ndarray):
        self._candidates = strategies
        self._histogram = histogram
        self._storage = np.zeros((len(histogram), len(histogram)))
        self.members = np.zeros(0, np.int64)
        self.repeats = np.zeros(0)

    @property
    def _inverse(self) -> np.ndarray:
        return self._storage[: len(self.members), : len(self.members)]

    def residual(self) -> np.ndarray:
        """Return the number of pieces of each length left unpacked by the current repeat counts."""
        return self._histogram - self._used(self.members, self.repeats)

    def admit(self, strategy_idx: int) -> bool:
        """Add a strategy with zero repeats, or return False if it is linearly dependent on the members."""
        column = self._used(np.array([strategy_idx]), np.ones(1))
        inner_products = self._per_member(column)
        projection = self._inverse @ inner_products
        schur_complement = column @ column - inner_products @ projection
        if schur_complement < 1e-9:
            return False
        self.members, self.repeats = np.append(self.members, strategy_idx), np.append(
            self.repeats, 0.0
        )
        inverse = self._inverse
        update_vector = np.append(projection, -1.0)
        inverse[-1] = inverse[:, -1] = 0
        inverse += np.outer(update_vector / schur_complement, update_vector)
        return True

    def settle(self) -> None:
        """Step to the members' least-squares solution, removing any whose repeat count reaches 0."""
        while True:
            step = self._inverse @ self._per_member(self.residual())
            infeasible = np.flatnonzero(self.repeats + step < 0)
            if not len(infeasible):
                self.repeats += step
                return
            step_sizes = self.repeats[infeasible] / -step[infeasible]
            self.repeats = np.maximum(self.repeats + step_sizes.min() * step, 0)
            self._release(infeasible[step_sizes.argmin()])

    def _release(self, index: int) -> None:
        inverse = self._inverse
        inverse -= np.outer(inverse[index] / inverse[index, index], inverse[index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        self.members[index], self.repeats[index] = self.members[-1], self.repeats[-1]
        self.members, self.repeats = self.members[:-1], self.repeats[:-1]

    def _used(self, members: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        lengths = self._candidates[members]
        weights = repeats[:, None] * (lengths > 0)
        return np.bincount(lengths.ravel(), weights.ravel(), len(self._histogram))

    def _per_member(self, values_by_length: np.ndarray) -> np.ndarray:
        return values_by_length[self._candidates[self.members]].sum(axis=1)


class _PackingPlan:
    """Accumulates slot assignments. Sequences with the same layout are tracked as one range of ids."""

    def __init__(self, histogram: np.ndarray):
        self._window = len(histogram) - 1
        self._left = histogram.tolist()
        self._sequences = 0
        self.slots: list[Slot] = []

    def repeat(self, strategy: Counter, repeat_count: int) -> None:
        """Pack up to ``repeat_count`` sequences with one strategy, limited by the remaining pieces."""
        repeat_count = min(
            repeat_count,
            *(self._left[length] // copies for length, copies in strategy.items())
        )
        if repeat_count:
            first_sequence = self._open(repeat_count).start
            offset = 0
            for length, copies in strategy.items():
                self._left[length] -= copies * repeat_count
                self.slots.append(
                    Slot(
                        length,
                        self._left[length],
                        copies * repeat_count,
                        copies,
                        first_sequence,
                        offset,
                        0,
                        length,
                    )
                )
                offset += length * copies

    def pack_rest(self, may_cut: bool) -> None:
        """Pack the remaining pieces using best-fit decreasing.

        If a piece fits in no sequence, a new one is allocated. With ``may_cut``, the minimum number of
        sequences is allocated up front instead: the piece is split to fill the emptiest sequence, and its
        remainder is requeued with the pieces of that size.
        """
        window = self._window
        sequences_by_capacity: list[list[range]] = [[] for _ in range(window + 1)]
        # (original length, ranks) entries, indexed by the number of tokens still to assign per piece.
        pending = [
            [(length, range(count))] if count else []
            for length, count in enumerate(self._left)
        ]
        if may_cut:
            total_tokens = sum(
                length * count for length, count in enumerate(self._left)
            )
            sequences_by_capacity[window].append(self._open(-(-total_tokens // window)))
        for size in range(window, 0, -1):
            while pending[size]:
                length, ranks = pending[size].pop()
                capacities = chain(
                    range(size, window + 1), range(size - 1, 0, -1) if may_cut else ()
                )
                capacity = next(
                    (
                        capacity
                        for capacity in capacities
                        if sequences_by_capacity[capacity]
                    ),
                    window,
                )
                taken = min(size, capacity)
                copies = min(capacity // taken, len(ranks))
                num_sequences = len(ranks) // copies
                sequence_ids = (
                    sequences_by_capacity[capacity].pop()
                    if sequences_by_capacity[capacity]
                    else self._open(num_sequences)
                )
                used_ids = sequence_ids[:num_sequences]
                unused_ids = sequence_ids[num_sequences:]
                assigned_ranks = ranks[: copies * len(used_ids)]
                unassigned_ranks = ranks[copies * len(used_ids) :]
                self.slots.append(
                    Slot(
                        length,
                        assigned_ranks.start,
                        len(assigned_ranks),
                        copies,
                        used_ids.start,
                        window - capacity,
                        length - size,
                        taken,
                    )
                )
                sequences_by_capacity[capacity - copies * taken].append(used_ids)
                if unused_ids:
                    sequences_by_capacity[capacity].append(unused_ids)
                if unassigned_ranks:
                    pending[size].append((length, unassigned_ranks))
                if taken < size:
                    pending[size - taken].append((length, assigned_ranks))

    def _open(self, num_sequences: int) -> range:
        self._sequences += num_sequences
        return range(self._sequences - num_sequences, self._sequences)
