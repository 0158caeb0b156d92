"""Blocks of binned examples and the per-partition aggregations over them.

A numeric feature is stored as its bin index: the number of split candidates below its value. All one-hot
indicators of a categorical feature share one column, which holds the 1-based index of the active
indicator, or 0 if none is set. Including its label and weight, an example takes about 30 bytes,
regardless of the number of sites and use types.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Blocks are small enough for the JVM to store without wasting memory, and are aggregated in batches.
BLOCK_ROWS = 10_000
_BLOCKS_PER_BATCH = 6
_MAX_COMPARED_NODES = 127


class Block(NamedTuple):
    """A block of examples. ``bins`` has shape (columns, examples) and ``residuals`` has shape (boosters, examples).

    ``squares`` holds the per-leaf sum of squared errors of each booster's latest tree, concatenated in order.
    """

    bins: np.ndarray
    residuals: np.ndarray
    weight: np.ndarray
    squares: np.ndarray | None = None


class FlatTree(NamedTuple):
    """A tree as arrays indexed by node ID. Examples go to ``left``, or to ``left + 1`` if ``turns`` is set for their bin.

    A leaf points to itself. ``fit`` is the index of the residual row that the tree is fitted to.
    """

    fit: int
    depth: int
    column: np.ndarray
    left: np.ndarray
    turns: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf node that each example reaches."""
        example_count = bins.shape[1]
        if len(self.left) <= _MAX_COMPARED_NODES:
            return self._leaves_by_comparing(bins)
        child_lookup = (self.left[:, None] + self.turns).ravel()
        column_offsets = self.column * example_count
        example_indices = np.arange(example_count)
        node_ids = np.zeros(example_count, np.intp)
        for _ in range(self.depth):
            node_ids = child_lookup.take(
                node_ids * self.turns.shape[1]
                + bins.take(column_offsets.take(node_ids) + example_indices)
            )
        return node_ids

    def _leaves_by_comparing(self, bins: np.ndarray) -> np.ndarray:
        """Evaluate every split on all examples, which is faster than per-example lookups for small trees."""
        node_ids = np.zeros(bins.shape[1], np.uint8)
        for node_id, (left_id, split_bin) in enumerate(
            zip(self.left.tolist(), self.turns.argmax(axis=1).tolist())
        ):
            if left_id != node_id:
                column_bins = bins[self.column[node_id]]
                goes_right = (
                    column_bins >= split_bin
                    if self.turns[node_id, -1]
                    else column_bins == split_bin
                )
                node_ids += (node_ids == node_id).view(np.uint8) * (
                    goes_right.view(np.uint8) + (left_id - node_id)
                )
        return node_ids.astype(np.intp)


def histograms(
    blocks: Iterable[Block],
    trees: Sequence[tuple[FlatTree, Sequence[int]]],
    edges: Sequence[int],
    unit: float,
) -> Iterator[np.ndarray]:
    """Compute the row count, total weight and weighted residual sum per bin for the requested nodes of each tree.

    Consecutive ``edges`` delimit each column's bins. Residuals are quantized to multiples of ``unit``, so
    the sums are exact and independent of row order and partitioning.
    """
    histograms_by_tree = [
        np.zeros((3, len(node_ids), edges[-1])) for _, node_ids in trees
    ]
    for batch in batched(blocks, _BLOCKS_PER_BATCH):
        bins, residuals, weights = (
            np.concatenate(arrays, axis=-1)
            for arrays in zip(*(block[:3] for block in batch))
        )
        for tree_histograms, (tree, node_ids) in zip(histograms_by_tree, trees):
            node_to_slot = np.full(len(tree.left), -1)
            node_to_slot[node_ids] = np.arange(len(node_ids))
            slots = node_to_slot.take(tree.leaves(bins))
            selected_indices = np.flatnonzero(slots >= 0)
            selected_weights = weights.take(selected_indices).astype(float)
            weighted_residuals = (
                np.rint(residuals[tree.fit].take(selected_indices) / unit)
                * unit
                * selected_weights
            )
            selected_bins = (
                bins
                if len(selected_indices) == len(slots)
                else bins.take(selected_indices, axis=1)
            )
            _accumulate_histograms(
                tree_histograms,
                selected_bins,
                edges,
                slots.take(selected_indices),
                selected_weights,
                weighted_residuals,
            )
    yield np.concatenate(histograms_by_tree, axis=1)


def _accumulate_histograms(
    tree_histograms: np.ndarray,
    bins: np.ndarray,
    edges: Sequence[int],
    slots: np.ndarray,
    weights: np.ndarray,
    weighted_residuals: np.ndarray,
) -> None:
    """Add each example, in place, to the per-column histograms of the node given by ``slots``."""
    is_weighted = (weights != 1).any()
    # Pack weights and weighted residuals into complex numbers to accumulate both in one pass.
    packed_stats = weights + 1j * weighted_residuals
    flat_indices = np.empty_like(slots)
    for column_bins, (start, end) in zip(bins, pairwise(edges)):
        np.multiply(slots, end - start, out=flat_indices)
        flat_indices += column_bins
        bin_sums = np.zeros((tree_histograms.shape[1], end - start), complex)
        np.add.at(bin_sums.ravel(), flat_indices, packed_stats)
        counts = (
            np.bincount(flat_indices, minlength=bin_sums.size).reshape(bin_sums.shape)
            if is_weighted
            else bin_sums.real
        )
        tree_histograms[:, :, start:end] += counts, bin_sums.real, bin_sums.imag


def corrected(block: Block, trees: Sequence[tuple[FlatTree, np.ndarray]]) -> Block:
    """Return the block with one updated residual row per tree: the previous residuals minus the leaf outputs."""
    residuals = np.empty((len(trees), len(block.weight)))
    squared_errors = []
    for residual, (tree, outputs) in zip(residuals, trees):
        leaf_ids = tree.leaves(block.bins)
        np.subtract(block.residuals[tree.fit], outputs.take(leaf_ids), out=residual)
        squared_errors.append(
            np.bincount(leaf_ids, block.weight * residual**2, len(outputs))
        )
    return block._replace(residuals=residuals, squares=np.concatenate(squared_errors))


def to_column_major(compact: pa.ListArray) -> np.ndarray:
    """Convert equal-length feature lists to an array of shape (columns, examples)."""
    return compact.flatten().to_numpy().reshape(len(compact), -1).T


def _count_below(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the thresholds below each value with a vectorized binary search, three times as fast as ``searchsorted``."""
    step = 1 << len(thresholds).bit_length()
    padded_thresholds, values, counts = (
        np.full(step, np.inf),
        values.astype(float),
        np.zeros(len(values), np.intp),
    )
    padded_thresholds[1 : len(thresholds) + 1] = thresholds
    while step := step // 2:
        counts += (padded_thresholds[step:].take(counts) < values) * step
    return counts


def packed(
    batches: Iterable[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    bin_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Bin the compact features and serialize them with the labels and weights into one binary row per block."""
    for batch in batches:
        for offset in range(0, len(batch), BLOCK_ROWS):
            label, weight, compact = batch.slice(offset, BLOCK_ROWS).columns
            columns = to_column_major(compact)
            bins = np.array(
                [*map(_count_below, thresholds, columns), *columns[len(thresholds) :]],
                bin_type,
            )
            fields = {
                "bins": bins,
                "label": label.to_numpy(),
                "weight": weight.to_numpy(),
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in fields.items()}
            )


def from_bytes(fields: Sequence[bytes], bin_type: np.dtype) -> Block:
    """Deserialize a block from the bytes of its bins, labels and integer weights."""
    bins, label, weight = map(np.frombuffer, fields, (bin_type, np.float64, np.int64))
    return Block(
        bins.reshape(-1, len(label)),
        label[None],
        weight.astype(np.min_scalar_type(weight.max())),
    )
