"""Sparse suffix array that finds every duplicate fixed-length byte window.

Each window is anchored at its minimizer (the position with the lowest hash), so equal windows have their
anchors at the same offset. Adjacent windows usually share an anchor. Only the suffixes at anchors are sorted,
each stored with the bytes of its windows. For 100-byte windows, that is about one suffix in 40.
Two windows are equal if and only if they match for enough bytes both after and before their anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattmill.llm.buffers import sizes_to_offsets, positions_within_runs

WINDOWS_PER_CHUNK = 1 << 15
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor selection and suffix record layout for a given window length."""

    window: int

    @property
    def lead(self) -> int:
        """Length of the prefix used to bucket a suffix. Every window contains this many bytes from its anchor."""
        return max(min(self.window, 8), self.window // 5)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.window - self.lead

    @cached_property
    def record(self) -> np.dtype:
        """Record dtype for a suffix whose windows start ``nearest`` to ``farthest`` bytes before ``position``.

        ``context`` has the anchor at index ``reach`` and is zeroed outside those windows. It is padded so
        that the fields before ``doc_id`` can be compared as 64-bit words.
        """
        width = self.reach + self.window
        key_fields = [
            ("context", "u1", (width + (4 - width) % 8,)),
            ("nearest", "<u2"),
            ("farthest", "<u2"),
        ]
        return np.dtype([*key_fields, ("doc_id", "<i8"), ("position", "<i8")])

    def leads(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the first ``lead`` bytes of each suffix as a sortable byte string."""
        prefixes = suffixes["context"][:, self.reach : self.reach + self.lead]
        return np.ascontiguousarray(prefixes).view(f"S{self.lead}").ravel()

    def suffixes(
        self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bounded-size chunks of suffix records that cover every window of the texts exactly once."""
        width = self.record["context"].shape[0]
        padded = np.concatenate(
            [np.zeros(self.reach, np.uint8), data, np.zeros(width + 8, np.uint8)]
        )
        contexts = sliding_window_view(padded, width)
        tail_masks = sliding_window_view(np.repeat(np.uint8([0, 255]), width), width)[
            ::-1
        ]
        run_breaks = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        num_windows = len(data) - self.window + 1
        for chunk_start in range(0, num_windows, WINDOWS_PER_CHUNK):
            chunk_size = min(WINDOWS_PER_CHUNK, num_windows - chunk_start)
            anchors = self._anchors(padded[self.reach + chunk_start :], chunk_size)
            is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            is_run_start[
                run_breaks[
                    slice(
                        *np.searchsorted(
                            run_breaks, [chunk_start, chunk_start + chunk_size]
                        )
                    )
                ]
                - chunk_start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            run_ends = np.append(run_starts[1:], chunk_size) - 1
            doc_idx = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
            within_doc = chunk_start + run_starts + self.window <= offsets[doc_idx + 1]
            run_starts = run_starts[within_doc]
            run_ends = run_ends[within_doc]
            doc_idx = doc_idx[within_doc]

            run_anchors = anchors[run_starts]
            min_offset = run_anchors - run_ends
            max_offset = run_anchors - run_starts
            window_mask = (
                tail_masks[self.reach - max_offset]
                & ~tail_masks[self.reach - min_offset + self.window]
            )
            records = np.empty(len(run_anchors), self.record)
            records["context"] = contexts[chunk_start + run_anchors] & window_mask
            records["nearest"], records["farthest"] = min_offset, max_offset
            records["doc_id"], records["position"] = (
                doc_ids[doc_idx],
                chunk_start + run_anchors - offsets[doc_idx],
            )
            yield records

    def spans(
        self,
        suffixes: np.ndarray,
        min_offset: np.ndarray | int,
        max_offset: np.ndarray | int,
    ) -> np.ndarray:
        """Return one span per suffix covering the windows at both offsets, which always overlap at the anchor."""
        spans = np.empty(len(suffixes), SPAN_DTYPE)
        spans["doc_id"] = suffixes["doc_id"]
        spans["start"] = suffixes["position"] - max_offset
        spans["end"] = suffixes["position"] - min_offset + self.window
        return spans

    def drop_copies(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate records with identical windows. Return the earliest records and the duplicates' spans."""
        words = suffixes.view(np.uint64).reshape(
            len(suffixes), self.record.itemsize // 8
        )
        keys = words[:, :-2]
        hashes = keys @ np.cumprod(np.full(keys.shape[1], _HASH_MULTIPLIER))
        order = np.lexsort((suffixes["position"], suffixes["doc_id"], hashes))
        hash_matches = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        candidates = order[hash_matches + 1]
        words_equal = words[candidates] == words[order[hash_matches]]
        is_duplicate = words_equal[:, :-2].all(axis=1)
        duplicates = suffixes.take(candidates[is_duplicate & ~words_equal.all(axis=1)])
        deduped = suffixes.take(
            np.delete(np.arange(len(suffixes)), candidates[is_duplicate])
        )
        return deduped, self.spans(
            duplicates, duplicates["nearest"], duplicates["farthest"]
        )

    def compare(
        self, suffixes: np.ndarray, on_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Sort one bucket and yield its duplicate spans as ``(spans, None)``.

        Suffixes flagged ``on_boundary`` may have matches in other buckets. Any of their windows that are
        first occurrences in this bucket are also yielded, as ``(spans, window_bytes)``.
        """
        right_context = suffixes["context"][:, self.reach : self.reach + self.window]
        order = multikey_quicksort(right_context)
        lcp = compute_lcp_array(right_context[order])
        max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
        order = order[
            (max_lcp >= self.window - suffixes["farthest"][order]) | on_boundary[order]
        ]
        suffixes = suffixes.take(order)
        on_boundary = on_boundary[order]
        right_lcp = compute_lcp_array(right_context[order])

        left_context = suffixes["context"][:, : self.reach][:, ::-1]
        left_order = multikey_quicksort(left_context)
        left_lcp = compute_lcp_array(left_context[left_order])
        left_rank = np.argsort(left_order)
        doc_id = suffixes["doc_id"].copy()
        position = suffixes["position"].copy()
        corpus_order = np.lexsort((position, doc_id))
        min_offset = suffixes["nearest"][corpus_order]
        max_offset = suffixes["farthest"][corpus_order]

        min_dup_offset = np.full(len(order), self.reach)
        max_dup_offset = np.full(len(order), -1)
        for offset in range(self.reach + 1):
            rows = corpus_order[(min_offset <= offset) & (offset <= max_offset)]
            right_group = np.cumsum(right_lcp < self.window - offset)[rows]
            left_group = np.cumsum(left_lcp < offset)[left_rank[rows]]
            groups = np.unique_all(right_group * (len(order) + 1) + left_group)
            earliest = rows[groups.indices[groups.inverse_indices]]
            is_duplicate = (doc_id[rows] != doc_id[earliest]) | (
                position[rows] != position[earliest]
            )
            dup_rows = rows[is_duplicate]
            min_dup_offset[dup_rows], max_dup_offset[dup_rows] = (
                np.minimum(min_dup_offset[dup_rows], offset),
                offset,
            )
            if len(
                unresolved := suffixes.take(rows[~is_duplicate & on_boundary[rows]])
            ):
                windows = unresolved["context"][:, self.reach - offset :][
                    :, : self.window
                ]
                yield self.spans(unresolved, offset, offset), windows
        matched_rows = np.flatnonzero(max_dup_offset >= 0)
        yield self.spans(
            suffixes.take(matched_rows),
            min_dup_offset[matched_rows],
            max_dup_offset[matched_rows],
        ), None

    def _anchors(self, data: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the leftmost minimum-hash position within ``reach`` for each of the first ``num_windows`` windows."""
        num_positions = num_windows + self.reach
        keys = np.ndarray(num_positions, "<u8", data, strides=(1,)) << np.uint64(
            8 * max(8 - self.lead, 0)
        )
        keys *= _HASH_MULTIPLIER
        keys &= ~_POSITION_MASK
        keys |= np.arange(num_positions, dtype=np.uint64)
        covered = 1
        while (step := min(covered, self.reach + 1 - covered)) > 0:
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        return (keys & _POSITION_MASK).view(np.int64)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using Bentley-Sedgewick multikey quicksort.

    Each partition is split three ways on the pivot's 8-byte key at the current depth, and only rows equal
    to the pivot advance to the next 8 bytes. All partitions are split in the same vectorized pass.
    """
    num_rows, width = strings.shape
    depth_limit = width // 8 + 1
    padded = np.zeros((num_rows, depth_limit * 8), np.uint8)
    padded[:, :width] = strings
    keys = padded.view(">u8").astype(np.uint64).ravel()
    rng = np.random.default_rng(0)

    order, rows = np.empty(num_rows, np.int64), np.arange(num_rows)
    start = np.array([0])
    size = np.array([num_rows])
    depth = np.array([0])
    while len(rows):
        offsets = sizes_to_offsets(size)[:-1]
        values = keys[rows * depth_limit + np.repeat(depth, size)]
        pivots = np.repeat(values[offsets + rng.integers(size)], size)
        below, equal, above = values < pivots, values == pivots, values > pivots
        n_below, n_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (below, equal)
        )
        rows = np.concatenate([rows.compress(mask) for mask in (below, equal, above)])
        start = np.concatenate([start, start + n_below, start + n_below + n_equal])
        size = np.concatenate([n_below, n_equal, size - n_below - n_equal])
        depth = np.concatenate([depth, depth + 1, depth])

        done = (size <= 1) | (depth == depth_limit)
        is_sorted = np.repeat(done, size)
        order[
            np.repeat(start[done], size[done]) + positions_within_runs(size[done])
        ] = rows[is_sorted]
        rows, start, size, depth = (
            rows[~is_sorted],
            start[~done],
            size[~done],
            depth[~done],
        )
    return order


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row with the previous row; 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them sorted by document and start offset."""
    if not len(spans):
        return spans
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    doc_base = sizes_to_offsets(spans["doc_id"][1:] != spans["doc_id"][:-1]) << 32
    running_max_end = np.maximum.accumulate(doc_base + spans["end"])
    group_starts = np.flatnonzero(
        doc_base + spans["start"] > np.concatenate([[-1], running_max_end[:-1]])
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged
