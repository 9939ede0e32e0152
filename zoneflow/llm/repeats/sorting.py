"""Sort a bucket's suffixes and detect repeated windows from the sort order."""

import numpy as np

from zoneflow.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
)

_WORD_BYTES = 8


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways on one key, and only rows equal to the pivot advance to
    the next key. All active segments are partitioned together to keep the work vectorised.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        segment_ids = lengths_to_run_ids(sizes)
        rows = order[positions]
        segment_offsets = lengths_to_offsets(sizes)[:-1]
        values = keys[rows, depths[segment_ids]]
        pivot = values[segment_offsets + rng.integers(sizes)][segment_ids]
        partitions = []
        for mask, depth_step in (
            (values < pivot, 0),
            (values == pivot, 1),
            (values > pivot, 0),
        ):
            sizes = np.add.reduceat(mask, segment_offsets, dtype=np.int64)
            order[concat_ranges(starts, sizes)] = rows[mask]
            partitions.append((starts, sizes, depths + depth_step))
            starts = starts + sizes
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


class SortedStrings:
    """Each string's sort ``rank``, and the longest common prefix (LCP) array in ``common``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        width = (int(lengths.max(initial=0)) // _WORD_BYTES + 1) * _WORD_BYTES
        padded = np.append(data, np.zeros(width, np.uint8))
        matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        matrix *= np.arange(width) < lengths[:, None]
        # Use length as the final sort key to distinguish padding from real zero bytes.
        keys = np.column_stack([matrix.view(">u8"), lengths.astype(np.uint64)])
        order = multikey_quicksort(keys)
        matrix, lengths = matrix[order], lengths[order]
        is_mismatch = matrix[1:] != matrix[:-1]
        is_mismatch[:, -1] = True
        min_lengths = np.minimum(lengths[1:], lengths[:-1])
        self.common = np.append(0, np.minimum(is_mismatch.argmax(axis=1), min_lengths))[
            : len(order)
        ]
        self.rank = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return a group id per string, shared by strings with the same first ``length`` bytes."""
        return np.cumsum(self.common < length)[self.rank]

    def longest_shared(self) -> np.ndarray:
        """Return the length of the longest prefix that each string shares with any other."""
        return np.maximum(self.common, np.roll(self.common, -1))[self.rank]


def compute_repeat_extents(
    suffixes: SortedStrings, reversed_prefixes: SortedStrings, window: int, core: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right extents of each anchor's repeated windows.

    A right extent of 0 means no repeat. The window starting ``left_length`` bytes before an anchor
    is repeated if another anchor matches that many bytes to the left and the rest of the window to
    the right.
    """
    right_lcp = suffixes.longest_shared()
    left_lcp = reversed_prefixes.longest_shared()
    anchor_count = len(right_lcp)
    left_extent, right_extent = np.zeros((2, anchor_count), np.int64)
    candidates = np.flatnonzero(right_lcp + left_lcp >= window)
    for left_length in range(window - core + 1):
        right_length = window - left_length
        eligible = candidates[
            (left_lcp[candidates] >= left_length)
            & (right_lcp[candidates] >= right_length)
        ]
        if len(eligible) < 2:
            continue
        window_ids = (
            suffixes.classes(right_length)[eligible] * (anchor_count + 1)
            + reversed_prefixes.classes(left_length)[eligible]
        )
        order = np.argsort(window_ids)
        is_first = is_run_start(window_ids[order])
        repeated = eligible[order[~(is_first & np.roll(is_first, -1))]]
        left_extent[repeated] = left_length
        right_extent[repeated] = np.maximum(right_extent[repeated], right_length)
    return left_extent, right_extent
