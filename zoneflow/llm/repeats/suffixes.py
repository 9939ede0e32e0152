"""Select the suffixes to sort using winnowing.

A *window* is a substring of the minimum repeat length. Sorting one suffix per window would shuffle
hundreds of times the corpus size. Instead, each window gets a content-defined *anchor*: the start
of its *core*-length substring with the minimum hash, taking the leftmost on ties (Schleimer,
Wilkerson and Aiken, 2003). Identical windows select the same offset, and adjacent windows usually
share an anchor. The anchored suffixes, together with the preceding bytes that their windows cover,
therefore represent all windows exactly. Hashes only select suffixes; matching compares bytes.
"""

from typing import NamedTuple

import numpy as np

from zoneflow.llm.arrays import chain_hash, is_run_start, concat_ranges

# Windows anchored per chunk, sized so that the working arrays fit in the CPU cache.
_STRIDE = 1 << 15

_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Anchors at ``position``, whose windows cover ``start`` to ``end`` in the concatenated texts.

    Anchors of identical windows have the same ``fingerprint``.
    """

    text: np.ndarray
    start: np.ndarray
    position: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Anchors":
        return Anchors(*(column[rows] for column in self))


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, core: int
) -> Anchors:
    """Return the anchors of all windows within a single text. Each window has exactly one."""
    window_count = len(data) - window + 1
    if window_count <= 0:
        return Anchors(*np.zeros((len(Anchors._fields), 0), np.int64))
    chunk_runs = [
        _anchor_runs(
            data[chunk_start : chunk_start + _STRIDE + window - 1],
            chunk_start,
            window,
            core,
        )
        for chunk_start in range(0, window_count, _STRIDE)
    ]
    run_starts, positions, fingerprints = map(np.concatenate, zip(*chunk_runs))
    is_new = is_run_start(positions)
    run_starts = run_starts[is_new]
    positions = positions[is_new]
    fingerprints = fingerprints[is_new]

    # Every window contains its anchor, so keep only the windows within the anchor's own text.
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(run_starts, offsets[text_indices])
    ends = np.minimum(
        np.append(run_starts[1:], window_count) - 1 + window, offsets[text_indices + 1]
    )
    return Anchors(text_indices, starts, positions, ends, fingerprints).take(
        ends - starts >= window
    )


def extract_anchor_bytes(data: np.ndarray, anchors: Anchors) -> np.ndarray:
    """Concatenate the byte ranges covered by each anchor's windows."""
    return data[concat_ranges(anchors.start, anchors.end - anchors.start)]


def _anchor_runs(
    data: np.ndarray, chunk_start: int, window: int, core: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, anchor position and core hash of each run of windows sharing an anchor."""
    hashes = _rolling_reduce(data.astype(np.uint64) + np.uint64(1), core, chain_hash)
    packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _rolling_reduce(packed_keys, window - core + 1, np.minimum)
    run_starts = np.flatnonzero(is_run_start(min_keys))
    positions = (min_keys[run_starts] & _POSITION_MASK).astype(np.int64)
    return (
        chunk_start + run_starts,
        chunk_start + positions,
        hashes[positions].view(np.int64),
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling. The final two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
