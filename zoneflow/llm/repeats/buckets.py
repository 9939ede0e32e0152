"""``mapInArrow`` kernels for extracting suffixes from texts and sorting them in buckets.

Both stages emit the document key followed by :data:`STRETCH_FIELDS`. A row with null ``content``
is a repeated byte span from ``start`` to ``end``. Any other row is a suffix still to be sorted,
which begins at byte offset ``anchor`` in ``content``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from zoneflow.llm.arrays import (
    binary_array,
    bytes_of,
    lengths_to_offsets,
    lengths_to_run_ids,
    slice_by_weight,
)
from zoneflow.llm.kernels import ROW_KEY, SLICE_BYTES, slice_batches
from zoneflow.llm.repeats.sorting import SortedStrings, compute_repeat_extents
from zoneflow.llm.repeats.suffixes import Anchors, extract_anchor_bytes, find_anchors

STRETCH_FIELDS = "start int, end int, anchor int, content binary"
FINGERPRINT_FIELDS = "position int, fingerprint long"

# Encodes texts as a byte buffer to search, plus per-text offsets. Positions count encoded bytes.
TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def fingerprint_texts(
    batches: Iterator[pa.RecordBatch], window: int, core: int, spell: TextEncoder
) -> Iterator[pa.RecordBatch]:
    """Emit one :data:`FINGERPRINT_FIELDS` row per anchor in each ``text``."""
    for batch in slice_batches(batches, "text"):
        data, offsets = spell(batch["text"])
        anchors = find_anchors(data, offsets, window, core)
        positions = pa.array(anchors.position - offsets[anchors.text], pa.int32())
        yield _build_keyed_batch(
            batch, anchors.text, position=positions, fingerprint=anchors.fingerprint
        )


def suffixes_of_texts(
    batches: Iterator[pa.RecordBatch], window: int, core: int, spell: TextEncoder
) -> Iterator[pa.RecordBatch]:
    """Emit the anchored suffixes of each ``text``, skipping positions listed in ``unique``."""
    for batch in slice_batches(batches, "text"):
        data, offsets = spell(batch["text"])
        anchors = find_anchors(data, offsets, window, core)
        unique_counts = batch["unique"].value_lengths().fill_null(0).to_numpy()
        unique_positions = (
            batch["unique"].flatten().to_numpy()
            + offsets[lengths_to_run_ids(unique_counts)]
        )
        anchors = anchors.take(~np.isin(anchors.position, unique_positions))
        yield from _deduplicate_suffixes(batch, data, anchors, -offsets[:-1])


def sort_range(
    batches: Iterator[pa.RecordBatch],
    window: int,
    core: int,
    next_core: int,
    bucket_bytes: float,
) -> Iterator[pa.RecordBatch]:
    """Sort a partition's suffixes in buckets. Multiple buckets require input sorted by core."""
    buffered, buffered_bytes = [], 0
    for batch in slice_batches(batches, "content", min(bucket_bytes, SLICE_BYTES)):
        if buffered_bytes >= bucket_bytes:
            yield from _sort_bucket(
                pa.concat_batches(buffered), window, core, next_core
            )
            # The final pass cannot defer boundary matches, so carry over the bucket's last window.
            buffered = [buffered[-1][-1:]] if core == window else []
            buffered_bytes = 0
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield from _sort_bucket(pa.concat_batches(buffered), window, core, next_core)


def _sort_bucket(
    bucket: pa.RecordBatch, window: int, core: int, next_core: int
) -> Iterator[pa.RecordBatch]:
    """Emit a bucket's repeated spans and the boundary suffixes to compare in the next pass.

    Only suffixes that share the bucket's first or last core can have matches in other buckets.
    Their windows are re-anchored with a longer core, which spreads even a heavily skewed core over
    the buckets of the next pass. Once the core spans the whole window, no suffixes are deferred.
    """
    first_indices, is_duplicate = _copies(bucket["content"])
    duplicates = np.flatnonzero(is_duplicate)
    yield _build_span_batch(
        bucket,
        duplicates,
        *(bucket[name].to_numpy()[duplicates] for name in ("start", "end"))
    )

    bucket = bucket.take(first_indices)
    data, offsets = bytes_of(bucket["content"])
    anchor_offsets = bucket["anchor"].to_numpy()
    positions = offsets[:-1] + anchor_offsets
    suffixes = SortedStrings(data, positions, offsets[1:] - positions)
    reversed_prefixes = SortedStrings(data[::-1], len(data) - positions, anchor_offsets)
    left_extent, right_extent = compute_repeat_extents(
        suffixes, reversed_prefixes, window, core
    )
    matched = np.flatnonzero(right_extent)
    doc_positions = (bucket["start"].to_numpy() + anchor_offsets)[matched]
    yield _build_span_batch(
        bucket,
        matched,
        doc_positions - left_extent[matched],
        doc_positions + right_extent[matched],
    )

    if core < window:
        core_ids = suffixes.classes(core)
        boundary_suffixes = bucket.filter(
            (core_ids == core_ids.min()) | (core_ids == core_ids.max())
        )
        for batch in slice_batches(iter([boundary_suffixes]), "content"):
            data, offsets = bytes_of(batch["content"])
            anchors = find_anchors(data, offsets, window, next_core)
            shifts = batch["start"].to_numpy() - offsets[:-1]
            yield from _deduplicate_suffixes(batch, data, anchors, shifts)


def _deduplicate_suffixes(
    batch: pa.RecordBatch, data: np.ndarray, anchors: Anchors, shifts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit suffix rows for the anchors, deduplicated within each chunk before the shuffle.

    Anchors with identical content are reported as repeated spans, and only one copy is shuffled.
    ``shifts`` holds, for each batch row, the offset from ``data`` positions to document positions.
    """
    for chunk_slice in slice_by_weight(anchors.end - anchors.start, 2 * SLICE_BYTES):
        chunk = anchors.take(chunk_slice)
        starts = chunk.start + shifts[chunk.text]
        ends = chunk.end + shifts[chunk.text]
        contents = binary_array(
            extract_anchor_bytes(data, chunk), lengths_to_offsets(ends - starts)
        )
        first_indices, is_duplicate = _copies(contents)
        yield _build_span_batch(
            batch, chunk.text[is_duplicate], starts[is_duplicate], ends[is_duplicate]
        )
        yield _build_keyed_batch(
            batch,
            chunk.text[first_indices],
            start=pa.array(starts[first_indices], pa.int32()),
            end=pa.array(ends[first_indices], pa.int32()),
            anchor=pa.array((chunk.position - chunk.start)[first_indices], pa.int32()),
            content=contents.take(first_indices),
        )


def _copies(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value and a mask of all non-unique rows."""
    codes = contents.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices, counts[codes] > 1


def _build_span_batch(
    batch: pa.RecordBatch, indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of repeated spans, merging overlaps. Each source row's spans must be sorted."""
    is_span_start = np.ones(len(indices), bool)
    is_span_start[1:] = (indices[1:] != indices[:-1]) | (starts[1:] > ends[:-1])
    return _build_keyed_batch(
        batch,
        indices[is_span_start],
        start=pa.array(starts[is_span_start], pa.int32()),
        end=pa.array(ends[np.roll(is_span_start, -1)], pa.int32()),
        anchor=pa.nulls(is_span_start.sum(), pa.int32()),
        content=pa.nulls(is_span_start.sum(), pa.binary()),
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, indices: np.ndarray, **columns: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(indices) for name in ROW_KEY} | columns
    )
