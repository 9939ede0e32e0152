"""Ragged NumPy and Arrow arrays, for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for every row that differs from the one before it."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def index_within_run(keys: np.ndarray) -> np.ndarray:
    """How many equal keys come directly before each key."""
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(positions * is_run_start(keys))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``; a heavier element has one to itself."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of each string, or the elements of each list; 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the strings' offsets in them. Null is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(get_lengths(strings))
    if offsets[-1] == 0:
        return np.zeros(0, np.uint8), offsets
    _, starts, data = strings.buffers()
    first = np.frombuffer(starts, np.int64)[strings.offset]
    return np.frombuffer(data, np.uint8, offsets[-1], first), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`bytes_of`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Lists of the given lengths, cut from ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chain_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The unsigned 64-bit hash of a sequence, from the hashes of its two parts."""
    mixed = left * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _MIX_MULTIPLIER
    return mixed
