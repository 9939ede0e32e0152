"""Encode each word as a fixed-width code, so that word counts map directly to byte lengths.

A code holds 42 bits of its word's hash. Only its first byte has the high bit set, so matching byte
sequences always have the same alignment to code boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zoneflow.llm.arrays import (
    get_lengths,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    struct_array,
)
from zoneflow.llm.kernels import ROW_KEY, slice_batches
from zoneflow.llm.words import whitespace_token_offsets, tokenise_whitespace

CODE_BYTES = 6


def codes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word codes and each text's byte offset into them."""
    words = tokenise_whitespace(texts)
    codes = words.hashes().view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES] & 0x7F
    codes[:, 0] |= 0x80
    return codes.ravel(), lengths_to_offsets(words.counts * CODE_BYTES)


def locate_in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map encoded ``spans`` to the byte ranges in ``text`` of the words they fully cover."""
    for batch in slice_batches(batches, "text"):
        starts, ends, word_counts = whitespace_token_offsets(batch["text"])
        span_counts = get_lengths(batch["spans"])
        spans = batch["spans"].flatten()
        word_offsets = lengths_to_offsets(word_counts)[lengths_to_run_ids(span_counts)]
        first_words = (
            word_offsets
            + (spans.field("start").to_numpy() + CODE_BYTES - 1) // CODE_BYTES
        )
        last_words = word_offsets + spans.field("end").to_numpy() // CODE_BYTES - 1
        byte_spans = struct_array(
            start=pa.array(starts[first_words], pa.int32()),
            end=pa.array(ends[last_words], pa.int32()),
        )
        yield batch.select(ROW_KEY).append_column(
            "spans", list_array(byte_spans, span_counts)
        )
