"""Find and remove long repeated substrings using a distributed suffix array."""

from zoneflow.llm.repeats.removal import (
    MIN_BYTES,
    MIN_WORDS,
    remaining_text,
    remove_repeats,
    repeated_passages,
    repeated_spans,
    with_passages_cut,
    with_repeats_cut,
)

__all__ = [
    "MIN_BYTES",
    "MIN_WORDS",
    "remaining_text",
    "remove_repeats",
    "repeated_passages",
    "repeated_spans",
    "with_passages_cut",
    "with_repeats_cut",
]
