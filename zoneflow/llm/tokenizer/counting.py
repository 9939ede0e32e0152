"""Exact token counts without materialising the tokens.

Texts are split into fixed-size chunks, regardless of token boundaries, and the transducer scans all
chunks in parallel. A chunk's entry state is not known in advance, so it produces a *state map* from
each possible exit state of the previous chunk to its own exit state and token count. Maps compose
associatively, so a parallel prefix scan gives the exact cumulative count at the end of every chunk
(Ladner and Fischer, "Parallel Prefix Computation", 1980). One long text is therefore as fast to
process as many short ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from zoneflow.llm.arrays import lengths_to_offsets
from zoneflow.llm.kernels import apply_kernel, text_bytes, to_valid_utf8
from zoneflow.llm.tokenizer.model import PieceModel
from zoneflow.llm.tokenizer.transducer import END, START, Transducer

CHUNK_CHARS = 128
CONTEXT_TOKENS = 4096

# To bound memory, a task resets its transducer after compiling this many transitions.
_MAX_TRANSITIONS = 400_000


class _StateMaps(NamedTuple):
    """State maps with one row per chunk and one column per entry state. Unused states are -1."""

    entries: np.ndarray
    exits: np.ndarray
    counts: np.ndarray


def token_count(
    text_column: str, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> Column:
    """Count the tokens that ``encode`` would produce. Null or empty text counts as 0.

    Requires a BPE model. A unigram model has no deterministic transducer, since its best path can
    depend on arbitrarily distant text. The result does not depend on ``chunk_chars``.
    """
    if model.merges is None:
        raise ValueError(
            "a unigram model cannot be compiled; take the size of its encoding"
        )
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")
    transducer = None

    def count_tokens(texts: pa.Array) -> pa.Array:
        nonlocal transducer
        if transducer is None or len(transducer) > _MAX_TRANSITIONS:
            transducer = Transducer(model)
        symbols, chunk_offsets = _split_into_chunks(
            model.normalise(texts.to_pylist()), chunk_chars
        )
        cumulative_counts = np.append(
            0, _prefix_counts(_build_state_maps(transducer, symbols))
        )
        return pa.array(np.diff(cumulative_counts[chunk_offsets]))

    return apply_kernel(count_tokens, to_valid_utf8(text_column), "long")


def with_token_counts(
    docs: DataFrame,
    model: PieceModel,
    limit: int = CONTEXT_TOKENS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``)."""
    counts_df = docs.withColumns(
        {
            "n_bytes": length(text_bytes(text_column)).cast("long"),
            "n_tokens": token_count(text_column, model),
        }
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def _split_into_chunks(
    texts: list[str], chunk_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an END-padded symbol matrix, one column per chunk, and each text's chunk offset."""
    offsets = lengths_to_offsets(
        np.array([len(text) // chunk_chars + 1 for text in texts])
    )
    symbols = np.full(offsets[-1] * chunk_chars, END, np.int32)
    for text, start in zip(texts, (offsets * chunk_chars).tolist()):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), np.int32
        )
    return np.ascontiguousarray(symbols.reshape(-1, chunk_chars).T), offsets


def _build_state_maps(transducer: Transducer, symbols: np.ndarray) -> _StateMaps:
    """Scan each chunk from START, then from every exit state of the previous chunk."""
    num_chunks = symbols.shape[1]
    states = np.full(num_chunks, START)
    counts = np.zeros(num_chunks, np.int64)
    baseline = np.empty((len(symbols), 2, num_chunks), np.int32)
    for position, row in enumerate(symbols):
        states, emitted = transducer.step(states, row)
        counts += emitted
        baseline[position] = states, counts

    columns = [_StateMaps(np.full(num_chunks, START), states, counts)]
    while True:
        entry_states = np.append(-1, columns[-1].exits[:-1])
        entry_states[
            np.logical_or.reduce([entry_states == col.entries for col in columns])
        ] = -1
        if (entry_states < 0).all():
            return _StateMaps(*(np.stack(arrays, axis=1) for arrays in zip(*columns)))
        columns.append(
            _scan_until_converged(transducer, symbols, entry_states, baseline)
        )


def _scan_until_converged(
    transducer: Transducer,
    symbols: np.ndarray,
    entry_states: np.ndarray,
    baseline: np.ndarray,
) -> _StateMaps:
    """Scan chunks from ``entry_states``, reusing the scan from START once the states converge."""
    exit_states = entry_states.copy()
    counts = np.zeros_like(entry_states)
    final_states, final_counts = baseline[-1]
    active = np.flatnonzero(entry_states >= 0)
    for row, (baseline_states, baseline_counts) in zip(symbols, baseline):
        exit_states[active], emitted = transducer.step(exit_states[active], row[active])
        counts[active] += emitted
        has_converged = exit_states[active] == baseline_states[active]
        converged = active[has_converged]
        active = active[~has_converged]
        exit_states[converged] = final_states[converged]
        counts[converged] += final_counts[converged] - baseline_counts[converged]
        if not len(active):
            break
    return _StateMaps(entry_states, exit_states, counts)


def _prefix_counts(maps: _StateMaps) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk, using a parallel prefix scan."""
    # ``next_column`` maps each exit state to its column in the next chunk's state map.
    next_column = np.zeros_like(maps.exits)
    counts = maps.counts.copy()
    for column in range(maps.entries.shape[1]):
        next_column[:-1][maps.exits[:-1] == maps.entries[1:, [column]]] = column
    stride = 1
    while stride < len(counts):
        indices = next_column[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], indices, 1
        )
        next_column[stride:] = np.take_along_axis(next_column[stride:], indices, 1)
        stride *= 2
    return counts[:, 0]
