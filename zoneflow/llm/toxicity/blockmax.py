"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011).

Examples are split into blocks, and each term's posting list into one *run* per block, stored with
its maximum weight. For a query, these maxima give an upper bound on the cosine similarity of every
example in a block. Blocks are scored by descending bound until none can improve the top k.
"""

from typing import NamedTuple

import numpy as np

from zoneflow.llm.arrays import (
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
    slice_by_weight,
)

BLOCK_EXAMPLES = 64
NO_EXAMPLE = -1

# Queries are batched so that their bounds and postings total at most this many elements.
_MAX_WORKING_ELEMENTS = 1 << 22
_MAX_BLOCKS_PER_BATCH = 16


class Sparse(NamedTuple):
    """A sparse COO matrix with ``size`` rows and positive entries, sorted by row and then term."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def part(self, rows: slice) -> "Sparse":
        entries = slice(*np.searchsorted(self.rows, [rows.start, rows.stop]))
        size = rows.stop - rows.start
        return Sparse(
            size,
            self.rows[entries] - rows.start,
            self.terms[entries],
            self.values[entries],
        )


class BlockMaxIndex:
    """An inverted index of unit vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, examples: Sparse, term_count: int, block_size: int = BLOCK_EXAMPLES
    ):
        order = np.lexsort((examples.rows, examples.terms))
        terms = examples.terms[order]
        self._weights = examples.values[order]
        blocks, self._places = np.divmod(examples.rows[order], block_size)
        self._block_examples = block_size
        self._blocks = examples.size // block_size + 1
        run_starts = np.flatnonzero(is_run_start(terms, blocks))
        self._run_starts = np.append(run_starts, len(terms))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_runs = np.searchsorted(terms[run_starts], np.arange(term_count + 1))
        self.blocks_scored = 0

    def nearest(self, queries: Sparse, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest examples and cosines, breaking ties by lowest index.

        Examples with no shared term are excluded; rows are padded with ``NO_EXAMPLE`` and 0.
        """
        posting_counts = np.diff(self._run_starts[self._term_runs])[queries.terms]
        overhead = self._blocks + _MAX_BLOCKS_PER_BATCH * self._block_examples
        costs = (
            np.bincount(queries.rows, posting_counts, queries.size).astype(np.int64)
            + overhead
        )
        examples = np.full((queries.size, k), NO_EXAMPLE)
        cosines = np.zeros((queries.size, k))
        for batch in slice_by_weight(costs, _MAX_WORKING_ELEMENTS):
            self._search(queries.part(batch), examples[batch], cosines[batch])
        return examples, cosines

    def _search(
        self, queries: Sparse, examples: np.ndarray, cosines: np.ndarray
    ) -> None:
        # Expand the queries to one element per (query, term, run of that term).
        run_counts = np.diff(self._term_runs)[queries.terms]
        runs = concat_ranges(self._term_runs[queries.terms], run_counts)
        entries = lengths_to_run_ids(run_counts)
        query_ids = queries.rows[entries]
        weights = queries.values[entries]
        flat_idx = query_ids * self._blocks + self._run_blocks[runs]
        # Bounds and cosines sum terms in the same order, so rounding cannot invalidate a bound.
        bounds = np.bincount(
            flat_idx, weights * self._run_maxima[runs], queries.size * self._blocks
        )
        bounds = bounds.reshape(queries.size, self._blocks)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        block_ranks = np.argsort(block_order, axis=1).ravel()[flat_idx]

        active, rank = np.arange(queries.size), 0
        while rank < self._blocks:
            block = block_order[active, rank]
            bound = bounds[active, block]
            kth_cosine = cosines[active, -1]
            may_win_tie = block * self._block_examples < examples[active, -1]
            active = active[(bound > kth_cosine) | (bound == kth_cosine) & may_win_tie]
            if not len(active):
                return
            blocks = block_order[
                active, rank : rank + min(rank + 1, _MAX_BLOCKS_PER_BATCH)
            ]
            block_count = blocks.shape[1]
            selected = np.flatnonzero(
                (block_ranks >= rank) & (block_ranks < rank + block_count)
            )
            selected = selected[np.isin(query_ids[selected], active)]
            slots = (
                np.searchsorted(active, query_ids[selected]) * block_count
                + block_ranks[selected]
                - rank
            )
            scores = self._score(runs[selected], weights[selected], slots, blocks.size)
            candidates = blocks[:, :, None] * self._block_examples + np.arange(
                self._block_examples
            )

            all_examples = np.hstack(
                [examples[active], candidates.reshape(len(active), -1)]
            )
            all_cosines = np.hstack([cosines[active], scores.reshape(len(active), -1)])
            top_k = np.lexsort((all_examples, -all_cosines))[:, : examples.shape[1]]
            examples[active] = np.take_along_axis(all_examples, top_k, 1)
            cosines[active] = np.take_along_axis(all_cosines, top_k, 1)
            rank += block_count

    def _score(
        self, runs: np.ndarray, weights: np.ndarray, slots: np.ndarray, slot_count: int
    ) -> np.ndarray:
        """Sum weighted runs into one row of cosines per slot, i.e. per (query, block) pair."""
        self.blocks_scored += slot_count
        lengths = self._run_starts[runs + 1] - self._run_starts[runs]
        postings = concat_ranges(self._run_starts[runs], lengths)
        run_idx = lengths_to_run_ids(lengths)
        return np.bincount(
            slots[run_idx] * self._block_examples + self._places[postings],
            weights[run_idx] * self._weights[postings],
            slot_count * self._block_examples,
        )
