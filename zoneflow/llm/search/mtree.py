"""M-tree index over one shard of integer vectors (Ciaccia, Patella and Zezula, 1997).

Each page (tree node) holds a list of entries. An internal entry has a routing vector, a child page
and a radius that covers its whole subtree. Every entry stores its distance to its page's routing
vector, so it can be pruned by the triangle inequality before its distance to a query is computed.

The inner product is not a metric, so vectors are augmented with an extra coordinate that gives them
all the same norm L. Queries use 0 for that coordinate, making the squared distance to x equal to
|q|^2 + L^2 - 2 q.x. The nearest neighbour therefore has the highest score (Bachrach et al., 2014).
"""

from typing import NamedTuple

import numpy as np

from zoneflow.llm.arrays import is_run_start, index_within_run

NO_CHILD = -1

# Pruning bounds are relaxed by this fraction of the vector norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-6

# The fastest dtype that computes exact inner products for squared norms below each limit.
_EXACT_TYPES = ((2.0**52, np.float64), (2.0**62, np.int64), (np.inf, object))

_MAX_SCORE = np.iinfo(np.int64).max
_NO_SCORE = -_MAX_SCORE


class MTreeEntries(NamedTuple):
    """All entries of a tree in columnar form, sorted by ``page``. The root is page 0."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_entries: int) -> MTreeEntries:
    """Build a tree top-down, assigning each vector to its nearest sampled routing vector."""
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng = np.random.default_rng(0)
    # Per page: the row indices in its subtree and their distances to its routing vector.
    pages = [(np.argsort(ids, kind="stable"), np.zeros(len(ids)))]
    entries = []
    for page, (members, parent_dists) in enumerate(pages):
        if len(members) <= page_entries:
            entries += (
                (page, NO_CHILD, 0.0, *entry) for entry in zip(parent_dists, members)
            )
            continue
        fan_out = min(page_entries, -(-2 * len(members) // page_entries))
        routers = rng.choice(len(members), fan_out, replace=False)
        assignments = _assign_to_nearest_router(points[members], routers)
        for cluster_id, router in enumerate(routers):
            cluster = members[assignments == cluster_id]
            dists = np.linalg.norm(points[cluster] - points[members[router]], axis=1)
            entries.append(
                (page, len(pages), dists.max(), parent_dists[router], members[router])
            )
            pages.append((cluster, dists))
    *columns, rows = map(np.array, zip(*entries))
    return MTreeEntries(*columns, ids[rows], vectors[rows])


def _assign_to_nearest_router(points: np.ndarray, routers: np.ndarray) -> np.ndarray:
    """Return each point's nearest router, breaking ties round-robin so duplicates split evenly."""
    similarity = points @ points[routers].T
    is_nearest = np.isclose(
        similarity, similarity.max(axis=1, keepdims=True), rtol=1e-12, atol=0
    )
    tie_breaker = (np.arange(len(points))[:, None] + np.arange(len(routers))) % len(
        routers
    )
    assignments = np.where(is_nearest, tie_breaker, len(routers)).argmin(axis=1)
    assignments[routers] = np.arange(len(routers))
    return assignments


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


class _Visits(NamedTuple):
    """Queued (query, page) pairs, with a distance lower bound and the routing vector's distance."""

    query: np.ndarray
    page: np.ndarray
    bound: np.ndarray
    router_distance: np.ndarray

    def take(self, rows: np.ndarray) -> "_Visits":
        return _Visits(*(column[rows] for column in self))


class MTreeSearch:
    """Best-first search of one tree for a batch of queries, excluding each query's own id.

    Each query has a priority queue of pages ordered by lower bound. Every iteration pops the best
    pages from each queue and handles all visits to the same page with one matrix multiplication.
    The number popped doubles each time, which limits the iterations when pruning is ineffective.
    """

    def __init__(
        self, tree: MTreeEntries, query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        tree_sq_norm = _squared_norms(tree.vector).max()
        query_sq_norms = _squared_norms(queries)
        max_sq_norm = max(tree_sq_norm, query_sq_norms.max())
        exact_dtype = next(
            dtype for limit, dtype in _EXACT_TYPES if max_sq_norm < limit
        )
        self._tree, self._query_ids = tree, query_ids
        self._page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        self._vectors = tree.vector.astype(exact_dtype)
        self._queries = queries.astype(exact_dtype)
        self._square_sums = query_sq_norms + tree_sq_norm
        self._slack = _BOUND_TOLERANCE * np.sqrt(self._square_sums)
        self._reach = np.full(len(queries), np.inf)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.distances_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and scores of each query's top ``k``; lower ids win ties."""
        count = len(self._queries)
        queue = _Visits(
            np.arange(count), np.zeros(count, int), np.zeros(count), np.zeros(count)
        )
        pages_per_query = 1
        while len(queue.query):
            queue = queue.take(np.lexsort((queue.bound, queue.query)))
            in_batch = index_within_run(queue.query) < pages_per_query
            batch = np.flatnonzero(in_batch)
            batch = batch[np.argsort(queue.page[batch], kind="stable")]
            pending = [queue.take(~in_batch)]
            for rows in np.split(
                batch, np.flatnonzero(is_run_start(queue.page[batch]))[1:]
            ):
                pending += self._visit(queue.take(rows))
            queue = _Visits(*map(np.concatenate, zip(*pending)))
            queue = queue.take(queue.bound <= self._reach[queue.query])
            pages_per_query = min(2 * pages_per_query, len(self._page_starts))
        is_filled = self._scores != _NO_SCORE
        return (
            self._query_ids[is_filled.nonzero()[0]],
            self._ids[is_filled],
            self._scores[is_filled],
        )

    def _visit(self, visits: _Visits) -> list[_Visits]:
        """Process all visits to one page and return the child visits to enqueue."""
        tree, page = self._tree, visits.page[0]
        entries = np.arange(self._page_starts[page], self._page_starts[page + 1])
        min_dists = np.abs(
            visits.router_distance[:, None] - tree.parent_distance[entries]
        )
        min_dists = np.maximum(min_dists - tree.radius[entries], visits.bound[:, None])
        in_range = min_dists <= self._reach[visits.query, None]
        queries = visits.query[in_range.any(axis=1)]
        entries = entries[in_range.any(axis=0)]
        if not len(queries):
            return []
        scores = self._queries[queries] @ self._vectors[entries].T
        self.distances_computed += scores.size
        if tree.child[entries[0]] == NO_CHILD:
            clipped_scores = np.clip(scores, _NO_SCORE + 1, _MAX_SCORE).astype(np.int64)
            self._offer(queries, tree.vec_id[entries], clipped_scores)
            return []
        dists = self._distances(queries, scores.astype(float))
        bounds = dists - tree.radius[entries]
        rows, cols = unpruned = np.nonzero(bounds <= self._reach[queries, None])
        return [
            _Visits(
                queries[rows],
                tree.child[entries[cols]],
                bounds[unpruned],
                dists[unpruned],
            )
        ]

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[queries, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[queries, -1]
        queries = queries[can_improve]
        scores = scores[can_improve]
        all_scores = np.hstack([self._scores[queries], scores])
        all_ids = np.hstack([self._ids[queries], np.broadcast_to(ids, scores.shape)])
        top_indices = np.lexsort((all_ids, -all_scores))[:, : self._scores.shape[1]]
        self._scores[queries] = np.take_along_axis(all_scores, top_indices, 1)
        self._ids[queries] = np.take_along_axis(all_ids, top_indices, 1)
        full = queries[self._scores[queries, -1] != _NO_SCORE]
        self._reach[full] = (
            self._distances(full, self._scores[full, -1:])[:, 0] + self._slack[full]
        )

    def _distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._square_sums[queries, None] - 2.0 * scores, 0))
