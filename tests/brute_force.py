"""Brute-force reference implementations for verifying the library's results."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np


class PageRankResult(NamedTuple):
    ranks: dict
    changes: list
    dangling_masses: list


def pagerank(
    edges,
    listed=(),
    damping=0.85,
    threshold=None,
    max_steps=100,
    start=None,
    teleport=None,
    dangling=None,
):
    """Run power iteration over ``{(src, dst): weight}``. Input vectors are unnormalized dicts."""
    vertex_ids = {*listed, *(endpoint for edge in edges for endpoint in edge)}
    threshold = len(vertex_ids) * 1e-6 if threshold is None else threshold

    def normalize(vector):
        total = sum((vector or {}).values())
        return {
            v: vector.get(v, 0) / total if total else 1 / len(vertex_ids)
            for v in vertex_ids
        }

    out_weight = defaultdict(float)
    for (src, _), weight in edges.items():
        out_weight[src] += weight
    dangling_weights, teleport = normalize(
        teleport if dangling is None else dangling
    ), normalize(teleport)
    ranks, deltas, dangling_masses = normalize(start), [], []
    while len(deltas) < max_steps and not (deltas and deltas[-1] < threshold):
        dangling_masses.append(
            damping * sum(ranks[v] for v in vertex_ids if not out_weight[v])
        )
        new_ranks = {
            v: dangling_masses[-1] * dangling_weights[v] + (1 - damping) * teleport[v]
            for v in vertex_ids
        }
        for (src, dst), weight in edges.items():
            if weight:
                new_ranks[dst] += damping * ranks[src] * weight / out_weight[src]
        deltas.append(sum(abs(new_ranks[v] - ranks[v]) for v in vertex_ids))
        ranks = new_ranks
    return PageRankResult(ranks, deltas, dangling_masses)


def _as_points(values):
    points = np.asarray(values, dtype=float)
    return points[:, None] if points.ndim == 1 else points


def nearest(points, centroids):
    """Return each point's nearest centroid index (lowest on ties) and its squared distance."""
    squared_distances = (
        (_as_points(points)[:, None] - _as_points(centroids)[None]) ** 2
    ).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def within_cluster_sse(points, labels):
    """Return the sum of squared distances from each point to its cluster mean."""
    clusters = (
        _as_points(points)[np.asarray(labels) == label] for label in set(labels)
    )
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def assert_valid_clustering(hours, centroids, k=7):
    """Assert centroids are sorted, converged and within 2x the SSE of equal-width hour bins."""
    assert list(centroids) == sorted(centroids)
    assert len(centroids) == min(k, len(set(hours)))
    if len(centroids):
        labels, squared_distances = nearest(hours, centroids)
        assert within_cluster_sse(hours, labels) >= 0.9 * squared_distances.sum() - 1e-9
        assert (
            squared_distances.sum()
            <= 2 * within_cluster_sse(hours, hours // (168 / k)) + 1e-9
        )
