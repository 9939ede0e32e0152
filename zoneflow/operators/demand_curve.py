"""K-means on one demand curve: the number of trips in each minute of the week.

Trips in the same minute are indistinguishable to k-means, so clustering the per-minute counts (at
most 10080) is equivalent to clustering individual trips. Spark builds the curves and calls this
code once per curve. Centroids are exact fractions, so floating-point error never affects ties.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from zoneflow.functions.week import MINUTES_PER_WEEK

FIXED_START_STEPS = 20

Centroids = list[Fraction]


class DemandCurve:
    """The minutes that have trips, sorted ascending, with prefix sums for constant-time means."""

    def __init__(self, minutes: np.ndarray, trips: np.ndarray):
        order = np.argsort(minutes)
        order = order[trips[order] > 0]
        self.minutes = minutes[order].astype(np.int64)
        self.trips = trips[order]
        self.trips_before = np.concatenate([[0], np.cumsum(self.trips)])
        self.minutes_before = np.concatenate(
            [[0], np.cumsum(self.trips * self.minutes)]
        )

    def members(self, centroids: Centroids) -> list[slice]:
        """Return the slice of the curve nearest to each centroid."""
        ends = np.searchsorted(
            self.minutes, cluster_end_minutes(centroids), side="right"
        )
        return [slice(start, end) for start, end in pairwise([0, *ends])]

    def mean(self, segment: slice) -> Fraction:
        """Return the trip-weighted mean minute of a non-empty segment."""
        return Fraction(
            int(self.minutes_before[segment.stop] - self.minutes_before[segment.start]),
            int(self.trips_before[segment.stop] - self.trips_before[segment.start]),
        )


# Returns a curve's centroids in ascending order for each requested cluster count.
ClusteringMethod = Callable[[DemandCurve, Sequence[int]], list[Centroids]]


def cluster_end_minutes(centroids: Centroids) -> list[int]:
    """Return the last minute of the week in each cluster. Ties go to the lower centroid."""
    boundaries = [
        math.floor((lower + upper) / 2) for lower, upper in pairwise(centroids)
    ]
    return [*boundaries, MINUTES_PER_WEEK - 1] if centroids else []


def fixed_start(curve: DemandCurve, counts: Sequence[int]) -> list[Centroids]:
    """Run 20 iterations of Lloyd's algorithm from the midpoints of equal intervals of the week.

    Cluster IDs are comparable across runs. The centroid of an empty cluster is left unchanged.
    """
    results = []
    for k in counts:
        centroids = [Fraction(MINUTES_PER_WEEK * (2 * i + 1), 2 * k) for i in range(k)]
        for _ in range(FIXED_START_STEPS):
            centroids = [
                curve.mean(segment) if segment.stop > segment.start else centroid
                for centroid, segment in zip(centroids, curve.members(centroids))
            ]
        results.append(centroids)
    return results


def least_cost(curve: DemandCurve, counts: Sequence[int]) -> list[Centroids]:
    """Find the centroids that minimise total squared distance, at most one per distinct minute.

    In one dimension, clusters are intervals, so dynamic programming finds the optimum that randomly
    initialised k-means only approximates (Wang and Song, 2011). No seed is needed.
    """
    num_points = len(curve.minutes)
    scores = np.concatenate([[0.0], np.full(num_points, -np.inf)])
    splits_by_count = []
    for _ in range(max(counts)):
        scores, splits = _add_cluster(curve, scores)
        splits_by_count.append(splits)
    results = []
    for k in counts:
        boundaries = [num_points]
        for splits in reversed(splits_by_count[:k]):
            boundaries.append(splits[boundaries[-1]])
        results.append(
            [curve.mean(slice(*bounds)) for bounds in pairwise(sorted(set(boundaries)))]
        )
    return results


def _add_cluster(
    curve: DemandCurve, prev_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix's best score with one more cluster, and that cluster's start index.

    The score is the sum of trips * mean^2 over clusters; maximising it minimises the cost.
    The optimal split index is non-decreasing in prefix length, so prefixes are solved by divide and
    conquer, each searching only between the splits of its two solved neighbours.
    """
    num_points = len(curve.minutes)
    best_scores = np.zeros(num_points + 1)
    splits = np.concatenate([np.zeros(num_points + 1, dtype=np.int64), [num_points]])
    for level in reversed(range(num_points.bit_length())):
        stride = 1 << level
        ends = np.arange(stride, num_points + 1, 2 * stride)
        lower_bounds = splits[ends - stride]
        widths = (
            np.minimum(splits[np.minimum(ends + stride, num_points + 1)], ends - 1)
            - lower_bounds
            + 1
        )
        offsets = np.cumsum(widths) - widths
        end = np.repeat(ends, widths)
        start = np.arange(len(end)) + np.repeat(lower_bounds - offsets, widths)
        minute_sums = (curve.minutes_before[end] - curve.minutes_before[start]).astype(
            float
        )
        scores = prev_scores[start] + minute_sums**2 / (
            curve.trips_before[end] - curve.trips_before[start]
        )
        best_scores[ends] = np.maximum.reduceat(scores, offsets)
        splits[ends] = np.maximum.reduceat(
            np.where(scores == best_scores[end], start, 0), offsets
        )
    return best_scores, splits
