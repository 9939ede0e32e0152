"""Compute PageRank for multiple graphs in a single run.

Each iteration updates a graph's rank vector ``x``, which sums to 1, as follows:

    x'(v) = damping * (sum over u of x(u) * share(u, v) + D * dangling(v))
            + (1 - damping) * teleport(v)

where ``share`` is the weighted transition probability and ``D`` is the total rank of dangling
vertices (those with no outgoing weight). The start and teleport vectors default to uniform, and
the dangling vector defaults to the teleport vector. A vector that sums to 0 is treated as uniform.
The stopping criterion is evaluated independently for each ranking.
"""

from zoneflow.operators.pagerank.ranking import (
    METHOD_SETTING,
    METHODS,
    pagerank,
    pagerank_trace,
)
from zoneflow.operators.pagerank.settings import DAMPING, Stop
from zoneflow.operators.pagerank.top import top_vertices

__all__ = [
    "DAMPING",
    "METHODS",
    "METHOD_SETTING",
    "Stop",
    "pagerank",
    "pagerank_trace",
    "top_vertices",
]
