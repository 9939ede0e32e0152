"""Top-k PageRank for a large graph, stopping early once a given error bound is met."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from zoneflow.operators.graphs import Graphs
from zoneflow.operators.pagerank.by_joins import PowerIteration, IterationState
from zoneflow.operators.pagerank.settings import DAMPING
from zoneflow.scratch import create_local_dataframe, materialise

# Convergence has stalled when an iteration's L1 change exceeds this fraction of its upper bound.
_STALL_RATIO = 0.75


def top_vertices(
    graph: Graphs,
    k: int,
    relative_error: float,
    damping: float = DAMPING,
    max_steps: int = 300,
) -> DataFrame:
    """Return ``place``, ``id`` and ``rank`` for the top ``k`` vertices of a single graph.

    Every rank is guaranteed to be within ``relative_error`` of its converged value, and no omitted
    vertex exceeds the last one returned by more than twice that. After an iteration with L1 change
    ``c``, the ranks are within L1 distance ``c * damping / (1 - damping)`` of their limit. The
    errors sum to 0, so the error of any single vertex is at most half of that.
    """
    if graph.keys or graph.variants:
        raise ValueError("top_vertices takes a single graph")
    spark = graph.edges.sparkSession
    with PowerIteration(graph, damping) as solver:
        state, prev_l1_change, extrapolated = solver.start(), float("inf"), False
        for _ in range(max_steps):
            prev_state, state = state, solver.step(state)
            l1_change = sum(row.l1_change for row in state.totals.collect())
            error_bound = l1_change * damping / (1 - damping) / 2
            required_rank = error_bound + error_bound / relative_error
            # Ranks sum to 1, so the k-th highest rank cannot exceed 1 / k.
            if required_rank <= 1 / k:
                top_rows = _get_top_vertices(state, k)
                if not top_rows or required_rank <= top_rows[-1].rank:
                    rows = (
                        (position, *row)
                        for position, row in enumerate(top_rows, start=1)
                    )
                    return create_local_dataframe(
                        spark, rows, "place int, id bigint, rank double"
                    )
            if not extrapolated and l1_change > _STALL_RATIO * damping * prev_l1_change:
                state, extrapolated = (
                    solver.state_of(_extrapolate(prev_state, state, damping)),
                    True,
                )
            prev_l1_change = l1_change
    raise RuntimeError(f"ranks are not within {relative_error} after {max_steps} steps")


def _get_top_vertices(state: IterationState, k: int) -> list[Row]:
    return state.vertices.select("id", "rank").orderBy(desc("rank"), "id").take(k)


def _extrapolate(
    prev_state: IterationState, state: IterationState, damping: float
) -> DataFrame:
    """Cancel the slowest error component, which decays by exactly damping^2 over two iterations.

    It is caused by rank sinks: groups of vertices with no outgoing edges. This is the power
    extrapolation of Haveliwala, Kamvar, Klein, Manning and Golub (2003). The ranks still sum to 1.
    """
    decay_sql = f"{damping**2}D"
    older_ranks = prev_state.vertices.selectExpr("id", "previous AS older")
    return materialise(
        state.vertices.join(older_ranks.hint("shuffle_hash"), "id")
        .withColumn("rank", expr(f"(rank - {decay_sql} * older) / (1 - {decay_sql})"))
        .drop("older")
    )
