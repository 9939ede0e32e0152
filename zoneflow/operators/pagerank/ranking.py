"""PageRank entry points and per-graph selection of the execution method."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zoneflow.operators.graphs import Graphs
from zoneflow.operators.joins import Lookup
from zoneflow.operators.pagerank.by_joins import DistributedRanker
from zoneflow.operators.pagerank.in_tasks import TaskLocalRanker
from zoneflow.operators.pagerank.settings import DAMPING, Stop

# Maximum edge count, and maximum listed vertex count, for a graph ranked in a single task.
MAX_TASK_ROWS = 1_000_000

METHODS = ("auto", "tasks", "joins")

# Session config key for the default method, used when the caller does not specify one.
METHOD_SETTING = "spark.zoneflow.pagerank.method"

log = logging.getLogger(__name__)


def pagerank(
    graphs: Graphs,
    damping: float | str = DAMPING,
    stop: Stop = Stop(),
    strict: bool = True,
    method: str | None = None,
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return one row per vertex: keys, variants, ``id``, ``rank``, ``iterations``, ``converged``.

    ``damping`` is a number, or a SQL expression over keys and variants. Reading the rank of a graph
    that has not converged within the iteration limit fails the job; with ``strict=False`` it
    returns the rank from the last iteration.

    The ``method`` is logged and does not affect the result. ``tasks`` ranks the graphs in parallel,
    each within one task, and ``joins`` distributes every graph across the cluster. ``auto``, the
    default, uses ``tasks`` for graphs with at most ``task_rows`` edges and vertices, and ``joins``
    for the rest.
    """
    rank_dfs = (
        ranker.ranks()
        for ranker in _select_rankers(graphs, damping, stop, method, task_rows)
    )
    ranks = reduce(DataFrame.unionByName, rank_dfs)
    if not strict:
        return ranks
    error_sql = f"raise_error('PageRank has not converged in {stop.max_steps} steps')"
    return ranks.withColumn("rank", expr(f"IF(converged, rank, {error_sql})"))


def pagerank_trace(
    graphs: Graphs,
    damping: float | str = DAMPING,
    stop: Stop = Stop(),
    method: str | None = None,
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return one row of convergence metrics per :func:`pagerank` iteration.

    The result has the keys, variants, ``iteration``, ``l1_change``, ``converged`` and
    ``dangling_mass``: damping times the total rank of dangling vertices before the iteration.
    """
    trace_dfs = (
        ranker.trace()
        for ranker in _select_rankers(graphs, damping, stop, method, task_rows)
    )
    return reduce(DataFrame.unionByName, trace_dfs)


def _select_rankers(
    graphs: Graphs, damping: float | str, stop: Stop, method: str | None, task_rows: int
) -> list[TaskLocalRanker | DistributedRanker]:
    spark = graphs.edges.sparkSession
    method = method or spark.conf.get(METHOD_SETTING, "auto")
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")
    if not isinstance(damping, str) and not 0 <= damping <= 1:
        raise ValueError(f"damping must be between 0 and 1, not {damping}")
    if method == "joins":
        log.info("ranking by joins, as asked")
        return [DistributedRanker(graphs, damping, stop)]

    max_graph_rows = graphs.size_bound
    variant_count = graphs.variant_count if graphs.variants else 0
    if max_graph_rows > task_rows or variant_count is None:
        variant_count_sql = (
            f"count(DISTINCT {', '.join(graphs.variants)})" if graphs.variants else "0"
        )
        max_graph_rows, variant_count = (
            _count_graph_rows(graphs)
            .selectExpr("nvl(max(count), 0)", variant_count_sql)
            .first()
        )
    # Spread variants across all cores, with no more work per bucket than one graph at the limit.
    bucket_count = max(
        min(variant_count, spark.sparkContext.defaultParallelism),
        variant_count * min(max_graph_rows, task_rows) // max(task_rows, 1) + 1,
    )
    if method == "tasks" or max_graph_rows <= task_rows:
        log.info(
            "ranking in tasks (%s): no graph has more than %d rows",
            method,
            max_graph_rows,
        )
        return [TaskLocalRanker(graphs, damping, stop, bucket_count)]
    log.info(
        "ranking the graphs of more than %d rows by joins, any others in tasks",
        task_rows,
    )
    if not graphs.keys:
        return [DistributedRanker(graphs, damping, stop)]
    oversized = _count_graph_rows(graphs).filter(f"count > {task_rows}")
    oversized_keys = Lookup.materialised(oversized.select(*graphs.keys).distinct())
    return [
        TaskLocalRanker(
            _filter_graphs(graphs, oversized_keys, "left_anti"),
            damping,
            stop,
            bucket_count,
        ),
        DistributedRanker(
            _filter_graphs(graphs, oversized_keys, "left_semi"), damping, stop
        ),
    ]


def _count_graph_rows(graphs: Graphs) -> DataFrame:
    """Return the ``count`` of edges per graph, and of listed vertices per graph and variant."""
    keys = graphs.keys
    return (
        graphs.listed.selectExpr(*keys, *graphs.variants, "true AS is_listed")
        .unionByName(
            graphs.edges.selectExpr(*keys, "false AS is_listed"),
            allowMissingColumns=True,
        )
        .groupBy(*keys, *graphs.variants, "is_listed")
        .count()
    )


def _filter_graphs(graphs: Graphs, key_lookup: Lookup, how: str) -> Graphs:
    return replace(
        graphs,
        edges=key_lookup.join(graphs.edges, graphs.keys, how),
        listed=key_lookup.join(graphs.listed, graphs.keys, how),
    )
