"""Distributed PageRank for graphs of any size, implemented with joins.

Edges and vertices are partitioned once and never reshuffled. Each iteration pre-aggregates the
contributions to each destination within each task and shuffles only those partial sums, so a vertex
with a high in-degree costs one row per task. The ranks are checkpointed after every iteration, so
losing an executor costs at most one iteration.
"""

import logging
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from zoneflow.functions.numbers import safe_scale
from zoneflow.operators.graphs import Graphs, aggregate_out_edges
from zoneflow.operators.joins import Lookup, fixed_row_bytes
from zoneflow.operators.pagerank.links import PartitionedEdges
from zoneflow.operators.pagerank.settings import Stop
from zoneflow.scratch import materialise, materialise_with_metrics
from zoneflow.session import rebind_to_session, clone_session

# Out-degree above which a vertex is treated as a hub.
HUB_EDGES = 100_000

# Rows per partition: enough to justify the task overhead, and few enough to fit in task memory.
_FEWEST_PARTITION_ROWS = 50_000
_MOST_PARTITION_ROWS = 2_000_000

# Up to this many rankings, totals are inlined in the plan instead of written to shared storage.
INLINE_RANKINGS = 10_000

# Spark config overrides for the cloned session that runs the iterations.
_STEP_SETTINGS = {
    # With AQE enabled a checkpoint loses its partitioning, which would add two shuffles of the
    # ranks to every iteration.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Ids and ranks compress poorly, and compression costs about 10% of an iteration.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_CLEANER_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

log = logging.getLogger(__name__)


class IterationState(NamedTuple):
    """The state of all rankings after an iteration.

    ``vertices`` has the ranking's key columns, ``id``, ``rank`` and the ``previous`` rank.
    ``totals`` has one row per ranking: its ``size``, the ``l1_change`` of the last iteration, and
    the total rank of its dangling vertices after and before that iteration.
    """

    vertices: DataFrame
    totals: DataFrame


class PowerIteration:
    """PageRank power iteration. Use as a context manager, which unpersists its caches on exit."""

    def __init__(
        self, graphs: Graphs, damping: float | str, hub_edges: int = HUB_EDGES
    ):
        self._caller = graphs.edges.sparkSession
        self._session = clone_session(self._caller, _STEP_SETTINGS)
        edges, listed = (
            rebind_to_session(df, self._session) for df in (graphs.edges, graphs.listed)
        )
        self._graphs = replace(graphs, edges=edges, listed=listed)
        self._damping = f"DOUBLE({damping})"
        self._hub_edges = hub_edges
        self._labels = [*graphs.keys, *graphs.variants]
        # A single graph has no key columns, so its totals are joined on a constant key.
        self._ranking_key = self._labels or ["_ranking"]
        self._lasting_vectors = [name for name in graphs.vectors if name != "start"]
        self._fixed_columns = [*self._ranking_key, "id", "out_weight", "is_hub"]
        self._cached_ranks: DataFrame | None = None

    def __enter__(self) -> "PowerIteration":
        if self._session.conf.get(_CLEANER_SETTING, "false").lower() != "true":
            log.warning(
                "the checkpoint of every step will stay, as %s is off", _CLEANER_SETTING
            )
        graphs, row_count = _rescale_weights(self._graphs)
        self._graphs = graphs
        self._session.conf.set(
            "spark.sql.shuffle.partitions", _choose_partition_count(graphs, row_count)
        )
        self._vertices = materialise(self._vertex_table())
        sum_exprs = (f"sum({name}) AS {name}_sum" for name in graphs.vectors)
        self._sums, (self._ranking_count, hub_count) = materialise_with_metrics(
            self._sum_up(self._vertices, "count_if(is_hub) AS hubs", *sum_exprs),
            "count(*)",
            "coalesce(sum(hubs), 0)",
        )
        self._links = PartitionedEdges(graphs, self._vertices, hub_count)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._links.release()
        self._release_ranks()

    def start(self) -> IterationState:
        """Return the initial state, with every vector normalised to sum to 1."""

        def normalised_sql(name: str) -> str:
            if name not in self._graphs.vectors:
                return "1 / size"
            return f"IF({name}_sum > 0, {name} / {name}_sum, 1 / size)"

        vertices = self.attach(self._vertices, self._sums).selectExpr(
            *self._fixed_columns,
            *(f"{normalised_sql(name)} AS {name}" for name in self._lasting_vectors),
            f"{normalised_sql('start')} AS rank",
            "0D AS previous",
        )
        return self.state_of(vertices)

    def step(self, state: IterationState) -> IterationState:
        """Run one iteration for every ranking in ``state``."""
        damping = self._damping
        teleport_sql = (
            "teleport" if "teleport" in self._lasting_vectors else "(1 / size)"
        )
        dangling_sql = (
            "dangling" if "dangling" in self._lasting_vectors else teleport_sql
        )
        inflow = self._links.inflow(state.vertices)
        vertices = (
            self.attach(state.vertices, state.totals)
            .join(inflow.hint("shuffle_hash"), [*self._labels, "id"], "left")
            .selectExpr(
                *self._fixed_columns,
                *self._lasting_vectors,
                f"{damping} * (nvl(inflow, 0) + dangling_rank * {dangling_sql})"
                f" + (1 - {damping}) * {teleport_sql} AS rank",
                "rank AS previous",
            )
        )
        return self.state_of(materialise(vertices))

    def state_of(self, vertices: DataFrame) -> IterationState:
        """Replace the cached ranks and compute their totals. Lineage must already be truncated."""
        # Caching gives the planner accurate size statistics. A checkpoint alone inherits an
        # estimate whose digit count would double every iteration, eventually stalling planning.
        self._release_ranks()
        self._cached_ranks = vertices.persist()
        totals = self._sum_up(
            vertices,
            "sum(abs(rank - previous)) AS l1_change",
            "sum(IF(out_weight = 0, rank, 0)) AS dangling_rank",
            "sum(IF(out_weight = 0, previous, 0)) AS previous_dangling_rank",
        )
        if self._ranking_count > INLINE_RANKINGS:
            return IterationState(vertices, materialise(totals))
        return IterationState(
            vertices, self._session.createDataFrame(totals.toArrow(), totals.schema)
        )

    def attach(
        self, vertices: DataFrame, per_ranking_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join vertices to a DataFrame with at most one row per ranking."""
        size_bytes = self._ranking_count * fixed_row_bytes(per_ranking_df)
        return Lookup(per_ranking_df, size_bytes).join(vertices, self._ranking_key, how)

    def hand_back(self, result: DataFrame) -> DataFrame:
        """Rebind a DataFrame derived from iteration states to the caller's session."""
        return rebind_to_session(result, self._caller)

    def _sum_up(self, vertices: DataFrame, *agg_exprs: str) -> DataFrame:
        return vertices.groupBy(*self._ranking_key).agg(
            *map(expr, ["count(*) AS size", *agg_exprs])
        )

    def _release_ranks(self) -> None:
        if self._cached_ranks is not None:
            self._cached_ranks.unpersist()

    def _vertex_table(self) -> DataFrame:
        graphs, keys = self._graphs, self._graphs.keys
        if graphs.variants:
            out_totals = aggregate_out_edges(graphs.edges, keys).withColumnRenamed(
                "src", "id"
            )
            vertices = graphs.listed.join(
                out_totals.hint("shuffle_hash"), [*keys, "id"], "left"
            )
        else:
            endpoints_sql = "stack(2, src, weight, dst, NULL) AS (id, weight)"
            vertices = (
                graphs.edges.selectExpr(*keys, endpoints_sql)
                .unionByName(graphs.listed, allowMissingColumns=True)
                .groupBy(*keys, "id")
                .agg(
                    expr("count(weight) AS out_degree"),
                    expr("sum(weight) AS out_weight"),
                    *(expr(f"sum({name}) AS {name}") for name in graphs.vectors),
                )
            )
        return vertices.fillna(
            0, ["out_degree", "out_weight", *graphs.vectors]
        ).selectExpr(
            "* EXCEPT (out_degree)",
            f"out_degree > {self._hub_edges} AS is_hub",
            "0 AS _ranking",
        )


@dataclass(frozen=True)
class DistributedRanker:
    """Ranks graphs of any size. Converged rankings are excluded from later iterations."""

    graphs: Graphs
    damping: float | str
    stop: Stop
    hub_edges: int = HUB_EDGES

    def ranks(self) -> DataFrame:
        ranks, _ = self._run()
        return ranks.selectExpr(
            *self._labels, "id", "rank", "iteration AS iterations", "converged"
        )

    def trace(self) -> DataFrame:
        _, trace = self._run()
        mass_sql = f"DOUBLE({self.damping}) * previous_dangling_rank AS dangling_mass"
        return trace.selectExpr(
            *self._labels, "iteration", "l1_change", mass_sql, "converged"
        )

    @property
    def _labels(self) -> tuple[str, ...]:
        return self.graphs.keys + self.graphs.variants

    def _run(self) -> list[DataFrame]:
        is_converged = (col("l1_change") < self.stop.threshold(col("size"))).alias(
            "converged"
        )
        rank_dfs, trace_dfs = [], []
        with PowerIteration(self.graphs, self.damping, self.hub_edges) as solver:
            state = solver.start()
            for iteration in range(1, self.stop.max_steps + 1):
                state = solver.step(state)
                metrics = state.totals.select(
                    "*", expr(f"{iteration} AS iteration"), is_converged
                )
                trace_dfs.append(metrics)
                converged, active = metrics.filter("converged"), metrics.filter(
                    "NOT converged"
                )
                if iteration == self.stop.max_steps or active.isEmpty():
                    rank_dfs.append(solver.attach(state.vertices, metrics))
                    break
                if not converged.isEmpty():
                    rank_dfs.append(solver.attach(state.vertices, converged))
                    state = IterationState(
                        solver.attach(state.vertices, active, "left_semi"), active
                    )
        return [
            solver.hand_back(reduce(DataFrame.union, dfs))
            for dfs in (rank_dfs, trace_dfs)
        ]


def _rescale_weights(graphs: Graphs) -> tuple[Graphs, int]:
    """Scale down very large weights. Return the graphs and their edge plus listed vertex count."""
    weight_cols = ["weight", *graphs.vectors]
    row_count, *max_values = (
        graphs.edges.select("weight")
        .unionByName(graphs.listed.select(*graphs.vectors), allowMissingColumns=True)
        .select(count("*"), *map(F.max, weight_cols))
        .collect()[0]
    )
    scales = {name: safe_scale(value) for name, value in zip(weight_cols, max_values)}

    def rescale(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumns({c: col(c) * scales[c] for c in columns if scales[c] < 1})

    edges = rescale(graphs.edges, ["weight"])
    listed = rescale(graphs.listed, graphs.vectors)
    return replace(graphs, edges=edges, listed=listed), row_count


def _choose_partition_count(graphs: Graphs, rows: int) -> int:
    cores = graphs.edges.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, rows // _FEWEST_PARTITION_ROWS + 1), rows // _MOST_PARTITION_ROWS + 1
    )
