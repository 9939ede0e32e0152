"""Edges of large graphs, partitioned once and reused in every PageRank iteration.

Most edges are partitioned by source, co-partitioned with the ranks, so the join needs no shuffle.
That would cause skew for a hub, a vertex with a very high out-degree. Hub edges are distributed
across all partitions instead, and the hub ranks, which are necessarily few, are joined as a lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zoneflow.operators.graphs import Graphs
from zoneflow.operators.joins import Lookup, fixed_row_bytes
from zoneflow.scratch import materialise


class PartitionedEdges:
    """Positive-weight edges, checkpointed with their final partitioning and cached.

    ``vertices`` flags hubs with ``is_hub``, and ``hub_count`` is the number of flagged rows.
    """

    def __init__(self, graphs: Graphs, vertices: DataFrame, hub_count: int):
        self._labels = [*graphs.keys, *graphs.variants]
        self._hub_count = hub_count
        join_keys = [*graphs.keys, "src"]
        self._renamed_keys = [f"{key} AS from_{key}" for key in graphs.keys]
        self._origin = [*(f"from_{key}" for key in graphs.keys), "from_id"]
        edges = graphs.edges.filter("weight > 0")
        if hub_count:
            hubs = self._lookup(
                vertices.filter("is_hub").selectExpr(*graphs.keys, "id AS src")
            )
            self._from_hubs = self._place(
                hubs.join(edges, join_keys, "left_semi"), "to_id"
            )
            edges = hubs.join(edges, join_keys, "left_anti")
        self._ordinary = self._place(edges)

    def inflow(self, vertices: DataFrame) -> DataFrame:
        """Sum rank contributions as ``inflow`` for each ranking and ``id`` that receives any."""
        flow_sql = "try_divide(rank, out_weight) AS flow"
        source_exprs = (*self._labels, *self._renamed_keys, "id AS from_id", flow_sql)
        sources = vertices.filter("out_weight > 0").selectExpr(*source_exprs)
        contributions = self._ordinary.join(sources.hint("shuffle_hash"), self._origin)
        if self._hub_count:
            # Select the hubs in a separate job so they are read from the cached ranks.
            hubs = self._lookup(
                materialise(vertices.filter("is_hub").selectExpr(*source_exprs))
            )
            contributions = contributions.unionByName(
                hubs.join(self._from_hubs, self._origin)
            )
        return contributions.groupBy(*self._labels, expr("to_id AS id")).agg(
            expr("sum(flow * link_weight) AS inflow")
        )

    def release(self) -> None:
        """Unpersist the cached edges."""
        self._ordinary.unpersist()
        if self._hub_count:
            self._from_hubs.unpersist()

    def _place(self, edges: DataFrame, *extra_partition_cols: str) -> DataFrame:
        # Alias every column: Spark skips the cache of a checkpoint that shares a column with
        # another relation in the same plan.
        aliased_edges = edges.selectExpr(
            *self._renamed_keys,
            "src AS from_id",
            "dst AS to_id",
            "weight AS link_weight",
        )
        return materialise(
            aliased_edges.repartition(*self._origin, *extra_partition_cols)
        ).persist()

    def _lookup(self, hubs: DataFrame) -> Lookup:
        return Lookup(hubs, self._hub_count * fixed_row_bytes(hubs))
