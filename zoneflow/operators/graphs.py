"""Collections of directed graphs, stored as DataFrames and processed together."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from zoneflow.operators.joins import Lookup, compute_hot_key_salts, cross_join_values
from zoneflow.scratch import materialise

# Optional columns of ``Graphs.listed`` that supply the PageRank input vectors.
VECTOR_ROLES = ("start", "teleport", "dangling")


@dataclass(frozen=True)
class Graphs:
    """One graph for each combination of ``keys``, or a single graph if there are no keys.

    ``edges`` has the keys, ``src``, ``dst`` and a non-negative ``weight``, one row per pair. It is
    read several times and should be materialised. ``listed`` has the keys and ``id``, one row per
    vertex. A graph's vertex set is the union of its listed vertices and its edge endpoints. Keys
    and IDs must not be null.

    ``listed`` may include the :data:`VECTOR_ROLES` columns. Their values must be finite and
    non-negative but need not be normalised. Unlisted vertices have weight 0 in these vectors.

    ``variants`` are additional key columns present only in ``listed``. Each variant is ranked
    independently on the same edges and must list every vertex.

    ``size_bound``, if known, is an upper bound on each graph's vertex count and on its edge count,
    even with edges counted in both directions. Together with ``variant_count``, it lets PageRank
    skip computing the graph sizes.
    """

    edges: DataFrame
    listed: DataFrame
    keys: tuple[str, ...] = ()
    variants: tuple[str, ...] = ()
    size_bound: float = math.inf
    variant_count: int | None = None

    @property
    def vectors(self) -> list[str]:
        """The :data:`VECTOR_ROLES` columns present in ``listed``."""
        return [name for name in VECTOR_ROLES if name in self.listed.columns]

    def vertices(self) -> DataFrame:
        """Return the keys and ``id`` of every vertex."""
        endpoints = self.edges.selectExpr(*self.keys, "explode(array(src, dst)) AS id")
        return self.listed.select(*self.keys, "id").unionByName(endpoints).distinct()

    def degrees(self) -> DataFrame:
        """Return each vertex with ``is_listed``, its in/out degrees and its in/out edge weights."""
        endpoints = self.edges.selectExpr(
            *self.keys, "stack(2, src, true, dst, false) AS (id, outgoing)", "weight"
        )
        listed_vertices = self.listed.select(*self.keys, "id")
        return (
            endpoints.unionByName(listed_vertices, allowMissingColumns=True)
            .groupBy(*self.keys, "id")
            .agg(
                expr("bool_or(outgoing IS NULL) AS is_listed"),
                expr("count_if(outgoing) AS out_degree"),
                expr("count_if(NOT outgoing) AS in_degree"),
                expr("sum(IF(outgoing, weight, 0)) AS out_weight"),
                expr("sum(IF(NOT outgoing, weight, 0)) AS in_weight"),
            )
        )

    def unweighted(self) -> "Graphs":
        """Return a copy with every edge weight set to 1."""
        return replace(self, edges=self.edges.withColumn("weight", lit(1)))

    def undirected(self) -> "Graphs":
        """Return a copy with every edge made bidirectional."""
        return replace(
            self, edges=materialise(aggregate_undirected_edges(self.edges, self.keys))
        )

    def in_variants(self, values: DataFrame) -> "Graphs":
        """Return a copy with one ranking variant per value of a single-column DataFrame."""
        listed_vertices = cross_join_values(self.vertices(), values)
        return replace(self, listed=listed_vertices, variants=tuple(values.columns))


def aggregate_directed_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``weight`` by ``keys``, ``src`` and ``dst``, returning one edge per group."""
    return edges.groupBy(*keys, "src", "dst").agg(expr("sum(weight) AS weight"))


def aggregate_undirected_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``weight`` per unordered vertex pair and emit one edge in each direction.

    A self-loop produces a single edge, and its weight is not doubled.
    """
    pairs = edges.selectExpr(
        *keys, "least(src, dst) AS src", "greatest(src, dst) AS dst", "weight"
    )
    return (
        aggregate_directed_edges(pairs, keys)
        .selectExpr(
            "*", "explode(IF(src = dst, array(src), array(src, dst))) AS origin"
        )
        .selectExpr(
            *keys, "origin AS src", "IF(origin = src, dst, src) AS dst", "weight"
        )
    )


def induced_subgraph_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints among the distinct ``id`` values of ``vertices``.

    If the vertices are too large to broadcast, an extra scan of the edges detects hot keys. Pass
    edges that are cheap to read and aggregate them afterwards.
    """
    vertex_lookup = Lookup.measured(vertices.select("id"))
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    hot_keys = (
        None if vertex_lookup.fits_broadcast else compute_hot_key_salts(endpoints)
    )
    for endpoint_col in ("src", "dst"):
        edges = vertex_lookup.renamed(id=endpoint_col).join(
            edges, [endpoint_col], "left_semi", hot_keys
        )
    return edges


def aggregate_out_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``out_degree`` and ``out_weight``, grouped by ``keys`` and ``src``."""
    return edges.groupBy(*keys, "src").agg(
        expr("count(*) AS out_degree"), expr("sum(weight) AS out_weight")
    )


def transitions(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add transition probabilities to each edge; ``edges`` should be materialised.

    ``uniform_share`` is equal across a vertex's out-edges. ``weighted_share`` is proportional to
    weight, or 0 if the weights sum to 0. A window partitioned by source would put all edges of a
    high-degree vertex in one task, so the totals are aggregated first and then joined back.
    """
    totals = Lookup.materialised(aggregate_out_edges(edges, keys))
    return totals.join(edges, [*keys, "src"]).selectExpr(
        *edges.columns,
        "1 / out_degree AS uniform_share",
        "IF(out_weight > 0, weight / out_weight, 0) AS weighted_share",
    )
