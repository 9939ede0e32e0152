"""Queries on the input curb point graph, which is skewed and too large for a single machine.

Edge rows with a null ``src`` or ``dst`` are dropped. Weights are summed per ``(src, dst)`` pair,
with null weights defaulting to 1 and negative weights clamped to 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zoneflow.functions.numbers import weight_or_zero
from zoneflow.operators.graphs import (
    Graphs,
    aggregate_directed_edges,
    induced_subgraph_edges,
    transitions,
    aggregate_undirected_edges,
)
from zoneflow.operators.joins import cross_join_values
from zoneflow.operators.pagerank import Stop, pagerank, top_vertices
from zoneflow.operators.sketches import frequent_values, estimate_graph_sizes
from zoneflow.operators.vectors import normalise_weights
from zoneflow.scratch import materialise
from zoneflow.sources.dataset import Dataset

# With millions of vertices, a tolerance scaled by vertex count would be met immediately.
LARGE_GRAPH_STOP = Stop(tolerance=0.001, per_vertex=False)

# Maps each weight column of the vertex table to the PageRank vector it provides.
_ROLES = {"personalization": "teleport", "nstart": "start", "dangling": "dangling"}
_BY_PERIOD = ("time_cluster",)


def _read_edge_rows(dataset: Dataset, keys: Sequence[str] = ()) -> DataFrame:
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in (*keys, "src", "dst")
    )
    edge_rows = dataset.table("point_edges").filter(not_null_filter)
    return edge_rows.selectExpr(
        *keys, "src", "dst", "greatest(nvl(weight, 1), 0) AS weight"
    )


def _read_point_vertices(dataset: Dataset) -> DataFrame:
    return dataset.table("point_vertices").selectExpr("point_id AS id")


def _build_unweighted_graph(dataset: Dataset) -> Graphs:
    edges = materialise(_read_edge_rows(dataset).select("src", "dst").distinct())
    return Graphs(edges, _read_point_vertices(dataset)).unweighted()


def _rank_points(graphs: Graphs) -> DataFrame:
    ranks = pagerank(graphs, stop=LARGE_GRAPH_STOP, method="joins")
    return ranks.selectExpr(*graphs.keys, "id AS point_id", "rank", "iterations")


def point_vector_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's normalised teleport, start and dangling weights."""
    shares = normalise_weights(
        Dataset(spark, data_dir).table("point_vertices"), list(_ROLES)
    )
    return shares.selectExpr(
        "point_id", *(f"{column} AS {column}_share" for column in _ROLES)
    )


def point_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degrees and outgoing weight of every point in the vertex or edge table."""
    dataset = Dataset(spark, data_dir)
    degrees = Graphs(
        aggregate_directed_edges(_read_edge_rows(dataset)),
        _read_point_vertices(dataset),
    ).degrees()
    return degrees.selectExpr(
        "id AS point_id",
        "is_listed",
        "out_degree",
        "in_degree",
        "out_weight",
        "out_weight = 0 AS is_dangling",
    )


def point_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's share of its source's outgoing weight, per period."""
    edge_rows = _read_edge_rows(Dataset(spark, data_dir), _BY_PERIOD)
    shares = transitions(
        materialise(aggregate_directed_edges(edge_rows, _BY_PERIOD)), _BY_PERIOD
    )
    return shares.selectExpr(
        *_BY_PERIOD, "src", "dst", "weight", "weighted_share AS share"
    )


def point_edges_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge in both directions, with weights summed across the two directions."""
    return aggregate_undirected_edges(_read_edge_rows(Dataset(spark, data_dir)))


def point_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted PageRank for every point."""
    return _rank_points(_build_unweighted_graph(Dataset(spark, data_dir)))


def point_rank_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank for every point in each ``time_cluster`` of the input."""
    dataset = Dataset(spark, data_dir)
    edges = materialise(
        aggregate_directed_edges(_read_edge_rows(dataset, _BY_PERIOD), _BY_PERIOD)
    )
    vertices = cross_join_values(
        _read_point_vertices(dataset), edges.select(*_BY_PERIOD).distinct()
    )
    return _rank_points(Graphs(edges, vertices, _BY_PERIOD))


def point_rank_all_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weighted PageRank on ``point_vertices`` with its teleport, start and dangling vectors."""
    dataset = Dataset(spark, data_dir)
    vector_columns = (
        weight_or_zero(column).alias(role) for column, role in _ROLES.items()
    )
    vertices = (
        dataset.table("point_vertices")
        .withColumnRenamed("point_id", "id")
        .select("id", *vector_columns)
    )
    edges = aggregate_directed_edges(
        induced_subgraph_edges(_read_edge_rows(dataset), vertices)
    )
    return _rank_points(Graphs(materialise(edges), vertices))


def approx_top_points(
    spark: SparkSession, data_dir: str, places: int = 50
) -> DataFrame:
    """Return the top ``places`` points by unweighted PageRank, within 5% of the converged ranks."""
    top_points = top_vertices(
        _build_unweighted_graph(Dataset(spark, data_dir)), places, relative_error=0.05
    )
    return top_points.withColumnRenamed("id", "point_id")


def approx_point_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter destinations: all with at least 0.4% of edge rows, and none below 0.2%."""
    hubs = frequent_values(
        _read_edge_rows(Dataset(spark, data_dir)), "dst", share=0.003, slack=0.001
    )
    return hubs.selectExpr("value AS point_id", "estimate AS in_rows", "total_rows")


def approx_point_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge row count and approximate distinct point and edge counts per period."""
    sizes = estimate_graph_sizes(
        _read_edge_rows(Dataset(spark, data_dir), _BY_PERIOD), _BY_PERIOD
    )
    return sizes.withColumnRenamed("vertices", "points")
