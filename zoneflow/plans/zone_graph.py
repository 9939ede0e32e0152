"""Queries on the per-weekday zone graphs, and validation of user-supplied weight vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from zoneflow.jobs.incremental import RouteCounts
from zoneflow.operators.graphs import transitions
from zoneflow.operators.vectors import check_vectors
from zoneflow.operators.zones import (
    build_route_edges,
    build_weekday_graphs,
    with_weekday,
    build_zone_graphs,
)
from zoneflow.scratch import new_scratch_path
from zoneflow.sources.dataset import Dataset


def zone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per weekday and route."""
    return build_route_edges(
        with_weekday(Dataset(spark, data_dir).trips()), ["weekday"]
    )


def zone_edges_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an edge table from processed files, merge in all files and report each edge's outcome."""
    dataset = Dataset(spark, data_dir)
    raw_trips = dataset.deliveries()
    processed_trips, _ = dataset.split_by_ledger(raw_trips)
    route_counts = RouteCounts(spark, new_scratch_path(spark, "edges"))
    route_counts.merge(processed_trips)
    old_weight_column = "old_weight" if route_counts.merge(raw_trips) else "weight"
    outcome_sql = """CASE
        WHEN old_weight = 0 THEN 'inserted'
        WHEN old_weight = weight THEN 'kept'
        ELSE 'updated' END AS outcome"""
    return (
        route_counts.read()
        .withColumn("old_weight", col(old_weight_column))
        .selectExpr("*", outcome_sql)
    )


def zone_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in/out degrees and trip counts per weekday and zone; out-degree 0 marks dangling."""
    degrees = build_weekday_graphs(Dataset(spark, data_dir).trips()).degrees()
    vertex_counts = degrees.groupBy("weekday").agg(expr("count(*) AS vertex_count"))
    # Safe to broadcast: at most seven rows, one per weekday.
    return degrees.join(broadcast(vertex_counts), "weekday").selectExpr(
        "weekday",
        "id AS zone_id",
        "out_degree",
        "in_degree",
        "out_weight AS trips_out",
        "in_weight AS trips_in",
        "out_degree = 0 AS is_dangling",
        "vertex_count",
    )


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uniform and trip-weighted zone transition probabilities per weekday."""
    graphs = build_weekday_graphs(Dataset(spark, data_dir).trips())
    return transitions(graphs.edges, graphs.keys).drop("weight")


def weight_vector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weight vector against the graph of all trips and list its missing zones."""
    dataset = Dataset(spark, data_dir)
    weights = dataset.table("zone_weights").withColumnRenamed("zone_id", "id")
    validation = check_vectors(
        build_zone_graphs(dataset.trips()), weights, ["profile_id", "kind"]
    )
    return validation.withColumnsRenamed(
        {"missing_ids": "missing_zones", "extra_ids": "extra_zones"}
    )
