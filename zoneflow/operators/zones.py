"""Directed zone graphs, with edges from pickup zones to dropoff zones."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from zoneflow.functions.numbers import safe_scale
from zoneflow.functions.week import weekday
from zoneflow.operators.graphs import Graphs, aggregate_directed_edges
from zoneflow.schema import trips_per_row_sql
from zoneflow.scratch import materialise, materialise_with_metrics

# City zone IDs. These are always ranked; other IDs are ranked only if they appear in a trip.
CITY_ZONES = range(1, 263 + 1)


def with_weekday(trips: DataFrame) -> DataFrame:
    """Add a ``weekday`` column derived from the pickup time (Monday = 0)."""
    return trips.withColumn("weekday", weekday("pickup_datetime"))


def build_route_edges(
    trips: DataFrame, keys: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Aggregate trips into one edge per route, including self-loops. Trip weight defaults to 1."""
    if weight is None:
        weight = expr(trips_per_row_sql(trips.schema))
    weighted = trips.withColumn("weight", weight)
    routes = weighted.selectExpr(
        *keys, "pulocationid AS src", "dolocationid AS dst", "weight"
    )
    return aggregate_directed_edges(routes, keys)


def build_zone_graphs(
    trips: DataFrame,
    keys: Sequence[str] = (),
    weight: Column | None = None,
    zones: range = CITY_ZONES,
) -> Graphs:
    """Build one graph per distinct key combination in a single scan of the trips.

    If the weights are large enough that their sums could overflow, a second scan scales them
    down uniformly.
    """
    routes = build_route_edges(trips, keys, weight)
    edges, (edge_count, max_weight) = materialise_with_metrics(
        routes, "count(*)", "max(weight)"
    )
    if (scale := safe_scale(max_weight)) < 1:
        edges = materialise(build_route_edges(trips, keys, weight * scale))
    return replace(
        build_graphs_from_routes(edges, keys, zones),
        size_bound=2 * edge_count + len(zones),
    )


def build_graphs_from_routes(
    edges: DataFrame, keys: Sequence[str], zones: range = CITY_ZONES
) -> Graphs:
    """Build zone graphs from edges that are already aggregated and materialised."""
    graph_keys = (
        edges.select(*keys).distinct() if keys else edges.sparkSession.sql("SELECT 1")
    )
    zone_ids_expr = f"explode(sequence({zones[0]}L, {zones[-1]}L, {zones.step}L)) AS id"
    return Graphs(edges, graph_keys.selectExpr(*keys, zone_ids_expr), tuple(keys))


def build_weekday_graphs(trips: DataFrame, weight: Column | None = None) -> Graphs:
    """Build one zone graph for each ``weekday`` that has trips."""
    return build_zone_graphs(with_weekday(trips), ["weekday"], weight)


def rank_position(rank_col: str, keys: Sequence[str]) -> Column:
    """Return each zone's 1-based position in its graph, by descending rank and then ``zone_id``.

    Ranks are rounded to nine decimal places so that floating-point noise does not break ties.
    """
    window = Window.partitionBy(*keys).orderBy(F.round(rank_col, 9).desc(), "zone_id")
    return row_number().over(window)
