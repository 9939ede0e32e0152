"""Zone PageRank queries over fixed groupings of trips, covering every PageRank option.

Unless a query states otherwise, routes are unweighted and trip counts are ignored.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, expr, lag, when

from zoneflow.functions.numbers import weight_or_zero
from zoneflow.functions.week import month_start
from zoneflow.jobs.incremental import WeekdayRanks
from zoneflow.jobs.profiles import rank_for_profiles
from zoneflow.operators.pagerank import pagerank, pagerank_trace
from zoneflow.operators.zones import (
    rank_position,
    build_weekday_graphs,
    build_zone_graphs,
)
from zoneflow.scratch import create_local_dataframe, new_scratch_path
from zoneflow.sources.dataset import Dataset

DAMPING_PERCENTS = (50, 70, 85, 95, 99)

_ZONE_RANK = ("id AS zone_id", "rank")


def zone_rank_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone ranks and the iteration count for each weekday."""
    graphs = build_weekday_graphs(Dataset(spark, data_dir).trips())
    return pagerank(graphs.unweighted()).selectExpr(
        "weekday", *_ZONE_RANK, "iterations"
    )


def zone_rank_fare_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones per weekday, weighting each route by its positive, finite fares."""
    graphs = build_weekday_graphs(
        Dataset(spark, data_dir).trips(), weight_or_zero("base_passenger_fare")
    )
    return pagerank(graphs).selectExpr("weekday", *_ZONE_RANK)


def zone_rank_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones per weekday, treating routes as undirected edges."""
    graphs = build_weekday_graphs(Dataset(spark, data_dir).trips())
    return pagerank(graphs.undirected().unweighted()).selectExpr("weekday", *_ZONE_RANK)


def zone_rank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's rank change per iteration, for tuning tolerance and max iterations."""
    return pagerank_trace(
        build_weekday_graphs(Dataset(spark, data_dir).trips()).unweighted()
    )


def zone_rank_damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones over all trips for five damping factors; unconverged runs get null ranks."""
    damping_factors = create_local_dataframe(
        spark, zip(DAMPING_PERCENTS), "damping_percent int"
    )
    graph = build_zone_graphs(Dataset(spark, data_dir).trips()).unweighted()
    ranks = pagerank(
        graph.in_variants(damping_factors),
        damping="damping_percent / 100",
        strict=False,
    )
    return ranks.withColumn("rank", expr("IF(converged, rank, NULL)")).selectExpr(
        "damping_percent", *_ZONE_RANK, "iterations", "converged"
    )


def zone_rank_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip-weighted zone ranks for each of the 168 hours of the week."""
    trips = Dataset(spark, data_dir).trips()
    trips_with_hour = trips.selectExpr("*", "INT(pickup_hour_of_week) AS week_hour")
    return pagerank(build_zone_graphs(trips_with_hour, ["week_hour"])).selectExpr(
        "week_hour", *_ZONE_RANK
    )


def zone_rank_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip-weighted zone ranks per service and month, with the previous month's rank."""
    keys = ["service", "pickup_month"]
    trips = Dataset(spark, data_dir).trips()
    graphs = build_zone_graphs(
        trips.withColumn("pickup_month", month_start("pickup_datetime")), keys
    )
    zone_window = Window.partitionBy("service", "zone_id").orderBy("pickup_month")
    is_consecutive_month = add_months(lag("pickup_month").over(zone_window), 1) == col(
        "pickup_month"
    )
    return (
        pagerank(graphs)
        .selectExpr(*keys, *_ZONE_RANK)
        .withColumn(
            "previous_rank", when(is_consecutive_month, lag("rank").over(zone_window))
        )
    )


def zone_rank_weighting_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's unweighted and trip-weighted rank and position per weekday."""
    graphs = build_weekday_graphs(Dataset(spark, data_dir).trips())
    uniform_ranks = pagerank(graphs.unweighted()).selectExpr(
        "weekday", "id", "rank AS uniform_rank"
    )
    weighted_ranks = pagerank(graphs).selectExpr(
        "weekday", "id", "rank AS weighted_rank"
    )
    return (
        uniform_ranks.join(weighted_ranks, ["weekday", "id"])
        .withColumnRenamed("id", "zone_id")
        .withColumn("uniform_place", rank_position("uniform_rank", ["weekday"]))
        .withColumn("weighted_place", rank_position("weighted_rank", ["weekday"]))
    )


def zone_rank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday ranks for all trips, warm-started from the ranks of the processed files."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips()
    processed_trips, _ = dataset.split_by_ledger(trips)
    graphs = build_weekday_graphs(trips)
    rank_table = WeekdayRanks(spark, new_scratch_path(spark, "ranks"))
    # A weekday with only new trips still has an initial graph: the city zones with no edges.
    rank_table.update(
        replace(graphs, edges=build_weekday_graphs(processed_trips).edges).unweighted()
    )
    rank_table.update(graphs.unweighted())
    return rank_table.read()


def zone_rank_personalized(
    spark: SparkSession, data_dir: str, report: str = ""
) -> DataFrame:
    """Rank zones over all trips using each profile's personalization (teleport) vector."""
    return _rank_by_profile(spark, data_dir, "personalization", report).drop(
        "iterations"
    )


def zone_rank_start_vector(
    spark: SparkSession, data_dir: str, report: str = ""
) -> DataFrame:
    """Rank zones over all trips from each profile's start vector, and report iteration counts."""
    return _rank_by_profile(spark, data_dir, "nstart", report)


def zone_rank_dangling_vector(
    spark: SparkSession, data_dir: str, report: str = ""
) -> DataFrame:
    """Rank zones over all trips using each profile's dangling vector for zones with no pickups."""
    return _rank_by_profile(spark, data_dir, "dangling", report).drop("iterations")


def _rank_by_profile(
    spark: SparkSession, data_dir: str, kind: str, report: str
) -> DataFrame:
    """Rank zones for each profile's vector of the given ``kind``.

    Rejected profiles are written to the new directory ``report``. If none is given, they go to a
    scratch directory whose path is reported in a warning.
    """
    dataset = Dataset(spark, data_dir)
    weights = dataset.table("zone_weights").filter(col("kind") == kind)
    graph = build_zone_graphs(dataset.trips()).unweighted()
    ranks = rank_for_profiles(
        graph, weights, report or new_scratch_path(spark, "profiles")
    )
    return ranks.selectExpr("profile_id", *_ZONE_RANK, "iterations")
