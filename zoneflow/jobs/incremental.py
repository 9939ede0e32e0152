"""Incremental updates of weekday graphs and their ranks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from zoneflow.operators.cleaning import clean
from zoneflow.operators.graphs import Graphs
from zoneflow.operators.joins import Lookup
from zoneflow.operators.pagerank import pagerank
from zoneflow.operators.zones import build_route_edges, with_weekday
from zoneflow.scratch import materialise
from zoneflow.sources.snapshot import Snapshot


class RouteCounts:
    """Persisted trip counts per weekday and route, with the list of processed files."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        schemas = {
            "edges": "weekday int, src bigint, dst bigint, old_weight bigint, weight bigint",
            "files": "file_path string",
        }
        self._snapshot = Snapshot(spark, snapshot_dir, schemas)

    def read(self) -> DataFrame:
        """Read the edges. ``old_weight`` is the weight before the last merge that added files."""
        return self._snapshot.read("edges")

    def merge(self, harmonised_df: DataFrame) -> bool:
        """Merge harmonised rows into the counts and return whether any file was new.

        The input must contain whole files. Already processed files are skipped, so the merge is
        idempotent.
        """
        processed_files = self._snapshot.read("files")
        incoming_files = harmonised_df.select("file_path").distinct()
        new_files = Lookup.materialised(
            incoming_files.join(processed_files, "file_path", "left_anti")
        )
        if new_files.is_empty:
            return False
        trips = with_weekday(
            clean(new_files.join(harmonised_df, ["file_path"], "left_semi"))
        )
        edges = (
            build_route_edges(trips, ["weekday"])
            .withColumn("old_weight", lit(0))
            .unionByName(self.read().withColumn("old_weight", col("weight")))
            .groupBy("weekday", "src", "dst")
            .agg(expr("sum(old_weight) AS old_weight"), expr("sum(weight) AS weight"))
        )
        self._snapshot.replace(
            {"edges": edges, "files": processed_files.unionByName(new_files.table)}
        )
        return True


class WeekdayRanks:
    """Persisted zone ranks per weekday, with each update warm-started from the previous one."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        schema = (
            "weekday int, zone_id bigint, old_rank double, rank double, iterations int"
        )
        self._snapshot = Snapshot(spark, snapshot_dir, {"ranks": schema})

    def read(self) -> DataFrame:
        """Read the ranks. ``old_rank`` is the warm-start value, or null for a new vertex."""
        return self._snapshot.read("ranks")

    def update(self, graphs: Graphs) -> None:
        """Run PageRank on weekday graphs, warm-starting from the stored ranks, and save the result.

        New vertices start at 0. A weekday without stored ranks starts from a uniform distribution.
        """
        old_ranks = self.read().selectExpr(
            "weekday", "zone_id AS id", "rank AS old_rank"
        )
        vertices = materialise(
            graphs.vertices().join(old_ranks, ["weekday", "id"], "left")
        )
        initial_ranks = vertices.selectExpr(
            "weekday", "id", "nvl(old_rank, 0) AS start"
        )
        ranks = (
            pagerank(replace(graphs, listed=initial_ranks))
            .join(vertices, ["weekday", "id"])
            .selectExpr("weekday", "id AS zone_id", "old_rank", "rank", "iterations")
        )
        self._snapshot.replace({"ranks": ranks})
