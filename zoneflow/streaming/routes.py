"""Streaming updates to the per-weekday zone graphs and their PageRank scores."""

import time
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from zoneflow.operators.admission import Cadence
from zoneflow.operators.pagerank import pagerank
from zoneflow.operators.zones import build_graphs_from_routes, with_weekday
from zoneflow.sources.snapshot import Snapshot
from zoneflow.streaming.feed import BatchWriter, Feed


class StreamingEdges:
    """Maintains an edge table with the trip count and latest pickup per weekday and route."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "weekday int, src bigint, dst bigint, weight bigint, last_pickup timestamp_ntz"
        self._folder = output_dir
        self._snapshot = Snapshot(spark, output_dir, {"edges": schema})

    def read(self) -> DataFrame:
        """Read the edges as of the latest batch."""
        return self._snapshot.read("edges")

    def batches(self) -> int:
        """Return the number of batches merged into the edge table."""
        return self._snapshot.notes().get("batches", 0)

    def start(
        self, feed: Feed, write_batch: BatchWriter | None = None
    ) -> StreamingQuery:
        """Start a query that passes each batch to :meth:`upsert` or a ``write_batch`` wrapper."""
        return feed.start(write_batch or self.upsert, self._folder)

    def upsert(self, trips: DataFrame, batch_id: int) -> bool:
        """Merge a batch into the totals, using the batch count stored with them to skip replays."""
        if batch_id < self.batches():
            return False
        routes = with_weekday(trips).selectExpr(
            "weekday", "pulocationid", "dolocationid", "1L", "pickup_datetime"
        )
        edges = (
            self.read()
            .union(routes)
            .groupBy("weekday", "src", "dst")
            .agg(expr("sum(weight) AS weight"), expr("max(last_pickup) AS last_pickup"))
        )
        self._snapshot.replace({"edges": edges}, batches=batch_id + 1)
        return True


class StreamingRanks:
    """Recomputes and publishes trip-weighted zone ranks per weekday whenever the trigger fires.

    PageRank runs on the aggregated edges, so its cost does not grow with the number of trips.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, trigger: Cadence = Cadence()
    ):
        schema = "weekday int, zone_id bigint, rank double"
        self._edges = StreamingEdges(spark, f"{output_dir}/edges")
        self._snapshot = Snapshot(spark, f"{output_dir}/ranks", {"ranks": schema})
        self._cadence = trigger
        self._turn = Lock()
        self._last_batch_at = time.monotonic()

    def read(self) -> DataFrame:
        """Read the latest published ranks."""
        return self._snapshot.read("ranks")

    def batches(self) -> int:
        """Return the number of batches included in the published ranks."""
        return self._snapshot.notes().get("batches", 0)

    def run(self, feed: Feed) -> None:
        """Process the feed until it is drained or the query stops, then publish the final ranks."""
        query = self._edges.start(feed, self._write_batch)
        try:
            while not query.awaitTermination(feed.poll_seconds):
                if time.monotonic() - self._last_batch_at >= self._cadence.idle_seconds:
                    self._publish(if_behind_by=1)
        finally:
            query.stop()
        self._publish(if_behind_by=1)

    def _write_batch(self, trips: DataFrame, batch_id: int) -> bool:
        with self._turn:
            is_new = self._edges.upsert(trips, batch_id)
            self._last_batch_at = time.monotonic()
        self._publish(if_behind_by=self._cadence.batches)
        return is_new

    def _publish(self, if_behind_by: int) -> None:
        with self._turn:
            edge_batch_count = self._edges.batches()
            if edge_batch_count - self.batches() >= if_behind_by:
                ranks = pagerank(
                    build_graphs_from_routes(self._edges.read(), ["weekday"])
                )
                zone_ranks = ranks.selectExpr("weekday", "id AS zone_id", "rank")
                self._snapshot.replace({"ranks": zone_ranks}, batches=edge_batch_count)
