"""Backfill the streaming jobs from a dataset's trip tables.

The tables are streamed in place, in two runs that share a checkpoint: first the taxi tables, to
produce initial results quickly, then the much larger ride-hailing table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zoneflow.operators.periods import repeatable_periods
from zoneflow.schema import SERVICES
from zoneflow.scratch import new_scratch_path
from zoneflow.sources.dataset import Dataset
from zoneflow.sources.model_file import write_model
from zoneflow.sources.trip_table import TripTable
from zoneflow.streaming.feed import Feed
from zoneflow.streaming.ingest import start_ingest
from zoneflow.streaming.periods import StreamingLabels, StreamingPeriods
from zoneflow.streaming.routes import StreamingEdges, StreamingRanks

_CABS = ("yellow", "green")


def _build_backfill_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    return [
        Feed(spark, data_dir, pattern=f"{{{','.join(services)}}}_trips.parquet")
        for services in (_CABS, SERVICES)
    ]


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return the cleaned trips."""
    table = TripTable(spark, new_scratch_path(spark, "cleaned"))
    for feed in _build_backfill_feeds(spark, data_dir):
        start_ingest(feed, table).awaitTermination()
    return table.trips()


def stream_zone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's final trip count and latest pickup per weekday and route."""
    edges = StreamingEdges(spark, new_scratch_path(spark, "edges"))
    for feed in _build_backfill_feeds(spark, data_dir):
        edges.start(feed).awaitTermination()
    return edges.read()


def stream_zone_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's final trip-weighted zone ranks for each weekday."""
    ranks = StreamingRanks(spark, new_scratch_path(spark, "ranks"))
    for feed in _build_backfill_feeds(spark, data_dir):
        ranks.run(feed)
    return ranks.read()


def stream_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals per period and service, using a model fitted on the ledger's files."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "labels")
    loaded_trips, _ = dataset.split_by_ledger(dataset.trips())
    model_path = f"{output_dir}/periods.json"
    write_model(spark, model_path, repeatable_periods(loaded_trips))
    labels = StreamingLabels(spark, output_dir)
    for feed in _build_backfill_feeds(spark, data_dir):
        labels.start(feed, model_path).awaitTermination()
    return labels.totals()


def stream_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period centres learned online and the number of trips used to fit them."""
    periods = StreamingPeriods(spark, new_scratch_path(spark, "periods"))
    for feed in _build_backfill_feeds(spark, data_dir):
        periods.start(feed).awaitTermination()
    model = periods.model()
    trip_count = lit(sum(period.trips for period in model.periods)).cast("bigint")
    return model.to_frame(spark).select(
        "cluster", "centre", trip_count.alias("trips_seen")
    )
