"""Streaming jobs for periods of the week: labelling with a saved model, and online training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField

from zoneflow.operators.demand_curve import least_cost
from zoneflow.operators.periods import (
    PERIOD_COUNT,
    PeriodModel,
    build_demand_curves,
    period_spans,
)
from zoneflow.sources.model_file import read_model, write_model
from zoneflow.sources.snapshot import Snapshot
from zoneflow.sources.trip_table import TripTable
from zoneflow.streaming.feed import Feed
from zoneflow.streaming.ingest import append_once


class StreamingLabels:
    """Maintains a table of trips labelled by period, and running totals per period and service."""

    def __init__(self, spark: SparkSession, output_dir: str):
        label_fields = [
            StructField("service", StringType()),
            StructField("cluster", IntegerType()),
        ]
        totals_schema = (
            "cluster int, service string, trips bigint, "
            "min_pickup_hour_of_week double, max_pickup_hour_of_week double"
        )
        self.table = TripTable(spark, f"{output_dir}/trips", label_fields)
        self._snapshot = Snapshot(
            spark, f"{output_dir}/totals", {"totals": totals_schema}
        )

    def totals(self) -> DataFrame:
        """Return the running trip count and min/max pickup hour per ``cluster`` and ``service``."""
        return self._snapshot.read("totals")

    def start(self, feed: Feed, model_path: str) -> StreamingQuery:
        """Label the feed's trips with a saved model, without updating its centres."""
        model = read_model(feed.spark, model_path)
        return feed.start(partial(self._write_batch, model), self.table.folder)

    def _write_batch(self, model: PeriodModel, trips: DataFrame, batch_id: int) -> bool:
        is_new = append_once(self.table, model.label(trips), batch_id)
        if self._snapshot.notes().get("batches", 0) > batch_id:
            return is_new
        totals = (
            period_spans(self.table.batches([batch_id]), ["service"])
            .unionByName(self.totals())
            .groupBy("cluster", "service")
            .agg(
                expr("sum(trips) AS trips"),
                expr("min(min_pickup_hour_of_week) AS min_pickup_hour_of_week"),
                expr("max(max_pickup_hour_of_week) AS max_pickup_hour_of_week"),
            )
        )
        self._snapshot.replace({"totals": totals}, batches=batch_id + 1)
        return is_new


class StreamingPeriods:
    """Refits a period model after every micro-batch, without rereading earlier trips.

    The state is the trip count per minute of the week. This is a sufficient statistic for k-means,
    so the model matches a batch run over the same trips, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, output_dir: str, k: int = PERIOD_COUNT):
        self.model_path = f"{output_dir}/periods.json"
        self._spark = spark
        self._folder = output_dir
        self._k = k
        self._snapshot = Snapshot(
            spark, f"{output_dir}/demand", {"curve": "minute int, trips bigint"}
        )

    def model(self) -> PeriodModel:
        """Load the model fitted after the latest batch."""
        return read_model(self._spark, self.model_path)

    def start(self, feed: Feed) -> StreamingQuery:
        """Start a query that trains the model on the feed's trips."""
        return feed.start(self._refit, self._folder)

    def _refit(self, trips: DataFrame, batch_id: int) -> bool:
        is_new = self._snapshot.notes().get("batches", 0) <= batch_id
        if is_new:
            counts = self._snapshot.read("curve").unionByName(
                build_demand_curves(trips)
            )
            curve = counts.groupBy("minute").agg(F.sum("trips").alias("trips"))
            self._snapshot.replace({"curve": curve}, batches=batch_id + 1)
        model = PeriodModel.fit(self._snapshot.read("curve"), least_cost, self._k)
        write_model(self._spark, self.model_path, model)
        return is_new
