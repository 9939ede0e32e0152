"""Write trips partitioned by month or period, or with incomplete rows quarantined.

None of these writers shuffles the trips. Each task writes its input rows directly to their output
partitions, so a skewed month or period is still written by all tasks in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from zoneflow.functions.week import month_start
from zoneflow.operators.cleaning import clean, incomplete
from zoneflow.operators.periods import PeriodModel
from zoneflow.schema import CLEANED_COLUMNS, CLEANED_SCHEMA
from zoneflow.sources.snapshot import Snapshot
from zoneflow.sources.storage import Storage, literal_path
from zoneflow.sources.trip_table import TripTable


def append_by_month(trips: DataFrame, table_dir: str) -> None:
    """Append trips partitioned by ``pickup_month``. Late-arriving trips go to their own month."""
    trips_with_month = trips.select(
        *CLEANED_COLUMNS, month_start("pickup_datetime").alias("pickup_month")
    )
    trips_with_month.write.parquet(table_dir, mode="append", partitionBy="pickup_month")


def read_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current contents of the table written by :func:`append_by_month`."""
    schema = StructType([*CLEANED_SCHEMA, StructField("pickup_month", DateType())])
    return spark.read.schema(schema).parquet(literal_path(table_dir))


def export_by_period(trips: DataFrame, model: PeriodModel, export_dir: str) -> None:
    """Write the trips to ``version-V/by_period/cluster=N`` under ``export_dir``.

    The previous export is replaced only once the write completes, so it stays readable after a
    failure and can safely be the source of ``trips``. Earlier versions are retained on disk.
    """
    labelled_trips = model.label(trips.select(*CLEANED_COLUMNS))
    _get_period_snapshot(trips.sparkSession, export_dir).replace(
        {"by_period": labelled_trips}
    )


def read_by_period(
    spark: SparkSession, export_dir: str, cluster: int | None = None
) -> DataFrame:
    """Read the latest :func:`export_by_period` output, optionally pruned to one partition."""
    trips = _get_period_snapshot(spark, export_dir).read("by_period")
    return trips if cluster is None else trips.filter(col("cluster") == cluster)


def _get_period_snapshot(spark: SparkSession, export_dir: str) -> Snapshot:
    schema = f"{CLEANED_SCHEMA.toDDL()}, cluster int"
    return Snapshot(spark, export_dir, {"by_period": schema}, partition_by=["cluster"])


def append_with_quarantine(
    harmonised_df: DataFrame, batch_id: int, table: TripTable, quarantine_dir: str
) -> DataFrame:
    """Append complete rows to the table, quarantine the rest and return the quarantined rows.

    The quarantine is written first, so every row of a committed batch is accounted for. The call is
    safe to retry if the append fails.
    """
    rejected_df = incomplete(harmonised_df)
    storage = Storage(table.spark)
    batch_dir = f"{quarantine_dir}/batch_id={batch_id}"
    if not storage.exists(batch_dir):
        with storage.new_folder(batch_dir) as temp_dir:
            rejected_df.write.parquet(temp_dir)
    table.append(batch_id, clean(harmonised_df))
    return table.spark.read.schema(rejected_df.schema).parquet(literal_path(batch_dir))
