"""Data quality reports on incomplete, implausible, late-arriving and duplicate trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from zoneflow.functions.filenames import extract_file_month
from zoneflow.functions.week import month_start
from zoneflow.jobs.exports import append_by_month, append_with_quarantine, read_by_month
from zoneflow.operators.cleaning import is_complete
from zoneflow.operators.zones import CITY_ZONES
from zoneflow.schema import REQUIRED_COLUMNS
from zoneflow.scratch import materialise, new_scratch_path
from zoneflow.sources.dataset import Dataset
from zoneflow.sources.trip_table import TripTable


def quarantine_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and return quarantined rows with their file and missing columns."""
    output_dir = new_scratch_path(spark, "quarantine")
    table = TripTable(spark, f"{output_dir}/cleaned")
    raw_trips = Dataset(spark, data_dir).deliveries()
    return append_with_quarantine(raw_trips, 1, table, f"{output_dir}/incomplete")


def file_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, complete trips and each type of implausible trip per source file."""
    city_zone_range = f"BETWEEN {CITY_ZONES[0]} AND {CITY_ZONES[-1]}"
    is_outside_city = (
        f"NOT (pulocationid {city_zone_range} AND dolocationid {city_zone_range})"
    )
    return (
        Dataset(spark, data_dir)
        .deliveries()
        .withColumn("kept", is_complete())
        .groupBy("service", "file_path")
        .agg(
            expr("count(*) AS raw_rows"),
            expr("count_if(kept) AS kept_rows"),
            expr("count_if(kept AND base_passenger_fare < 0) AS negative_fares"),
            expr(
                "count_if(kept AND dropoff_datetime < pickup_datetime) AS reversed_times"
            ),
            expr(f"count_if(kept AND {is_outside_city}) AS outside_zones"),
            expr("min(pickup_datetime) FILTER (WHERE kept) AS first_pickup"),
            expr("max(pickup_datetime) FILTER (WHERE kept) AS last_pickup"),
        )
    )


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by service, file month and calendar months since pickup (negative if early).

    Files with no month in their path are excluded.
    """
    months_late = (
        "INT(months_between(DATE(file_month || '-01'), pickup_month)) AS months_late"
    )
    return (
        Dataset(spark, data_dir)
        .trips()
        # Pre-aggregate so each path is parsed once per month instead of once per trip.
        .groupBy(
            "service", "file_path", month_start("pickup_datetime").alias("pickup_month")
        )
        .agg(expr("count(*) AS trips"))
        .withColumn("file_month", extract_file_month("file_path"))
        .groupBy("service", "file_month", expr(months_late))
        .agg(expr("sum(trips) FILTER (WHERE file_month IS NOT NULL) AS trips"))
        # A predicate on file_month would be pushed down and run the regex on every trip.
        .filter("trips IS NOT NULL")
    )


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trips with their occurrence count and distinct source file count.

    Uses one scan and one shuffle. Partial aggregation means each task shuffles only one row per
    distinct trip.
    """
    return (
        Dataset(spark, data_dir)
        .trips()
        .groupBy(*REQUIRED_COLUMNS)
        .agg(expr("count(*) AS copies"), expr("collect_set(file_path) AS files"))
        .filter("copies > 1")
        .selectExpr(
            *REQUIRED_COLUMNS,
            "copies",
            "BIGINT(size(files)) AS file_count",
            "array_min(files) AS first_file",
        )
    )


def cleaned_table_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored trips per month before and after appending the files not yet in the ledger."""
    dataset = Dataset(spark, data_dir)
    table_dir = new_scratch_path(spark, "by-month")

    def count_trips_by_month(alias: str) -> DataFrame:
        return (
            read_by_month(spark, table_dir)
            .groupBy("pickup_month")
            .agg(count("*").alias(alias))
        )

    processed_trips, new_trips = dataset.split_by_ledger(dataset.trips())
    append_by_month(processed_trips, table_dir)
    counts_before = materialise(count_trips_by_month("trips_before"))
    append_by_month(new_trips, table_dir)
    counts_after = count_trips_by_month("trips_after")
    return counts_before.join(counts_after, "pickup_month", "right").fillna(
        {"trips_before": 0}
    )
