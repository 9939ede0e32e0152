"""Queries that profile weekly demand and cluster pickup times into periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, count, expr, lag, posexplode

from zoneflow.functions.numbers import finite_or_null
from zoneflow.functions.week import (
    MINUTES_PER_WEEK,
    minute_of_week,
    minutes_between,
    month_start,
)
from zoneflow.jobs.exports import export_by_period, read_by_period
from zoneflow.operators.demand_curve import fixed_start, least_cost
from zoneflow.operators.kmeans import cluster_standardised
from zoneflow.operators.periods import (
    PERIOD_COUNT,
    SPAN_COLUMNS,
    best_periods,
    build_demand_curves,
    fit_curves,
    fit_cumulative_curves,
    repeatable_periods,
    fit_seeded_periods,
)
from zoneflow.scratch import new_scratch_path
from zoneflow.sources.dataset import Dataset
from zoneflow.sources.model_file import read_model, write_model
from zoneflow.sources.result_files import write_spans

PERIOD_COUNTS_TO_TRY = range(2, 12 + 1)

_SPAN_REPORT = ("cluster", "centre", "trips", *SPAN_COLUMNS)


def week_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs for each of the week's 10080 minutes."""
    event_minutes = array(
        minute_of_week("pickup_datetime"), minute_of_week("dropoff_datetime")
    )
    events = (
        Dataset(spark, data_dir)
        .trips()
        .select(posexplode(event_minutes).alias("side", "minute"))
    )
    all_minutes = spark.range(MINUTES_PER_WEEK, numPartitions=1).selectExpr(
        "INT(id) AS minute"
    )
    return (
        events.unionByName(all_minutes, allowMissingColumns=True)
        .groupBy("minute")
        .agg(
            expr("count_if(side = 0) AS pickups"),
            expr("count_if(side = 1) AS dropoffs"),
        )
        .selectExpr(
            "minute AS minute_of_week",
            "minute / 60 AS hour_of_week",
            "* EXCEPT (minute)",
        )
    )


def kmeans_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven optimal periods to the pickup times and publish their spans as a CSV file."""
    model = best_periods(Dataset(spark, data_dir).trips())
    write_spans(spark, new_scratch_path(spark, "results"), model)
    return model.to_frame(spark).select(*_SPAN_REPORT)


def seeded_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven periods using Spark ML k-means with seeded random initialisation."""
    periods = fit_seeded_periods(Dataset(spark, data_dir).trips()).to_frame(spark)
    return periods.filter("trips > 0").select(*_SPAN_REPORT)


def repeatable_time_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven periods with centroids initialised at noon each day, keeping empty clusters."""
    curve = build_demand_curves(Dataset(spark, data_dir).trips())
    return fit_curves(curve, fixed_start).select(*_SPAN_REPORT)


def time_spans_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit repeatable periods separately for each service, dropping empty clusters."""
    curves = build_demand_curves(Dataset(spark, data_dir).trips(), ["service"])
    periods = fit_curves(curves, fixed_start, ["service"])
    return periods.filter("trips > 0").select("service", *_SPAN_REPORT)


def time_span_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit repeatable periods on all trips through each month, adding the prior month's centroids.

    The trips are scanned once: each month's demand curve is added to a running total.
    """
    trips = Dataset(spark, data_dir).trips()
    trips_with_month = trips.withColumn("through_month", month_start("pickup_datetime"))
    monthly_curves = build_demand_curves(trips_with_month, ["through_month"])
    previous_centre = lag("centre").over(
        Window.partitionBy("cluster").orderBy("through_month")
    )
    return fit_cumulative_curves(monthly_curves, fixed_start, "through_month").select(
        "through_month",
        "cluster",
        "centre",
        "trips",
        previous_centre.alias("previous_centre"),
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal periods and their cost for each k from 2 to 12, for the elbow method."""
    curve = build_demand_curves(Dataset(spark, data_dir).trips())
    periods = fit_curves(curve, least_cost, counts=PERIOD_COUNTS_TO_TRY)
    return periods.select("k", "cluster", "centre", "trips", "cost")


def kmeans_zones_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven trip clusters on standardised pickup hour, pickup zone and dropoff zone."""
    features = ["pickup_hour_of_week", "pulocationid", "dolocationid"]
    clusters = cluster_standardised(
        Dataset(spark, data_dir).trips(), features, PERIOD_COUNT
    )
    return clusters.selectExpr(
        "cluster",
        "pulocationid AS centre_pickup_zone",
        "dolocationid AS centre_dropoff_zone",
        "pickup_hour_of_week AS centre_hour",
        "members AS trips",
        "cost",
    )


def kmeans_label_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label trips from unprocessed files using a saved model trained on files in the ledger."""
    dataset = Dataset(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'model')}/periods.json"
    processed_trips, new_trips = dataset.split_by_ledger(dataset.trips())
    write_model(spark, model_path, best_periods(processed_trips))
    model = read_model(spark, model_path)
    return model.describe(model.label(new_trips), "centre").select(
        "file_path",
        "pulocationid",
        "dolocationid",
        "pickup_datetime",
        "pickup_hour_of_week",
        "cluster",
        "centre",
    )


def clustered_trips_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips partitioned by repeatable period and read them back."""
    trips = Dataset(spark, data_dir).trips()
    output_dir = new_scratch_path(spark, "export")
    export_by_period(trips, repeatable_periods(trips), output_dir)
    return read_by_period(spark, output_dir)


def cluster_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean finite fare and mean duration per repeatable period and service."""
    trips = Dataset(spark, data_dir).trips()
    return (
        repeatable_periods(trips)
        .label(trips)
        .groupBy("cluster", "service")
        .agg(
            count("*").alias("trips"),
            avg(finite_or_null("base_passenger_fare")).alias("mean_fare"),
            avg(minutes_between("pickup_datetime", "dropoff_datetime")).alias(
                "mean_minutes"
            ),
        )
    )


def cluster_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by the repeatable periods of their pickup and dropoff times."""
    trips = Dataset(spark, data_dir).trips()
    model = repeatable_periods(trips)
    return trips.groupBy(
        model.cluster_of("pickup_hour_of_week").alias("pickup_cluster"),
        model.cluster_of("dropoff_hour_of_week").alias("dropoff_cluster"),
    ).agg(count("*").alias("trips"))
