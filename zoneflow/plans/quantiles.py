"""Quantiles of pickup hours and fares."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from zoneflow.functions.numbers import finite_or_null
from zoneflow.operators.periods import PERIOD_COUNT
from zoneflow.operators.zones import with_weekday
from zoneflow.sources.dataset import Dataset

# Accuracy for percentile_approx: the rank error is at most 1 / FARE_ACCURACY of the group size.
FARE_ACCURACY = 500


def approx_equal_volume_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six cut points that split each service's week into seven near-equal-volume periods.

    Hour of week has only 10080 distinct values, one per minute. Counting them is cheaper than a
    quantile sketch and balances the periods as evenly as minute granularity allows.
    """
    service_window = Window.partitionBy("service")
    return (
        Dataset(spark, data_dir)
        .trips()
        .groupBy("service", "pickup_hour_of_week")
        .count()
        .select(
            "service",
            "pickup_hour_of_week",
            F.sum("count")
            .over(service_window.orderBy("pickup_hour_of_week"))
            .alias("so_far"),
            F.sum("count").over(service_window).alias("trips"),
        )
        .selectExpr("*", f"explode(sequence(1, {PERIOD_COUNT - 1})) AS cut_no")
        .filter(f"so_far * {PERIOD_COUNT} >= trips * cut_no")
        .groupBy("service", "cut_no")
        .agg(expr("min(pickup_hour_of_week) AS cut_hour"), expr("max(trips) AS trips"))
    )


def approx_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of finite fares per weekday and pickup zone."""
    return (
        with_weekday(Dataset(spark, data_dir).trips())
        .filter(finite_or_null("base_passenger_fare").isNotNull())
        .groupBy("weekday", col("pulocationid").alias("zone_id"))
        .agg(
            count("*").alias("trips"),
            percentile_approx("base_passenger_fare", [0.5, 0.9], FARE_ACCURACY).alias(
                "fares"
            ),
        )
        .selectExpr(
            "* EXCEPT (fares)", "fares[0] AS median_fare", "fares[1] AS p90_fare"
        )
    )
