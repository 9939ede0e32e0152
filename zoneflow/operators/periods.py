"""Periods of the week: k-means clusters of trip pickup hours.

The trips are scanned once, regardless of data volume or the number of k-means iterations. They are
counted per minute of the week, which shuffles at most 10080 rows per task and key, and the
centroids are fitted on those counts. Distance is linear: the week does not wrap around.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, sequence, year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from zoneflow.functions.week import MINUTES_PER_WEEK, hour_to_minute
from zoneflow.operators.demand_curve import (
    Centroids,
    DemandCurve,
    ClusteringMethod,
    fixed_start,
    cluster_end_minutes,
    least_cost,
)
from zoneflow.operators.kmeans import DEFAULT_SEED, fit_centroids
from zoneflow.schema import trips_per_row_sql
from zoneflow.scratch import create_local_dataframe, materialise

# Default number of periods, matching the number of days in a week.
PERIOD_COUNT = 7

SPAN_COLUMNS = ("min_pickup_hour_of_week", "max_pickup_hour_of_week")


class Period(NamedTuple):
    """One cluster. Hours are hours of the week; ``cost`` is the within-cluster sum of squares."""

    cluster: int
    centre: float
    last_minute: int
    trips: int
    min_pickup_hour_of_week: float | None
    max_pickup_hour_of_week: float | None
    cost: float


_PERIOD_SCHEMA = (
    "cluster int, centre double, last_minute int, trips bigint, "
    "min_pickup_hour_of_week double, max_pickup_hour_of_week double, cost double"
)


@dataclass(frozen=True)
class PeriodModel:
    """Fitted periods, numbered from 0 in chronological order."""

    periods: tuple[Period, ...]

    def cluster_of(self, hour_col: str = "pickup_hour_of_week") -> Column:
        """Return the nearest cluster for an hour of the week. Ties go to the lower cluster."""
        if not self.periods:
            return expr("CAST(NULL AS INT)")
        branches = (
            f"WHEN {hour_col} < {(period.last_minute + 0.5) / 60}D THEN {period.cluster}"
            for period in self.periods
        )
        return expr(f"CASE {' '.join(branches)} ELSE {self.periods[-1].cluster} END")

    def label(self, trips: DataFrame) -> DataFrame:
        """Add a ``cluster`` column based on pickup hour. Also supports streaming DataFrames."""
        return trips.withColumn("cluster", self.cluster_of())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per period, with the fields of :class:`Period`."""
        return create_local_dataframe(spark, self.periods, _PERIOD_SCHEMA)

    def describe(self, labelled_df: DataFrame, *fields: str) -> DataFrame:
        """Add the given :class:`Period` fields by joining on ``cluster``."""
        periods_df = self.to_frame(labelled_df.sparkSession).select("cluster", *fields)
        # Safe to broadcast: one row per period.
        return labelled_df.join(broadcast(periods_df), "cluster")

    @classmethod
    def fit(
        cls, curve: DataFrame, method: ClusteringMethod, k: int = PERIOD_COUNT
    ) -> "PeriodModel":
        """Fit ``k`` periods to a single demand curve."""
        rows = fit_curves(curve, method, counts=[k]).drop("k").collect()
        return cls(tuple(sorted(Period(*row) for row in rows)))


def best_periods(trips: DataFrame, k: int = PERIOD_COUNT) -> PeriodModel:
    """Fit the minimum-cost periods. No period is empty."""
    return PeriodModel.fit(build_demand_curves(trips), least_cost, k)


def repeatable_periods(trips: DataFrame, k: int = PERIOD_COUNT) -> PeriodModel:
    """Fit exactly ``k`` periods, initialised from equal spans of the week. Some may be empty."""
    return PeriodModel.fit(build_demand_curves(trips), fixed_start, k)


def fit_seeded_periods(
    trips: DataFrame, k: int = PERIOD_COUNT, seed: int = DEFAULT_SEED
) -> PeriodModel:
    """Fit periods using Spark ML k-means with seeded random initialisation."""
    # Initialisation depends on row order, so sort the 10080 counts in a single partition.
    curve = materialise(
        build_demand_curves(trips).coalesce(1).sortWithinPartitions("minute")
    )
    raw_centroids = fit_centroids(curve, ["minute"], "trips", k, seed)
    centroids = sorted(Fraction(minute) for (minute,) in raw_centroids)
    return PeriodModel.fit(curve, lambda _curve, _counts: [centroids], k)


def build_demand_curves(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``trips`` for each combination of keys and pickup ``minute`` of the week."""
    minute = hour_to_minute("pickup_hour_of_week").alias("minute")
    return trips.groupBy(*keys, minute).agg(
        expr(f"sum({trips_per_row_sql(trips.schema)}) AS trips")
    )


def fit_curves(
    curves: DataFrame,
    method: ClusteringMethod,
    keys: Sequence[str] = (),
    counts: Sequence[int] = (PERIOD_COUNT,),
) -> DataFrame:
    """Cluster each curve independently, for each number of clusters in ``counts``.

    The result has the keys, ``k`` and the fields of :class:`Period`.
    """
    keys, counts = list(keys), list(counts)
    schema = StructType(
        [
            *(StructField(key, curves.schema[key].dataType) for key in keys),
            *StructType.fromDDL(f"k int, {_PERIOD_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_curve(group: pa.Table) -> pa.Table:
        curve = DemandCurve(group["minute"].to_numpy(), group["trips"].to_numpy())
        key_values = {key: group[key][0] for key in keys}
        records = [
            {**key_values, "k": k, **period._asdict()}
            for k, centroids in zip(counts, method(curve, counts))
            for period in _build_periods(curve, centroids)
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    if not keys:
        # Add a zero-trip placeholder row so the single group exists even when the input is empty.
        placeholder = curves.sparkSession.sql("SELECT 0 AS minute, 0L AS trips")
        curves = curves.unionByName(placeholder)
    return curves.groupBy(*keys).applyInArrow(fit_curve, schema)


def fit_cumulative_curves(
    monthly_curves: DataFrame,
    method: ClusteringMethod,
    month_col: str,
    k: int = PERIOD_COUNT,
) -> DataFrame:
    """Cluster the cumulative demand curve as of each month in the date column ``month_col``.

    Each task handles one year: it starts from the summed curve of all prior years and adds that
    year's months cumulatively. The result has the month and the fields of :class:`Period`.
    """
    schema = StructType.fromDDL(f"{month_col} date, {_PERIOD_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def fit_year(group: pa.Table) -> pa.Table:
        records = []
        for month in group[month_col].unique().drop_null():
            rows_to_date = group.filter(
                pc.less_equal(group[month_col], month).fill_null(True)
            )
            trips = np.zeros(MINUTES_PER_WEEK, np.int64)
            np.add.at(
                trips,
                rows_to_date["minute"].to_numpy(),
                rows_to_date["trips"].to_numpy(),
            )
            curve = DemandCurve(np.arange(MINUTES_PER_WEEK), trips)
            (centroids,) = method(curve, [k])
            records += (
                {month_col: month, **period._asdict()}
                for period in _build_periods(curve, centroids)
            )
        return pa.Table.from_pylist(records, arrow_schema)

    curves = materialise(monthly_curves).withColumn("year", year(month_col))
    all_minutes = explode(sequence(lit(0), lit(MINUTES_PER_WEEK - 1)))
    year_minute_grid = (
        curves.select("year").distinct().withColumn("minute", all_minutes)
    )
    prior_window = (
        Window.partitionBy("minute")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        curves.unionByName(year_minute_grid, allowMissingColumns=True)
        .groupBy("year", "minute")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("trips", F.sum("trips").over(prior_window))
        .where("trips > 0")
    )
    combined = curves.unionByName(prior_totals, allowMissingColumns=True)
    return combined.groupBy("year").applyInArrow(fit_year, schema)


def period_spans(labelled_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the trip count and the minimum and maximum pickup hour per ``cluster`` and keys."""
    return labelled_df.groupBy("cluster", *keys).agg(
        count("*").alias("trips"),
        F.min("pickup_hour_of_week").alias("min_pickup_hour_of_week"),
        F.max("pickup_hour_of_week").alias("max_pickup_hour_of_week"),
    )


def _build_periods(curve: DemandCurve, centroids: Centroids) -> Iterator[Period]:
    clusters = zip(centroids, cluster_end_minutes(centroids), curve.members(centroids))
    for cluster, (centroid, last_minute, members) in enumerate(clusters):
        minutes = curve.minutes[members]
        trips = curve.trips[members]
        hours = minutes // 60 + minutes % 60 / 60
        centroid_hour = float(centroid / 60)
        span = (float(hours[0]), float(hours[-1])) if len(hours) else (None, None)
        cost = float((trips * (hours - centroid_hour) ** 2).sum())
        yield Period(cluster, centroid_hour, last_minute, int(trips.sum()), *span, cost)
