"""K-means clustering on multiple features using Spark ML."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, expr

from zoneflow.scratch import (
    create_local_dataframe,
    materialise,
    materialise_with_metrics,
)

DEFAULT_SEED = 42

# High-weight points are split into replicas of at most 1 / _NUM_BUCKETS of the total weight each.
_NUM_BUCKETS = 10_000

# Centroids have converged once updating them would reduce the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.01

# Per-row cost reductions up to this value are treated as floating-point error in the mean.
_EPSILON = 1e-24

Point = tuple[float, ...]


class _Cluster(NamedTuple):
    centre: Point
    members: int
    cost: float
    mean: Point
    farthest: Point

    @property
    def saving(self) -> float:
        return self.members * sum((a - b) ** 2 for a, b in zip(self.centre, self.mean))


def fit_centroids(
    points: DataFrame, features: Sequence[str], weight_col: str, k: int, seed: int
) -> list[Point]:
    """Fit up to ``k`` distinct centroids to positively weighted points; empty input gives none."""
    points, (total_weight,) = materialise_with_metrics(points, f"sum({weight_col})")
    if not total_weight:
        return []
    # Spark ML ignores weights when sampling initial centroids; replicate points to compensate.
    replicated_points = points.selectExpr(
        "*", f"ceil({weight_col} / {total_weight} * {_NUM_BUCKETS}) AS pieces"
    ).selectExpr(
        *features,
        f"{weight_col} / pieces AS {weight_col}",
        "explode(sequence(1, pieces))",
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(replicated_points)
    model = KMeans(k=k, seed=seed, weightCol=weight_col).fit(assembled)
    return sorted({tuple(centroid.tolist()) for centroid in model.clusterCenters()})


def cluster_standardised(
    df: DataFrame, features: Sequence[str], k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster rows on a few features, each standardised to a sample standard deviation of 1.

    K-means runs on the distinct rows weighted by their counts, which is equivalent to running on
    all rows. There are ``k`` clusters unless there are fewer distinct rows.

    Returns one row per non-empty ``cluster``, numbered in order of the first feature. Each has the
    centroid in the original feature names and units, the exact row count in ``members``, and the
    sum of squared standardised distances to the centroid in ``cost``.
    """
    means, stddevs = _compute_feature_stats(df, features)
    scaled_exprs = (
        f"({name} - {mean}D) / {std}D AS {name}"
        for name, mean, std in zip(features, means, stddevs)
    )
    points = materialise(
        df.groupBy(*features).count().selectExpr(*scaled_exprs, "count AS members")
    )
    clusters = _assign_clusters(
        points, features, fit_centroids(points, features, "members", k, seed)
    )
    while centroids := _update_centroids(clusters, k):
        clusters = _assign_clusters(points, features, centroids)

    summary_rows = [
        (
            cluster_id,
            *(x * std + mean for x, std, mean in zip(c.centre, stddevs, means)),
            c.members,
            c.cost,
        )
        for cluster_id, c in enumerate(sorted(clusters))
    ]
    centroid_columns = ", ".join(f"{name} double" for name in features)
    schema = f"cluster int, {centroid_columns}, members bigint, cost double"
    return create_local_dataframe(df.sparkSession, summary_rows, schema)


def _update_centroids(clusters: Sequence[_Cluster], k: int) -> list[Point]:
    """Return the next centroids, or an empty list once converged with none left to reseed.

    A centroid lost during initialisation or an iteration is reseeded at the farthest point of the
    highest-cost cluster.
    """
    means = [cluster.mean for cluster in clusters]
    if (
        sum(
            c.saving - _CONVERGENCE_TOLERANCE * c.cost - _EPSILON * c.members
            for c in clusters
        )
        > 0
    ):
        return means
    splittable_clusters = [c for c in clusters if c.cost > _EPSILON * c.members]
    if len(clusters) < k and splittable_clusters:
        highest_cost_cluster = max(
            splittable_clusters, key=lambda cluster: cluster.cost
        )
        return [
            *(cluster.centre for cluster in clusters),
            highest_cost_cluster.farthest,
        ]
    return []


def _compute_feature_stats(
    df: DataFrame, features: Sequence[str]
) -> tuple[Point, Point]:
    """Compute means and sample stddevs. A constant feature gets a stddev of 1 and scales to 0."""
    stats = df.selectExpr(
        *(
            f"IF(min({name}) < max({name}), avg({name}), nvl(min({name}), 0))"
            for name in features
        ),
        *(f"IF(stddev({name}) > 0, stddev({name}), 1)" for name in features),
    ).collect()[0]
    return stats[: len(features)], stats[len(features) :]


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> list[_Cluster]:
    """Assign each weighted point to its nearest centroid and summarise the non-empty clusters."""
    if not centroids:
        return []
    distances_sql = ", ".join(
        " + ".join(f"pow({name} - {x}D, 2)" for name, x in zip(features, centroid))
        for centroid in centroids
    )
    cluster_stats = (
        points.selectExpr("*", f"array({distances_sql}) AS distances")
        .groupBy(expr("array_position(distances, array_min(distances)) - 1"))
        .agg(
            F.sum("members"),
            expr("sum(members * array_min(distances))"),
            F.max(array(array_min("distances"), *features)),
            *(expr(f"sum(members * {name}) / sum(members)") for name in features),
        )
    )
    return [
        _Cluster(centroids[index], member_count, cost, tuple(mean), tuple(farthest))
        for index, member_count, cost, (_, *farthest), *mean in cluster_stats.collect()
    ]
