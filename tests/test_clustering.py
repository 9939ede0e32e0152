"""Tests for k-means clustering on demand curves and on multiple features."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import collect_sorted_rows
from zoneflow.operators.demand_curve import DemandCurve, fixed_start, least_cost
from zoneflow.operators.kmeans import cluster_standardised
from zoneflow.operators.periods import (
    best_periods,
    period_spans,
    repeatable_periods,
    fit_seeded_periods,
)
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.model_file import read_model, write_model

minutes = st.one_of(
    st.integers(0, 10079), st.integers(0, 13).map(lambda half_day: half_day * 720)
)
demand_strategy = st.dictionaries(minutes, st.integers(1, 30), max_size=9)


def make_demand_curve(demand, factor=1):
    counts = np.array(list(demand.values()), dtype=np.int64) * factor
    return DemandCurve(np.array(list(demand), dtype=np.int32), counts)


def make_pickups_df(spark, hours):
    return create_local_dataframe(spark, zip(hours), "pickup_hour_of_week double")


@settings(database=None, deadline=None)
@given(demand_strategy.filter(bool), st.integers(1, 5))
def test_least_cost_matches_brute_force_optimum(demand, k):
    trip_minutes = np.repeat(list(demand), list(demand.values()))
    (centroids,) = least_cost(make_demand_curve(demand), [k])
    assert len(centroids) == min(k, len(demand))
    min_sse = min(
        brute_force.within_cluster_sse(
            trip_minutes, np.searchsorted(boundaries, trip_minutes)
        )
        for boundaries in combinations(sorted(demand), len(centroids) - 1)
    )
    assert brute_force.nearest(trip_minutes, centroids)[1].sum() == pytest.approx(
        min_sse, abs=1e-4
    )


def test_least_cost_splits_uniform_demand_evenly():
    (centroids,) = least_cost(
        make_demand_curve(dict.fromkeys(range(10080), 10**8)), [7]
    )
    assert centroids == [Fraction(1439, 2) + 1440 * day for day in range(7)]


@settings(database=None, deadline=None)
@given(demand_strategy)
def test_fixed_start_matches_lloyds_algorithm_regardless_of_trip_count(demand):
    centroids = [Fraction(720 + 1440 * day) for day in range(7)]
    for _ in range(20):
        clusters = [[] for _ in centroids]
        for minute, trip_count in demand.items():
            distances = [abs(minute - centroid) for centroid in centroids]
            clusters[distances.index(min(distances))] += [minute] * trip_count
        centroids = [
            Fraction(sum(points), len(points)) if points else previous
            for points, previous in zip(clusters, centroids)
        ]
    assert fixed_start(make_demand_curve(demand), [7]) == [centroids]
    assert fixed_start(make_demand_curve(demand, factor=10**11), [7]) == [centroids]


def test_ties_resolve_to_lower_period_and_week_does_not_wrap(spark):
    model = repeatable_periods(make_pickups_df(spark, []))
    labelled_df = model.label(
        make_pickups_df(spark, [0.0, 24.0, 24 + 1 / 60, 167 + 59 / 60])
    )
    assert [cluster for _, cluster in collect_sorted_rows(labelled_df)] == [0, 0, 1, 6]


def test_saved_model_round_trips_and_labels_match_fitted_spans(spark, tmp_path):
    trips_df = make_pickups_df(
        spark, [minute // 60 + minute % 60 / 60 for minute in range(0, 10080, 37)]
    )
    model = best_periods(trips_df, k=5)
    write_model(spark, f"{tmp_path}/model.json", model)
    assert read_model(spark, f"{tmp_path}/model.json") == model
    spans_df = period_spans(model.label(trips_df))
    assert collect_sorted_rows(spans_df) == collect_sorted_rows(
        model.to_frame(spark), *spans_df.columns
    )


def test_reading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_model(spark, f"{tmp_path}/model.json")


def test_seeded_periods_are_independent_of_partitioning(spark):
    trips_df = make_pickups_df(spark, [float(n * n % 168) for n in range(200)])
    assert fit_seeded_periods(trips_df, seed=1) == fit_seeded_periods(
        trips_df.repartition(5), seed=1
    )


def test_features_are_standardised_and_constant_feature_is_ignored(spark):
    corners = [(x, y, 0.1) for x in (0.0, 1.0) for y in (0.0, 1000.0)]
    features_df = create_local_dataframe(
        spark, corners * 5, "x double, y double, constant double"
    )
    clusters_df = cluster_standardised(features_df, ["x", "y", "constant"], k=4)
    actual = sorted(
        np.array(collect_sorted_rows(clusters_df.drop("cluster"))).round(9).tolist()
    )
    assert actual == [[*corner, 5, 0] for corner in corners]


def test_single_row_forms_one_cluster(spark):
    features_df = create_local_dataframe(spark, [(3, 4.5)], "x bigint, y double")
    assert collect_sorted_rows(cluster_standardised(features_df, ["x", "y"], k=7)) == [
        (0, 3.0, 4.5, 1, 0.0)
    ]


@pytest.mark.parametrize("seed", [1, 42])
def test_extreme_outlier_does_not_reduce_cluster_count(spark, seed):
    rows = [(12 + n % 60 / 60, n % 5, n // 5 % 5) for n in range(1000)] + [
        (160.0, 10**9, 10**9)
    ]
    trips_df = create_local_dataframe(
        spark, rows, "hour double, pickup bigint, dropoff bigint"
    )
    clusters = cluster_standardised(trips_df, trips_df.columns, 7, seed).collect()
    assert len(clusters) == 7 and sum(cluster.members for cluster in clusters) == 1001
