"""Test invariants and error bounds for queries that have more than one valid result."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.compare import run_sql
from tests.datasets import make_trip, write_dataset
from zoneflow.plans import period_ranks, periods, points, quantiles
from zoneflow.plans.common_sql import IN_LEDGER, TRIPS_CTE, query
from zoneflow.streaming import backfill


@pytest.fixture
def trips(data_dir):
    sql = query(TRIPS_CTE, f"SELECT *, {IN_LEDGER} AS loaded FROM trips")
    return run_sql(sql, data_dir).to_pandas()


@pytest.fixture
def hours(trips):
    return trips.pickup_hour_of_week.to_numpy()


@pytest.fixture
def edge_rows(data_dir):
    sql = "SELECT src, dst, time_cluster FROM point_edges WHERE src NOTNULL AND dst NOTNULL"
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def get_cluster_masks(rows, hours):
    """Yield each cluster row with a boolean mask of the hours nearest to its centre."""
    assert [row.cluster for row in rows] == list(range(len(rows)))
    for row in rows:
        yield row, brute_force.nearest(hours, [row.centre for row in rows])[
            0
        ] == row.cluster


def get_hour_range(row):
    return row.min_pickup_hour_of_week, row.max_pickup_hour_of_week


@pytest.mark.parametrize(
    "spans", [periods.kmeans_time_spans, periods.seeded_time_spans]
)
def test_time_spans_form_valid_clustering(spark, data_dir, hours, spans):
    rows = sorted(spans(spark, data_dir).collect())
    brute_force.assert_valid_clustering(hours, [row.centre for row in rows])
    for row, mask in get_cluster_masks(rows, hours):
        assert (row.trips, *get_hour_range(row)) == (
            mask.sum(),
            hours[mask].min(),
            hours[mask].max(),
        )


def test_choose_k_fits_every_candidate_k(spark, data_dir, hours):
    result = sorted(periods.kmeans_choose_k(spark, data_dir).collect())
    for k in range(2, 13):
        rows = [row for row in result if row.k == k]
        brute_force.assert_valid_clustering(hours, [row.centre for row in rows], k)
        for row, mask in get_cluster_masks(rows, hours):
            assert row.trips == mask.sum()
            assert row.cost == pytest.approx(((hours[mask] - row.centre) ** 2).sum())


def test_online_centres_fit_all_trips(spark, data_dir, hours):
    rows = sorted(backfill.stream_kmeans_centres(spark, data_dir).collect())
    brute_force.assert_valid_clustering(hours, [row.centre for row in rows])
    assert all(row.trips_seen == len(hours) for row in rows)


def test_new_trips_are_assigned_to_nearest_centre_fitted_on_loaded_trips(
    spark, data_dir, trips
):
    result = periods.kmeans_label_new_trips(spark, data_dir).toArrow().to_pandas()
    new_trips = trips[~trips.loaded.astype(bool)]
    key_columns = list(result.columns[:5])
    assert Counter(result[key_columns].itertuples(False)) == Counter(
        new_trips[key_columns].itertuples(False)
    )
    centres = np.unique(result.centre)
    brute_force.assert_valid_clustering(
        trips.drop(new_trips.index).pickup_hour_of_week.to_numpy(), centres
    )
    for row in result.itertuples():
        assert row.cluster == np.abs(centres - row.pickup_hour_of_week).argmin()
        assert row.centre == centres[row.cluster]


def test_labelling_returns_no_rows_without_loaded_trips(spark, tmp_path):
    data_dir = write_dataset(tmp_path, {"green_trips": [("/new", *make_trip())]})
    assert periods.kmeans_label_new_trips(spark, data_dir).isEmpty()


def test_zone_and_time_clusters_converge(spark, data_dir, trips):
    rows = sorted(periods.kmeans_zones_and_time(spark, data_dir).collect())
    if trips.empty:
        assert rows == []
        return
    assert [
        row.cluster for row in sorted(rows, key=lambda row: row.centre_hour)
    ] == list(range(7))
    features = trips[["pulocationid", "dolocationid", "pickup_hour_of_week"]].to_numpy(
        float
    )
    scale = features.std(axis=0, ddof=1)
    labels, distances = brute_force.nearest(
        features / scale, [row[1:4] for row in rows] / scale
    )
    assert [row.trips for row in rows] == list(np.bincount(labels))
    assert [row.cost for row in rows] == pytest.approx(np.bincount(labels, distances))
    assert (
        brute_force.within_cluster_sse(features / scale, labels)
        > 0.98 * distances.sum()
    )
    assert (
        distances.sum()
        < brute_force.within_cluster_sse(features / scale, labels * 0) / 2
    )


def test_cluster_and_rank_zones_is_consistent_with_its_centres(
    spark, data_dir, trips, hours
):
    result = period_ranks.cluster_and_rank_zones(spark, data_dir).collect()
    clusters = sorted({row.cluster: row for row in result}.values())
    brute_force.assert_valid_clustering(hours, [row.centre for row in clusters])
    for cluster, mask in get_cluster_masks(clusters, hours):
        assert get_hour_range(cluster) == (hours[mask].min(), hours[mask].max())
        routes = dict.fromkeys(
            zip(trips.pulocationid[mask], trips.dolocationid[mask]), 1
        )
        ranks = {
            row.zone_id: row.rank for row in result if row.cluster == cluster.cluster
        }
        assert ranks == pytest.approx(
            brute_force.pagerank(routes, range(1, 264)).ranks, rel=1e-9
        )


def test_equal_volume_boundaries_are_exact_quantiles(spark, data_dir, trips):
    expected = {
        (service, cut, sorted(hours)[-(-len(hours) * cut // 7) - 1], len(hours))
        for service, hours in trips.groupby("service").pickup_hour_of_week
        for cut in range(1, 7)
    }
    assert (
        set(quantiles.approx_equal_volume_periods(spark, data_dir).collect())
        == expected
    )


def test_fare_quantile_rank_error_is_within_one_percent(spark, data_dir, trips):
    finite_fare_trips = trips[np.isfinite(trips.base_passenger_fare)]
    fares_by_group = dict(
        list(finite_fare_trips.groupby(["weekday", "pulocationid"]).base_passenger_fare)
    )
    rows = quantiles.approx_zone_fares(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(fares_by_group)
    for row in rows:
        fares = fares_by_group[row[:2]].to_numpy()
        assert row.trips == len(fares)
        for quantile, fare in ((0.5, row.median_fare), (0.9, row.p90_fare)):
            assert fare in fares
            assert (fares < fare).sum() <= (quantile + 0.01) * len(fares) + 1
            assert (fares <= fare).sum() >= (quantile - 0.01) * len(fares) - 1


def test_hub_detection_is_within_error_bounds(spark, data_dir, edge_rows):
    counts = Counter(dst for _, dst, _ in edge_rows)
    total = len(edge_rows)
    rows = points.approx_point_hubs(spark, data_dir).collect()
    assert {row.point_id for row in rows} >= {
        p for p, n in counts.items() if n >= 0.004 * total
    }
    for row in rows:
        assert counts[row.point_id] >= 0.002 * total
        assert abs(row.in_rows - counts[row.point_id]) <= 0.002 * total
        assert row.total_rows == total


def test_graph_sizes_are_within_five_percent(spark, data_dir, edge_rows):
    rows = points.approx_point_graph_size(spark, data_dir).collect()
    assert {row.time_cluster for row in rows} == {
        period for *_, period in edge_rows
    } - {None}
    for row in rows:
        pairs = [
            (src, dst) for src, dst, period in edge_rows if period == row.time_cluster
        ]
        assert row.edge_rows == len(pairs)
        assert row.edges == pytest.approx(len(set(pairs)), rel=0.05, abs=2)
        assert row.points == pytest.approx(len(set().union(*pairs)), rel=0.05, abs=2)


def test_top_point_ranks_are_within_five_percent(spark, data_dir, edge_rows):
    vertex_ids = run_sql("FROM point_vertices", data_dir)["point_id"].to_pylist()
    edges = {(src, dst): 1 for src, dst, _ in edge_rows}
    reference_ranks = brute_force.pagerank(
        edges, vertex_ids, threshold=1e-13, max_steps=300
    ).ranks
    rows = sorted(points.approx_top_points(spark, data_dir).collect())
    assert [row.place for row in rows] == list(
        range(1, min(50, len(reference_ranks)) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.rank, row.point_id))
    expected_ranks = [reference_ranks.pop(row.point_id) for row in rows]
    assert [row.rank for row in rows] == pytest.approx(expected_ranks, rel=0.05)
    assert all(
        omitted_rank <= 1.1 * min(expected_ranks)
        for omitted_rank in reference_ranks.values()
    )
