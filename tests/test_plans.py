"""Test scans and shuffles in the physical plans of queries that read all trips."""

import re
from unittest.mock import Mock

import pytest

from zoneflow.catalogue import QUERIES
from zoneflow.operators import joins
from zoneflow.plans import points


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        result = QUERIES[name](spark, sample_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_null_filters(plan_of):
    plan = plan_of("zone_edges")
    assert [schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)] == [
        5
    ] * 3
    assert [
        line.count("IsNotNull") for line in re.findall("PushedFilters.*", plan)
    ] == [5] * 3


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_legacy_layout", 0),
        ("kmeans_label_new_trips", 0),
        ("trips_scored_by_rank", 0),
        ("point_vector_shares", 0),
        ("zone_edges", 1),
        ("week_minute_profile", 1),
        ("file_cleaning_report", 1),
        ("point_edges_undirected", 1),
        ("repeated_trip_audit", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


def test_duplicate_audit_scans_each_table_once_with_broadcast_disabled(
    plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert (
        re.findall(r"\(\d+\) Scan (\w+)", plan_of("repeated_trip_audit"))
        == ["parquet"] * 3
    )


def test_edges_are_aggregated_once_when_vertices_cannot_be_broadcast(
    spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    frequent_values_spy = Mock(wraps=joins.frequent_values)
    monkeypatch.setattr(joins, "frequent_values", frequent_values_spy)
    monkeypatch.setattr(points, "materialise", lambda edges: edges.explain())
    monkeypatch.setattr(points, "_rank_points", Mock())
    points.point_rank_all_vectors(spark, sample_dir)
    frequent_values_spy.assert_called_once()
    frequent_values_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.count("partial_sum") == 1
