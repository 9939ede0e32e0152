"""Tests for lookup joins above and below the broadcast threshold, key skew and sketches."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import collect_sorted_rows
from zoneflow.operators.joins import Lookup, cross_join_values
from zoneflow.operators.sketches import frequent_values, estimate_graph_sizes
from zoneflow.scratch import create_local_dataframe


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit_bytes", [0, 10**6])
def test_lookup_join_matches_plain_join(spark, how, limit_bytes):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    df = spark.range(600, numPartitions=6).selectExpr(key_expr, "id")
    lookup_df = create_local_dataframe(
        spark, [(7, "a"), (7, "b"), (1, "c"), (None, "d")], "key int, name string"
    )
    lookup = replace(Lookup.measured(lookup_df), limit_bytes=limit_bytes)
    assert collect_sorted_rows(lookup.join(df, ["key"], how)) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_skewed_key_is_spread_across_partitions_above_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    skewed_df = session.range(48_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup = Lookup(session.range(48_000).toDF("key"), size_bytes=1, limit_bytes=0)
    partition_sizes = (
        lookup.join(skewed_df, ["key"]).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in partition_sizes) == 48_000
    assert max(size for _, size in partition_sizes) < 48_000 / 8


def test_lookup_size_includes_string_bytes(spark):
    lookup_df = create_local_dataframe(spark, [("é" * 500,), (None,)], "path string")
    assert (
        1000
        < Lookup.measured(lookup_df).size_bytes
        == Lookup.materialised(lookup_df).size_bytes
    )
    assert Lookup.materialised(lookup_df.filter("path = ''").distinct()).is_empty


@pytest.mark.parametrize("inline_limit", [2, 100])
def test_cross_join_values_returns_cartesian_product(spark, inline_limit):
    names = ["a", 'quo"te', "ü", "", "e"]
    values_df = create_local_dataframe(spark, zip(names), "name string")
    expected = sorted((row_id, name) for row_id in range(3) for name in names)
    assert (
        collect_sorted_rows(cross_join_values(spark.range(3), values_df, inline_limit))
        == expected
    )


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2
                    WHEN id % 600 = 2 THEN -3 ELSE id END"""
    df = spark.range(300_000, numPartitions=5).selectExpr(f"{value_expr} AS value")
    estimates = dict(
        collect_sorted_rows(
            frequent_values(df, "value", 0.003, 0.001), "value", "estimate"
        )
    )
    assert estimates == pytest.approx({-1: 100_000, -2: 2000}, abs=300)


def test_graph_sizes_are_estimated_beyond_sketch_exact_mode(spark):
    endpoint_exprs = ("id % 50000 AS src", "id % 200000 + 10000 AS dst")
    edges_df = spark.range(400_000).selectExpr("1 AS graph", *endpoint_exprs)
    ((_, row_count, vertex_count, edge_count),) = collect_sorted_rows(
        estimate_graph_sizes(edges_df, ["graph"])
    )
    assert row_count == 400_000
    assert (vertex_count, edge_count) == pytest.approx((210_000, 200_000), rel=0.03)
