"""Test both PageRank execution modes against closed-form results and a reference power iteration."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.compare import collect_sorted_rows
from zoneflow.operators.graphs import VECTOR_ROLES, Graphs
from zoneflow.operators.pagerank import (
    Stop,
    by_joins,
    pagerank,
    pagerank_trace,
    top_vertices,
)
from zoneflow.operators.vectors import (
    InvalidVectorError,
    normalise_weights,
    with_vector,
)
from zoneflow.operators.zones import build_zone_graphs
from zoneflow.scratch import create_local_dataframe, materialise

BOTH_EXECUTION_MODES = pytest.mark.parametrize(
    "task_rows", [10_000, 0], ids=["in tasks", "by joins"]
)
EARLY_STOP = Stop(tolerance=0.02, per_vertex=False)


def make_single_graph(spark, edges, vertex_ids=()):
    rows = [(*pair, weight) for pair, weight in edges.items()]
    return Graphs(
        create_local_dataframe(spark, rows, "src bigint, dst bigint, weight double"),
        create_local_dataframe(spark, zip(vertex_ids), "id bigint"),
    )


def make_keyed_graphs(spark, edges_by_name, vertex_rows=(), vectors=()):
    rows = [
        (name, *pair, w)
        for name, edges in edges_by_name.items()
        for pair, w in edges.items()
    ]
    vertex_schema = ", ".join(
        ["name string, id bigint", *(f"{name} double" for name in vectors)]
    )
    return Graphs(
        create_local_dataframe(
            spark, rows, "name string, src bigint, dst bigint, weight double"
        ),
        create_local_dataframe(spark, vertex_rows, vertex_schema),
        keys=("name",),
    )


def random_edges(seed, num_vertices, num_samples):
    """Generate random edges, allowing self-loops, zero weights and dangling vertices.

    Vertex 0 is a hub with about a third of the sampled endpoints.
    """
    rng = random.Random(seed)

    def sample_vertex(upper_bound):
        return 0 if rng.random() < 1 / 3 else rng.randrange(upper_bound)

    return {
        (sample_vertex(num_vertices - 3), sample_vertex(num_vertices)): rng.choice(
            [0, 0.5, 1, 9]
        )
        for _ in range(num_samples)
    }


def get_ranks_for_label(rows, label):
    return {row.id: row.rank for row in rows if row[0] == label}


@pytest.mark.parametrize(
    ("edges", "listed", "expected"),
    [
        pytest.param({}, [], {}, id="no vertices"),
        pytest.param(
            {}, [1, 2, 3, 4], dict.fromkeys([1, 2, 3, 4], 0.25), id="isolated"
        ),
        pytest.param({(1, 2): 1, (2, 1): 5}, [], {1: 0.5, 2: 0.5}, id="cycle"),
        pytest.param({(1, 1): 1, (2, 2): 1}, [1], {1: 0.5, 2: 0.5}, id="loops"),
        pytest.param({(1, 2): 1}, [1], {1: 20 / 57, 2: 37 / 57}, id="dead end"),
        pytest.param({(1, 2): 0}, [], {1: 0.5, 2: 0.5}, id="weightless edge"),
    ],
)
def test_ranks_match_closed_form_results(spark, edges, listed, expected):
    ranks = pagerank(
        make_single_graph(spark, edges, listed), stop=Stop(tolerance=1e-13)
    )
    assert dict(collect_sorted_rows(ranks, "id", "rank")) == pytest.approx(
        expected, rel=1e-9
    )


def test_ranks_include_unused_zones_and_unknown_zones_from_trips(spark):
    used_zones = [zone for zone in range(1, 266) if zone not in (103, 104)]
    routes = zip(used_zones, [*used_zones[1:], used_zones[0]])
    trips = create_local_dataframe(
        spark, routes, "pulocationid bigint, dolocationid bigint"
    )
    ranks = dict(
        collect_sorted_rows(
            pagerank(build_zone_graphs(trips), stop=Stop(tolerance=1e-13)), "id", "rank"
        )
    )
    assert sorted(ranks) == list(range(1, 266))
    assert (
        ranks[103]
        == ranks[104]
        == pytest.approx((1 - 0.85) / (265 - 0.85 * 2), rel=1e-9)
    )


@BOTH_EXECUTION_MODES
@pytest.mark.parametrize("vectors", [("teleport",), VECTOR_ROLES], ids="+".join)
def test_keyed_graphs_are_ranked_independently(spark, task_rows, vectors):
    rng = random.Random(1)
    edges = {
        "dense": random_edges(1, 12, 90),
        "sparse": random_edges(2, 30, 40),
        "bare": {},
    }
    weights = {
        name: {
            role: {v: rng.random() * (name != "dense") for v in range(9)}
            for role in vectors
        }
        for name in edges
    }
    vertex_rows = [
        (name, v, *(weights[name][role][v] for role in vectors))
        for name in edges
        for v in range(9)
    ]
    graphs = make_keyed_graphs(spark, edges, vertex_rows, vectors)
    rows = pagerank(graphs, stop=EARLY_STOP, task_rows=task_rows).collect()
    iterations = {row.name: row.iterations for row in rows}
    assert len(set(iterations.values())) > 1
    for name in edges:
        expected = brute_force.pagerank(
            edges[name], range(9), threshold=0.02, **weights[name]
        )
        assert get_ranks_for_label(rows, name) == pytest.approx(
            expected.ranks, rel=1e-9
        )
        assert iterations[name] == len(expected.changes)


def test_ranks_small_and_large_graphs_in_one_run(spark):
    edges = {"small": random_edges(3, 8, 15), "large": random_edges(4, 25, 300)}
    rows = pagerank(
        make_keyed_graphs(spark, edges), stop=EARLY_STOP, task_rows=50
    ).collect()
    assert len(rows) == len({row[:2] for row in rows})
    for name in edges:
        expected = brute_force.pagerank(edges[name], threshold=0.02)
        assert get_ranks_for_label(rows, name) == pytest.approx(
            expected.ranks, rel=1e-9
        )


def test_ranks_match_reference_with_hubs_and_inline_limit_exceeded(spark, monkeypatch):
    monkeypatch.setattr(by_joins, "INLINE_RANKINGS", 1)
    edges = {"a": random_edges(5, 25, 200), "b": random_edges(6, 25, 150)}
    rows = (
        by_joins.DistributedRanker(
            make_keyed_graphs(spark, edges), 0.85, EARLY_STOP, hub_edges=6
        )
        .ranks()
        .collect()
    )
    for name in edges:
        expected = brute_force.pagerank(edges[name], threshold=0.02)
        assert get_ranks_for_label(rows, name) == pytest.approx(
            expected.ranks, rel=1e-9
        )


@pytest.mark.parametrize("hub_edges", [6, 1000], ids=["hubs", "no hubs"])
def test_iteration_shuffles_only_partial_sums(spark, monkeypatch, capsys, hub_edges):
    def explain_and_materialise(df):
        df.explain()
        return materialise(df)

    graphs = make_keyed_graphs(spark, {"a": random_edges(5, 25, 200)})
    monkeypatch.setattr(by_joins, "_MOST_PARTITION_ROWS", 50)
    with by_joins.PowerIteration(graphs, 0.85, hub_edges) as iteration:
        state = iteration.start()
        monkeypatch.setattr(by_joins, "materialise", explain_and_materialise)
        for _ in range(2):
            state = iteration.step(state)
            plan = capsys.readouterr().out
            assert plan.count("Exchange hashpartitioning") == 1
            assert plan.count("InMemoryTableScan [from_") == (
                2 if hub_edges == 6 else 1
            )


def test_iteration_recovers_from_executor_cache_loss(spark):
    edges = random_edges(12, 20, 90)
    with by_joins.PowerIteration(
        make_single_graph(spark, edges), 0.85, hub_edges=6
    ) as iteration:
        state = iteration.start()
        for _ in range(3):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
            state = iteration.step(state)
    expected = brute_force.pagerank(edges, max_steps=3).ranks
    assert dict(collect_sorted_rows(state.vertices, "id", "rank")) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    "task_rows", [10_000, 45, 10], ids=["one task", "lanes", "by joins"]
)
def test_damping_variants_share_edges(spark, task_rows):
    edges = random_edges(7, 20, 45)
    damping_percents = [0, 10, 30, 50, 85]
    variants = create_local_dataframe(spark, zip(damping_percents), "percent int")
    graphs = make_single_graph(spark, edges, [99]).in_variants(variants)
    rows = pagerank(graphs, "percent / 100", EARLY_STOP, task_rows=task_rows).collect()
    for percent in damping_percents:
        expected = brute_force.pagerank(edges, [99], percent / 100, threshold=0.02)
        assert get_ranks_for_label(rows, percent) == pytest.approx(
            expected.ranks, rel=1e-9
        )


@BOTH_EXECUTION_MODES
def test_trace_records_every_iteration(spark, task_rows):
    edges = random_edges(8, 15, 60)
    expected = brute_force.pagerank(edges, threshold=0.02)
    trace = pagerank_trace(
        make_single_graph(spark, edges), stop=EARLY_STOP, task_rows=task_rows
    )
    iterations, deltas, dangling_masses, converged = zip(*collect_sorted_rows(trace))
    assert iterations == tuple(range(1, len(expected.changes) + 1))
    assert deltas == pytest.approx(expected.changes)
    assert dangling_masses == pytest.approx(expected.dangling_masses)
    assert converged == (*[False] * (len(iterations) - 1), True)


@BOTH_EXECUTION_MODES
def test_non_convergence_raises_only_in_strict_mode(spark, task_rows):
    edges = random_edges(9, 15, 40)
    options = {"stop": Stop(max_steps=2), "task_rows": task_rows}
    with pytest.raises(SparkRuntimeException, match="not converged in 2 steps"):
        pagerank(make_single_graph(spark, edges), **options).collect()
    ranks = pagerank(make_single_graph(spark, edges), strict=False, **options)
    assert set(collect_sorted_rows(ranks, "iterations", "converged")) == {(2, False)}
    expected = brute_force.pagerank(edges, max_steps=2).ranks
    assert dict(collect_sorted_rows(ranks, "id", "rank")) == pytest.approx(expected)


def test_long_join_based_run_preserves_session_state(spark):
    edges = {(1, 2): 1, (2, 1): 1, (3, 1): 1}
    graph = make_single_graph(spark, edges)
    graph.listed.persist()
    ranks = pagerank(
        graph, stop=Stop(tolerance=0, max_steps=32), strict=False, task_rows=0
    )
    expected = brute_force.pagerank(edges, threshold=0, max_steps=32).ranks
    assert dict(collect_sorted_rows(ranks, "id", "rank")) == pytest.approx(
        expected, rel=1e-9
    )
    assert ranks.sparkSession is spark
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert graph.listed.storageLevel.useMemory
    graph.listed.unpersist()


def test_top_vertices_reaches_error_bound_faster_than_power_iteration(spark):
    rank_sink_edges = {(0, 50): 9, (50, 50): 1, (1, 60): 9, (60, 61): 1, (61, 60): 1}
    edges = {**random_edges(10, 25, 200), **rank_sink_edges}
    reference_ranks = brute_force.pagerank(edges, threshold=1e-13, max_steps=300).ranks
    expected = dict(sorted(reference_ranks.items(), key=lambda item: -item[1])[:4])
    threshold = 0.001 * min(expected.values()) * 2 * (1 - 0.85) / 0.85
    baseline_iterations = len(brute_force.pagerank(edges, threshold=threshold).changes)
    top_ranks = top_vertices(
        make_single_graph(spark, edges),
        4,
        relative_error=0.001,
        max_steps=baseline_iterations - 1,
    )
    assert dict(collect_sorted_rows(top_ranks, "id", "rank")) == pytest.approx(
        expected, rel=0.001
    )


def test_undirected_symmetrises_edges_without_doubling_self_loops(spark):
    graph = make_single_graph(
        spark, {(1, 2): 3, (2, 1): 4, (2, 2): 5, (3, 1): 0}
    ).undirected()
    assert collect_sorted_rows(graph.edges) == [
        (1, 2, 7),
        (1, 3, 0),
        (2, 1, 7),
        (2, 2, 5),
        (3, 1, 0),
    ]


def test_with_vector_calls_can_be_chained(spark):
    edges = {(1, 2): 1, (2, 3): 1}
    vectors = {
        "teleport": {1: 2.0, 2: 0.0, 3: 6.0},
        "dangling": {1: 0.0, 2: 1.0, 3: 0.0},
    }
    graphs = make_keyed_graphs(spark, {"only": edges})
    for role, vector in vectors.items():
        weights = create_local_dataframe(
            spark, [*vector.items(), (404, 9.0)], "id bigint, weight double"
        )
        graphs = with_vector(graphs, role, weights)
    expected = brute_force.pagerank(edges, **vectors).ranks
    assert dict(collect_sorted_rows(pagerank(graphs), "id", "rank")) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    ("vector", "complaint"),
    [
        ({1: 1.0, 2: float("nan")}, r"lacks .*\[2, 3\]"),
        ({1: 0.0, 2: 0.0, 3: 0.0}, "adds up to 0"),
    ],
)
def test_invalid_vector_is_rejected(spark, vector, complaint):
    weights = create_local_dataframe(spark, vector.items(), "id bigint, weight double")
    with pytest.raises(InvalidVectorError, match=complaint):
        with_vector(make_single_graph(spark, {(1, 2): 1}, [3]), "start", weights)


def test_graph_over_row_limit_is_not_ranked_in_single_task(spark, capsys):
    graph = replace(make_single_graph(spark, random_edges(11, 15, 60)), size_bound=120)
    pagerank(graph, stop=EARLY_STOP, task_rows=20).explain()
    assert "InArrow" not in capsys.readouterr().out


def test_invalid_vector_error_includes_all_missing_vertices(spark):
    graph = build_zone_graphs(
        create_local_dataframe(
            spark, [(1, 2)], "pulocationid bigint, dolocationid bigint"
        )
    )
    with pytest.raises(InvalidVectorError, match="262 in all") as exc_info:
        with_vector(
            graph,
            "start",
            create_local_dataframe(spark, [(1, 1.0)], "id bigint, weight double"),
        )
    assert collect_sorted_rows(exc_info.value.missing) == list(zip(range(2, 264)))


def test_normalise_weights_handles_extreme_values(spark):
    weights = create_local_dataframe(
        spark, [(1e308, 5e-324)] * 2, "huge double, tiny double"
    )
    assert (
        collect_sorted_rows(normalise_weights(weights, weights.columns))
        == [(0.5, 0.5)] * 2
    )


@pytest.mark.parametrize("method", ["tasks", "joins"])
def test_ranks_are_scale_invariant_for_very_large_weights(spark, method, caplog):
    caplog.set_level("INFO", "zoneflow")
    trips = create_local_dataframe(
        spark, [(1, 2), (1, 2), (1, 3)], "pulocationid bigint, dolocationid bigint"
    )

    def compute_ranks(graph):
        ranks = pagerank(graph, stop=EARLY_STOP, method=method)
        return [rank for _, rank in collect_sorted_rows(ranks, "id", "rank")]

    baseline_graph, large_sum_graph = (
        build_zone_graphs(trips, weight=lit(w), zones=range(1, 4)) for w in (1.0, 1e308)
    )
    scaled_graph = replace(
        baseline_graph,
        edges=baseline_graph.edges.withColumn("weight", col("weight") * 8e307),
        listed=baseline_graph.listed.withColumn("teleport", lit(1e308)),
    )
    assert (
        compute_ranks(large_sum_graph)
        == pytest.approx(compute_ranks(baseline_graph))
        == compute_ranks(scaled_graph)
    )
    assert method in caplog.text
