"""Test exact top-k search against brute-force inner products."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from zoneflow.llm.search import build_index, quantise, top_k
from zoneflow.llm.search.mtree import MTreeSearch, bulk_load
from zoneflow.scratch import create_local_dataframe


def brute_force_top_k(vectors, query_ids, k):
    """Yield the top-k (query_id, rank, vec_id, score) rows from a dict of vectors keyed by ID."""
    for query_id in sorted(query_ids):
        query = vectors[query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@given(
    seed=st.integers(0, 10**6),
    count=st.integers(1, 90),
    dimensions=st.integers(1, 5),
    largest=st.sampled_from([1, 3, 300, 10**8]),
)
@settings(deadline=None, max_examples=120)
def test_mtree_returns_top_scores_and_breaks_ties_by_id(
    seed, count, dimensions, largest
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(count) - 5
    vectors = rng.integers(-largest, largest, (count, dimensions))
    actual = MTreeSearch(
        bulk_load(ids, vectors, page_entries=4), ids[:9], vectors[:9], k=3
    ).run()
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[:9].tolist(), 3
    )
    assert sorted(zip(*actual)) == sorted(
        (query_id, *rest) for query_id, _, *rest in expected
    )


def test_pruning_skips_most_distance_computations_for_clustered_vectors():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-200, 200, (40, 16))
    vectors = centroids[rng.integers(40, size=8000)] + rng.integers(-4, 5, (8000, 16))
    ids = np.arange(len(vectors))
    search = MTreeSearch(
        bulk_load(ids, vectors, page_entries=64), ids[:50], vectors[:50], k=5
    )
    search.run()
    assert search.distances_computed < 0.15 * 50 * len(vectors)


def test_duplicate_vectors_produce_shallow_tree():
    tree = bulk_load(np.arange(4096), np.ones((4096, 3), np.int64), page_entries=16)
    assert np.bincount(tree.page).max() <= 16 and len(tree.page) < 1.3 * 4096


def test_top_k_across_shards_and_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    valid_vectors = {
        n: rng.normal(size=3).tolist() if n % 3 else [1.0, 1.0, -0.001]
        for n in range(200)
    }
    valid_vectors |= {
        -1: [0.0] * 3,
        300: [1.0],
        301: [2.0],
        302: [],
        303: [],
        304: [1.0, 2.0],
    }
    valid_vectors[305] = [1e12, -3.0, 0.5]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [1e30] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, valid_vectors[1]),
        *enumerate(invalid_vectors, start=400),
    ]
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    vectors_df = quantise(
        embeddings_df.selectExpr("*", "0 AS vector", "0 AS dimensions")
    )
    index = build_index(vectors_df, page_entries=4, shard_components=64 * 70)
    result_df = top_k(index, vectors_df, k=5, block_components=64 * 120)
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(quantised, quantised, 5)
    )
