"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    make_docs_df_from_rows,
)
from zoneflow.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    duplicate_classes,
    join,
    similarity_links,
)
from zoneflow.llm.jaccard.components import connected_components
from zoneflow.llm.workspace import Workspace
from zoneflow.scratch import create_local_dataframe


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    ]


def brute_force_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


@pytest.fixture(scope="module")
def texts():
    """Clusters near the similarity threshold, a transitive chain, and groups sharing rare words."""
    rng = random.Random(12)
    base_docs = [random_words(rng, size) for size in (8, 30, 60, 120)]
    word_lists = [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in base_docs
        for _ in range(30)
    ]
    chain_words = random_words(rng, 200)
    word_lists += [chain_words[start : start + 60] for start in range(0, 140, 5)]
    suffixes = [random_words(rng, 30) for _ in range(3)]
    suffixes += [[*suffix[:-1], "other"] for suffix in suffixes]
    prefixes = [random_words(rng, 20) for _ in range(15)]
    word_lists += [prefix + suffix for prefix in prefixes for suffix in suffixes]
    word_lists += [
        base_docs[1][:12],
        base_docs[1][:14],
        base_docs[1][:15],
        ["One"],
        ["two", "spaces"],
    ]
    rng.shuffle(word_lists)
    return [*map(" ".join, word_lists), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("similarity", "cheap_effort"),
    [(Similarity(), 0), (Similarity(2, 60), 10**6)],
    ids=str,
)
def test_clusters_match_brute_force_with_and_without_pivots(
    spark, texts, monkeypatch, similarity, cheap_effort
):
    monkeypatch.setattr(join, "_CHEAP_EFFORT", cheap_effort)
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    labels = brute_force_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    clusters_df = duplicate_classes(make_docs_df(spark, texts), similarity)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id", "is_first"
    ) == [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_similar_pairs_and_counts_match_brute_force(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    similar_pairs = brute_force_similar_pairs(shingle_sets, 80)
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    members_df, pairs_df = similarity_links(make_docs_df(spark, texts))
    assert collect_sorted_rows(members_df) == [
        (
            n,
            len(shingle_sets[n]),
            canonical_ids[n],
            sum(n in pair for pair in similar_pairs),
        )
        for n in range(len(shingle_sets))
    ]
    assert collect_sorted_rows(pairs_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in similar_pairs
        if canonical_ids[a] == a and canonical_ids[b] == b
    ]


def test_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(13)
    comparison_counts = []
    original_verify = join._SimilarityJoin.verify

    def count_and_verify(self, pairs):
        comparison_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(join._SimilarityJoin, "verify", count_and_verify)
    base_words = random_words(rng, 400)
    long_text = " ".join(random_words(rng, 200_000))
    near_duplicates = [
        " ".join(apply_random_edits(rng, base_words[:size], 1))
        for size in (400, 150)
        for _ in range(1500)
    ]
    clusters_df = duplicate_classes(
        make_docs_df(spark, [*near_duplicates, long_text, f"{long_text} more"])
    )
    assert collect_sorted_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 1500),
        (1500, 1500),
        (3000, 2),
    ]
    assert sum(comparison_counts) < 3 * len(near_duplicates)


@pytest.fixture
def verified(monkeypatch):
    """Capture the candidate node pairs that are materialized for Jaccard verification."""
    candidate_pairs = []
    original_store_and_measure = Workspace.store_and_measure

    def store_and_collect(self, df, *aggregates):
        stored_df, metrics = original_store_and_measure(self, df, *aggregates)
        if stored_df.columns == ["one", "other"]:
            candidate_pairs.extend(collect_sorted_rows(stored_df))
        return stored_df, metrics

    monkeypatch.setattr(Workspace, "store_and_measure", store_and_collect)
    return candidate_pairs


@pytest.fixture
def crowded_counters(monkeypatch):
    """Saturate the counters, as in a very large corpus, so unique shingles appear repeated."""
    monkeypatch.setattr(
        "zoneflow.llm.jaccard.shingles._count_shingles",
        lambda *_: np.full(1 << 22, 10_000.0),
    )


def test_shared_passage_does_not_cause_quadratic_comparisons(
    spark, crowded_counters, verified
):
    rng = random.Random(20)
    passage = random_words(rng, 30)
    texts = [" ".join(random_words(rng, 200) + passage) for _ in range(200)]
    clusters_df = duplicate_classes(make_docs_df(spark, [*texts, f"{texts[7]} more"]))
    assert collect_sorted_rows(
        clusters_df.filter("NOT is_first"), "doc_id", "component_id"
    ) == [(200, 7)]
    assert 0 < len(verified) < len(texts)


def test_contained_texts_match_only_at_or_above_threshold(spark, crowded_counters):
    rng = random.Random(21)
    full_docs = [random_words(rng, 104) for _ in range(150)]
    prefixes = [words[: 83 + doc_id % 3] for doc_id, words in enumerate(full_docs)]
    pairs_df = similarity_links(
        make_docs_df(spark, map(" ".join, full_docs + prefixes))
    ).pairs
    assert collect_sorted_rows(pairs_df) == [
        (n, n + 150, (79 + n % 3) / 100) for n in range(150) if n % 3
    ]


def test_pairs_are_verified_at_most_once_across_passes(
    spark, texts, monkeypatch, verified
):
    monkeypatch.setattr(join, "_CHEAP_EFFORT", 0)
    duplicate_classes(make_docs_df(spark, texts[:60]))
    assert 0 < len(verified) == len(set(verified))


def test_bitmap_prefilter_keeps_required_rows_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "struct(nullif(id, 0) AS doc_id, -id AS hash) AS key"
    )
    required_df = df.filter("key.hash % 100 = 0")
    filtered_rows = set(join._prefilter_by_bitmap(df, required_df).collect())
    assert set(required_df.collect()) <= filtered_rows and len(filtered_rows) < 210


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(5, "a b"), (3, "A  b"), (3, "A  b"), (None, "a b")]
    rows += [(None, "c"), (3, "d"), (7, None), (8, "")]
    docs_df = make_docs_df_from_rows(spark, rows).selectExpr(
        "*", "1 AS _key", "2 AS size", "3 AS is_first"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(None, "c"), (3, "A  b"), (3, "d"), (7, None), (8, "")]
    assert collect_sorted_rows(deduped_df) == [(*row, 1, 2, 3) for row in expected]


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(14).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    with Workspace(spark, "test") as workspace:
        labels_df = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), workspace
        )
        assert collect_sorted_rows(labels_df) == [
            (n, n // 100 * 100) for n in [*range(1, 60), *range(101, 200)]
        ]
