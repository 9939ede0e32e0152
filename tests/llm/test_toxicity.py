"""Test the toxicity classifier and its index, using made-up words as insults."""

import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.compare import collect_sorted_rows
from tests.conftest import get_dataset_dir
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, random_words
from zoneflow.llm import queries
from zoneflow.llm.toxicity import fit_toxicity
from zoneflow.llm.toxicity.blockmax import NO_EXAMPLE, BlockMaxIndex, Sparse
from zoneflow.scratch import create_local_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"


def sparse(matrix):
    rows, terms = matrix.nonzero()
    return Sparse(len(matrix), rows, terms, matrix[rows, terms])


@pytest.mark.parametrize(
    ("density", "block", "k"), [(0.05, 4, 3), (0.5, 8, 9), (0.2, 64, 500)]
)
def test_index_search_matches_brute_force(density, block, k):
    rng = np.random.default_rng(5)
    # Multiples of 0.25 keep floating-point sums exact and produce many ties.
    weights = rng.integers(1, 4, (380, 30)) / 4 * (rng.random((380, 30)) < density)
    examples = weights[:300]
    query_vectors = weights[300:]
    neighbours, cosines = BlockMaxIndex(sparse(examples), 30, block).nearest(
        sparse(query_vectors), k
    )
    products = np.pad(query_vectors @ examples.T, ((0, 0), (0, k)))
    top_indices = np.argsort(-products, axis=1, kind="stable")[:, :k]
    assert (cosines == np.take_along_axis(products, top_indices, 1)).all()
    assert (neighbours == np.where(cosines > 0, top_indices, NO_EXAMPLE)).all()


def test_index_prunes_blocks_that_cannot_contain_a_neighbour():
    angles = np.linspace(0.01, 1.5, 6400)
    examples = np.column_stack([np.cos(angles), np.sin(angles)])
    index = BlockMaxIndex(sparse(examples), 2)
    neighbours, _ = index.nearest(sparse(examples[[3000]]), 1)
    assert neighbours.tolist() == [[3000]] and index.blocks_scored < 35


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    filler = random_words(rng, 60)
    insults = [
        [f"zorbl{rng.choice('aeiou')}{rng.choice('xy')}"] * (n % 4 == 0)
        for n in range(120)
    ]
    texts = [" ".join(rng.choices(filler, k=30) + 2 * insult) for insult in insults]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return (
        make_docs_df(spark, texts),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        " ".join(filler),
    )


def test_flags_unseen_insult_variant_and_reports_terms_and_neighbours(spark, corpus):
    docs_df, labels_df, filler = corpus
    texts = [f"{filler} ZORBLING!", f"{filler} " * 10_000, *EDGE_CASE_TEXTS]
    model = fit_toxicity(docs_df, labels_df)
    toxic_row, *clean_rows = (
        model.with_scores(make_docs_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert (toxic_row.predicted, toxic_row.terms) == (1, ["zorb-", "zorbl-", "zorbli-"])
    ids_with_stem = {row.doc_id for row in docs_df.collect() if "zorbli" in row.text}
    assert {
        example.doc_id for example in toxic_row.neighbours[: len(ids_with_stem)]
    } == ids_with_stem
    assert all(
        example.toxic == (example.doc_id % 4 == 0) for example in toxic_row.neighbours
    )
    assert all(row.predicted == 0 and 0 < row.score < 0.05 for row in clean_rows)
    assert clean_rows[1].neighbours == []
    assert model.drop_toxic(make_docs_df(spark, texts * 2)).count() == 2 * len(
        clean_rows
    )


def test_model_unpickles_on_executors_without_this_package(corpus, tmp_path):
    pickled_model = cloudpickle.dumps(fit_toxicity(*corpus[:2]))
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=pickled_model, cwd=tmp_path, check=True)


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    docs_df, labels_df, _ = corpus
    model_a, model_b = (
        fit_toxicity(docs_df, labels_df.repartition(n), most_examples=40)
        for n in (1, 5)
    )
    assert 20 < len(model_a.example_ids) <= 40
    assert (model_a.example_ids, model_a.curve) == (model_b.example_ids, model_b.curve)


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "only clean ones"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, corpus, labels):
    model = fit_toxicity(
        corpus[0], create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        model.with_scores(corpus[0]).select("predicted").distinct()
    ) == [(0,)]


def test_held_out_scores_are_accurate_and_calibrated(spark):
    data_dir = get_dataset_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    toxic, predicted, score = np.array(
        [(r.toxic, r.predicted, r.score) for r in rows]
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.01)
    assert {n.doc_id for row in rows for n in row.neighbours}.isdisjoint(
        r.doc_id for r in rows
    )
