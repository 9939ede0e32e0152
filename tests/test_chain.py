"""Tests for forward-link traversal, checked against a sequential reference implementation."""

import random

import pytest

from tests.compare import collect_sorted_rows
from zoneflow.operators import chain
from zoneflow.scratch import create_local_dataframe


def make_links_df(spark, ends):
    return create_local_dataframe(spark, enumerate(ends), "start bigint, end bigint")


@pytest.mark.parametrize(
    ("count", "lengths", "block_positions"),
    [
        pytest.param(0, [1], 4, id="no links"),
        pytest.param(21, [1], 5, id="every link, and a short last block"),
        pytest.param(60, [1, 1, 2, 3, 19], 8, id="links that pass over whole blocks"),
        pytest.param(4, [1, 2], 1, id="a block for each position"),
    ],
)
def test_follow_chain_matches_sequential_traversal(
    spark, count, lengths, block_positions
):
    rng = random.Random(1)
    ends = [min(start + rng.choice(lengths), count) for start in range(count)]
    expected, start = [], 0
    while start < count:
        expected.append((start, ends[start], len(expected) + 1))
        start = ends[start]
    actual_df = chain.follow_chain(
        make_links_df(spark, ends), count, len(expected), block_positions
    )
    assert collect_sorted_rows(actual_df) == expected


def test_single_block_chain_skips_checkpointing(spark, monkeypatch):
    monkeypatch.delattr(chain, "materialise")
    assert (
        chain.follow_chain(make_links_df(spark, range(1, 201)), 200, 200).count() == 200
    )
