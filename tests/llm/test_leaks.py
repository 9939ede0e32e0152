"""Test benchmark decontamination against brute-force tiling, using a synthetic benchmark."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    make_docs_df_from_rows,
)
from zoneflow.llm.leaks import (
    LeakRule,
    decontaminate,
    find_leaks,
    seeds,
    with_contamination,
)
from zoneflow.llm.leaks.tiling import find_greedy_tiles
from zoneflow.scratch import create_local_dataframe


def brute_force_tiles(item, text, min_length):
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []

    def match_length(a, b):
        return next(
            offset
            for offset in range(len(item))
            if item[a + offset] != text[b + offset]
        )

    while True:
        length, a, b = max(
            (match_length(a, b), -a, -b)
            for a in range(len(item))
            for b in range(len(text))
        )
        if length < min_length:
            return sorted(tiles)
        tiles.append((-a, -b, length))
        item[-a : length - a], text[-b : length - b] = ["tiled item"] * length, [
            "tiled"
        ] * length


def make_benchmark_df(spark, texts):
    return create_local_dataframe(
        spark, [*enumerate(texts)] * 2, "item_id bigint, text string"
    )


@given(*[st.lists(st.integers(0, 2), max_size=45)] * 2, st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(item, text, min_length):
    assert find_greedy_tiles(item, text, min_length) == brute_force_tiles(
        item, text, min_length
    )


def test_filter_and_seed_join_find_all_leaks(spark):
    rng = random.Random(16)
    rule = LeakRule(tile_words=3, percent=60, least_words=6)
    items = [
        " ".join(rng.choices("abcde", k=rng.randrange(2, 16))) for _ in range(12)
    ] + [None, ""]
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(60))) for _ in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(re.findall(r"\w", item or "") for item in items):
            tiles = brute_force_tiles(item, text.split(), 3)
            covered_words = sum(length for *_, length in tiles)
            if item and covered_words >= max(0.6 * len(item), min(len(item), 6)):
                expected.append((doc_id, item_id, covered_words / len(item), tiles))
    leaks_df = find_leaks(
        make_docs_df(spark, texts), make_benchmark_df(spark, items), rule
    )
    assert len(expected) > 20
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage", "tiles")
        == expected
    )


def test_detects_modified_passages_and_skips_tiling_common_phrases(spark, monkeypatch):
    rng = random.Random(17)
    pair_counts = []
    original_seeded_pairs = seeds.seeded_pairs

    def spy_seeded_pairs(*args):
        pairs_df = original_seeded_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(seeds, "seeded_pairs", spy_seeded_pairs)
    common_phrase = "which of the following is true".split()
    items = [common_phrase + random_words(rng, 24) for _ in range(40)]
    leak = items[7]
    filler = random_words(rng, 300_000)
    texts = [
        " ".join(filler + leak),
        ",\n".join(leak).replace("a", "A").replace("é", "É"),
        " ".join(leak[20:] + filler[:9] + leak[10:20] + leak[:10]),
        " ".join(word if n % 10 else "changed" for n, word in enumerate(leak)),
        " ".join(leak[:14] * 3),
        *(" ".join(common_phrase + random_words(rng, 9)) for _ in range(100)),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(spark, map(" ".join, items))
    result_df = with_contamination(make_docs_df(spark, texts), benchmark_df)
    rows = collect_sorted_rows(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "coverage"
    )
    assert rows[:4] == [
        (n, True, 1, 7, coverage) for n, coverage in enumerate([1.0, 1.0, 1.0, 0.9])
    ]
    assert {row[1:] for row in rows[4:]} == {(False, 0, None, 0.0)}
    assert (
        pair_counts[0] <= 5
    ), "only the five texts with words of the item itself need tiling"


def test_decontaminate_preserves_clean_rows(spark):
    item = "one two three four five"
    rows = [(1, item), (1, item), (None, item.title())]
    rows += [(1, "clean"), (None, None), (2, "x"), (2, "x")]
    docs_df = make_docs_df_from_rows(spark, rows).selectExpr(
        "*", "1 AS key", "2 AS _key"
    )
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, [item]))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, "x"),
        (2, "x"),
    ]


def test_leak_rule_rejects_zero_coverage():
    with pytest.raises(ValueError):
        LeakRule(percent=0)
