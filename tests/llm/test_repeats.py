"""Test substring deduplication against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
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
from zoneflow.llm.arrays import bytes_of
from zoneflow.llm.repeats import (
    removal,
    remove_repeats,
    with_passages_cut,
    with_repeats_cut,
)
from zoneflow.llm.repeats.sorting import multikey_quicksort
from zoneflow.llm.repeats.suffixes import find_anchors


def brute_force_remove_repeats(texts, window):
    """Yield the repeated spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeat
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            np.frombuffer(text, "u1")[~repeat_mask]
        )


def brute_force_repeated_passages(texts, ngram_size):
    """For each text, yield the byte ranges of maximal word runs covered by repeated n-grams."""
    words_by_doc = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for text in texts
    ]
    ngrams_by_doc = [
        list(zip(*([word[0] for word in words[i:]] for i in range(ngram_size))))
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeat_mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            repeat_mask[start : start + ngram_size] |= counts[ngram] > 1
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(repeat_mask)), repeat_mask.item)
            if is_repeat
        ]
        yield [(words[run[0]].start(), words[run[-1]].end()) for run in runs]


def cut(spark, texts, **options):
    rows = (
        with_repeats_cut(make_docs_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [([tuple(span) for span in row.spans], row.kept) for row in rows]


@given(st.lists(st.lists(st.integers(0, 2), min_size=4, max_size=4), max_size=60))
def test_multikey_quicksort_sorts(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(rows)


@given(st.lists(st.text("ab\0", max_size=50), max_size=6), st.integers(1, 8))
@settings(deadline=None)
def test_each_window_has_one_content_defined_anchor(texts, core_size):
    data, offsets = bytes_of(pa.array(texts, pa.string()))
    window_anchors = [
        (
            bytes(data[window_start : window_start + 8]),
            position - window_start,
            fingerprint,
        )
        for _, start, position, end, fingerprint in zip(
            *find_anchors(data, offsets, 8, core_size)
        )
        for window_start in range(start, end - 7)
    ]
    windows = [t.encode()[i : i + 8] for t in texts for i in range(len(t) - 7)]
    assert [window for window, *_ in window_anchors] == windows
    assert len(set(window_anchors)) == len(set(windows))


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefghijklmno"), (9, "abc\0"), (17, "ab")]
)
def test_finds_random_repeats_across_buckets(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    actual = cut(spark, texts, min_bytes=window, bucket_bytes=4000)
    assert actual == list(brute_force_remove_repeats(texts, window))


@pytest.mark.parametrize(
    "most_tasks", [100, 2], ids=["a task for each bucket", "buckets in turn"]
)
def test_removes_frequent_passages_and_minimum_length_repeats(
    spark, monkeypatch, most_tasks
):
    monkeypatch.setattr(removal, "_MOST_TASKS", most_tasks)
    rng = random.Random(9)

    def make_text(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    line = make_text(300)
    passage = make_text(600)
    prefix = make_text(100)
    texts = [
        f"{make_text(200)}{common}{make_text(200)}"
        for common in (line, passage)
        for _ in range(150)
    ]
    # These two texts share exactly 400 bytes and are far apart in a group spanning several buckets.
    texts[3], texts[140] = f"1{prefix}{line}1", f"2{prefix}{line}2"
    short_repeat = make_text(399)
    intra_doc_repeat = make_text(450)
    texts += [
        f"3{short_repeat}3",
        f"4{short_repeat}4",
        f"{intra_doc_repeat}5{intra_doc_repeat}",
        "x" * 400,
        "y" * 401,
        "ab" * 5000,
    ]
    actual = cut(spark, texts, bucket_bytes=1000 * most_tasks)
    assert actual == list(brute_force_remove_repeats(texts, 400))
    assert actual[3] == ([(1, 401)], b"11")


@pytest.mark.parametrize("min_words", [1, 6])
def test_removes_overlapping_passages_and_byte_spans(spark, min_words):
    rng = random.Random(min_words)
    words = ["a", "A", "é", "è😀", "b\xa0b"]
    separators = [" "] * 20 + ["\t", "\r\n", "\v\f"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )[:-1]
        for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)]
    docs_df = make_docs_df_from_rows(spark, rows + rows[:3])
    actual = with_passages_cut(
        docs_df, min_bytes=25, min_words=min_words, bucket_bytes=4000
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows + rows[:3])

    texts = [row.text for row in actual]
    expected = zip(
        brute_force_remove_repeats(texts, 25),
        brute_force_repeated_passages(texts, min_words),
    )
    for row, ((spans, remaining_bytes), passages) in zip(actual, expected):
        assert (row.spans, row.kept, row.passages) == (spans, remaining_bytes, passages)
        byte_offsets = np.cumsum([0, *(len(char.encode()) for char in row.text or "")])
        clean_text = "".join(
            char
            for char, char_start, char_end in zip(
                row.text or "", byte_offsets, byte_offsets[1:]
            )
            if not any(
                start <= char_start and char_end <= end
                for start, end in spans + passages
            )
        )
        assert row.clean_text == (row.text and clean_text)


def test_removes_all_repeats_from_very_long_text(spark):
    rng = random.Random(10)
    passage = rng.randbytes(250).hex()
    body = rng.randbytes(1_500_000).hex()
    text = f"{passage}<{body}>{'z' * 300_000}|{passage}"
    ((spans, remaining_bytes),) = cut(spark, [text])
    assert len(spans) == 3 and remaining_bytes == f"<{body}>|".encode()


def test_remove_repeats_preserves_multibyte_characters_and_columns(spark):
    duplicate_text = " ".join(random_words(random.Random(11), 5))
    rows = [
        (1, "éshared wordsé"),
        (1, "ɩshared wordsè"),
        (None, duplicate_text),
        (None, duplicate_text),
        (2, None),
    ]
    docs_df = make_docs_df_from_rows(spark, rows).selectExpr(
        "*", "7 AS spans", "8 AS _spans", "9 AS text_hash"
    )
    clean_df = remove_repeats(docs_df, min_bytes=10)
    assert clean_df.columns == docs_df.columns
    expected = [(None, ""), (None, ""), (1, "éé"), (1, "ɩè"), (2, None)]
    assert collect_sorted_rows(clean_df) == [(*row, 7, 8, 9) for row in expected]
