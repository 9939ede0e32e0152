"""Test corpus builders. All texts, including the deliberate edge cases, are synthetic."""

import random

from zoneflow.scratch import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  two  spaces ",
    "<s>control</s> <unk> strings",
    "a▁marked space",
    "nul\x00byte and\xa0hard space",
    "İstanbul ΣΟΦΟΣ straße ÉTÉ",
    "日本語の文章😀𐐷 and rare ꙮꙮ letters",
]


def make_docs_df(spark, texts):
    """Build a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return make_docs_df_from_rows(spark, enumerate(texts))


def make_docs_df_from_rows(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a very low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7)) for _ in range(count)
    ]
