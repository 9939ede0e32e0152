"""Candidate generation using seeds: word n-grams of the minimum tile length.

During the scan, a size-bounded Bloom filter of the benchmark's seeds reduces each document to an
*excerpt*: the words covered by a matching seed. All tiles fall within the excerpt, so full texts
are never shuffled. The filter can produce false positives but no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    posexplode,
    row_number,
    sequence,
)

from zoneflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    struct_array,
)
from zoneflow.llm.kernels import apply_kernel, slice_batches, to_valid_utf8
from zoneflow.llm.words import hash_ngrams, tokenise_alphanumeric

# The Bloom filter allocates a 64-bit word per seed, clamped to between 512 KB and 32 MB.
_FILTER_WORDS = (1 << 16, 1 << 22)

# A seed's upper 32 bits select the filter word; six-bit fields at these offsets select four bits.
_BIT_FIELDS = (8, 14, 20, 26)


def hash_words_and_seeds(text_column: str, seed_words: int) -> Column:
    """Return a struct with the hashes of a text's ``words`` and of its n-gram ``seeds``."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes, counts, _, seeds = _compute_seeds(texts, seed_words)
        return struct_array(
            words=list_array(hashes, counts),
            seeds=list_array(seeds, np.maximum(counts - seed_words + 1, 0)),
        )

    return apply_kernel(
        hash_texts, to_valid_utf8(text_column), "words array<long>, seeds array<long>"
    )


def build_seed_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    """Build a Bloom filter from the ``seeds`` of all benchmark items."""
    size = int(np.clip(1 << seed_count.bit_length(), *_FILTER_WORDS))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_FIELDS
    )
    nonzero_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(expr(f"shiftright(seed, 32) & {size - 1} AS word"))
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def extract_candidate_excerpts(
    texts_df: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Return the ``seeds`` that pass the filter, with ``words`` and ``positions``, by ``key``."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, counts, starts, seeds = _compute_seeds(batch["text"], seed_words)
            masks = reduce(or_, (1 << (seeds >> shift & 63) for shift in _BIT_FIELDS))
            is_hit = bloom_filter[seeds >> 32 & len(bloom_filter) - 1] & masks == masks
            word_indices = np.unique(starts[is_hit, None] + np.arange(seed_words))
            word_to_row = lengths_to_run_ids(counts)
            offsets = lengths_to_offsets(counts)
            hit_rows, seed_counts = np.unique(
                word_to_row[starts[is_hit]], return_counts=True
            )
            word_counts = np.bincount(word_to_row[word_indices], minlength=len(batch))[
                hit_rows
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(hit_rows),
                    "seeds": list_array(seeds[is_hit], seed_counts),
                    "words": list_array(hashes[word_indices], word_counts),
                    "positions": list_array(
                        word_indices - offsets[word_to_row[word_indices]], word_counts
                    ),
                }
            )

    key_field = texts_df.select("key").schema.toDDL()
    array_fields = "seeds array<long>, words array<long>, positions array<long>"
    return texts_df.mapInArrow(extract_excerpts, f"{key_field}, {array_fields}")


def seeded_pairs(excerpted: DataFrame, items: DataFrame, seed_words: int) -> DataFrame:
    """Return (``key``, ``item``) pairs where the document may cover the item's ``needed`` words.

    A common phrase can occur in many items and many documents, so an item's most frequent seeds are
    excluded from the join as long as together they cover fewer than ``needed`` words. Any document
    that meets the threshold must also contain one of the remaining seeds.
    """
    doc_seeds_df = excerpted.select(
        "key", explode(array_distinct("seeds")).alias("seed")
    )
    item_window = Window.partitionBy("item").orderBy(desc("documents"), "seed")
    word_window = Window.partitionBy("item", "word").orderBy(desc("documents"), "seed")
    selective_seeds_df = (
        items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
        .join(doc_seeds_df.groupBy("seed").agg(count("*").alias("documents")), "seed")
        .withColumn("word", explode(sequence("start", col("start") + seed_words - 1)))
        .withColumn("is_new", row_number().over(word_window) == 1)
        .withColumn("covered", count_if("is_new").over(item_window))
        .filter("covered >= needed")
        .select("item", "seed")
        .distinct()
    )
    return (
        doc_seeds_df.join(selective_seeds_df, "seed").select("key", "item").distinct()
    )


def _compute_seeds(texts: pa.Array, seed_words: int) -> tuple[np.ndarray, ...]:
    """Return the word hashes, word count per text, seed start offsets and seed hashes."""
    words = tokenise_alphanumeric(texts)
    hashes = words.hashes()
    starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1],
        np.maximum(words.counts - seed_words + 1, 0),
    )
    seeds = hash_ngrams(hashes, seed_words)[starts]
    return hashes.view(np.int64), words.counts, starts, seeds.view(np.int64)
