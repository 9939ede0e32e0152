"""Word shingle sets, a global shingle ordering, and set prefixes for prefix filtering.

Two sets can be similar only if their prefixes overlap. That holds for any ordering, but sorting
rare shingles first minimises overlap. Shingle frequencies are estimated with a fixed-size table of
counters over all documents. The estimates affect only performance, not the result.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from zoneflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from zoneflow.llm.kernels import apply_kernel, slice_arrays, text_bytes
from zoneflow.llm.words import hash_ngrams, tokenise_whitespace

# A token is a shingle's one-byte frequency level, followed by this many bits of its hash.
HASH_BITS = 56

_STRIPES = 1 << 9
_STRIPE_COUNTERS = 1 << 13
_COUNTER_SHIFT = np.uint64(64 - (_STRIPES * _STRIPE_COUNTERS - 1).bit_length())

# A counter is hot once it reaches twice the mean plus this margin.
_HOT_MARGIN = 64


@dataclass(frozen=True)
class Similarity:
    """Texts match if their shingle sets satisfy ``100 * intersection >= percent * union``.

    A shingle is ``words`` consecutive words from ``tokenise_whitespace``, identified by a 64-bit
    hash. A shorter text yields a single shingle of all its words, and a text without words yields
    none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(f"no texts can be compared by {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = tokenise_whitespace(texts)
        offsets = lengths_to_offsets(np.maximum(words.counts, self.words))
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = hash_ngrams(padded_hashes, self.words)
        stops = offsets[1:] - self.words + (words.counts > 0)
        sets = []
        for start, stop in zip(offsets.tolist(), stops.tolist()):
            text_shingles = np.sort(shingles[start:stop])
            duplicate_indices = np.flatnonzero(text_shingles[1:] == text_shingles[:-1])
            sets.append(
                np.delete(text_shingles, duplicate_indices)
                if len(duplicate_indices)
                else text_shingles
            )
        return sets

    def shingles(self, text_column: str) -> Column:
        """Return each text's shingle set as an array column."""
        return apply_kernel(
            lambda texts: _to_list_array(self.shingle_sets(texts)),
            text_bytes(text_column),
            "array<long>",
        )

    def prefix_length(self, size: int) -> int:
        return size * (100 - self.percent) // 100 + 1


class ShingleOrder:
    """Orders shingles by the frequency level (0 to 255) of the counter they hash to.

    A shingle below level ``hot`` occurs in fewer documents than twice the mean count plus a margin.
    """

    def __init__(self, texts_df: DataFrame, similarity: Similarity):
        self._similarity = similarity
        counters = _count_shingles(texts_df, similarity)
        median_count = float(np.median(counters))

        def quantise(counts: np.ndarray) -> np.ndarray:
            """Quantise finely near the median (mostly unique shingles), logarithmically above."""
            deviation = (counts - median_count) / math.sqrt(median_count + 1)
            return np.clip(32 + 10 * np.arcsinh(deviation), 0, 255).astype(np.uint8)

        self._commonness = quantise(counters)
        self.hot = int(quantise(2 * counters.mean() + _HOT_MARGIN))

    def signature(self, text_column: str) -> Column:
        """Return a struct with the ``size`` and token ``prefix`` of each text's shingle set.

        ``digest`` is a 128-bit hash of the set, and ``group`` is a hash of its size and prefix.
        """
        schema = "size int, digest binary, group binary, prefix array<long>"
        return apply_kernel(self._signatures, text_bytes(text_column), schema)

    def _signatures(self, texts: pa.Array) -> pa.Array:
        sets = self._similarity.shingle_sets(texts)
        prefixes = []
        for shingles in sets:
            levels = self._commonness[shingles >> _COUNTER_SHIFT].astype(np.uint64)
            tokens = levels << np.uint64(HASH_BITS) | shingles >> np.uint64(
                64 - HASH_BITS
            )
            prefixes.append(
                np.sort(tokens)[: self._similarity.prefix_length(len(tokens))]
            )
        return struct_array(
            size=pa.array(map(len, sets), pa.int32()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            group=pa.array(
                map(xxhash.xxh3_128_digest, prefixes, map(len, sets)), pa.binary()
            ),
            prefix=_to_list_array(prefixes),
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(arrays).view(np.int64), np.array([*map(len, arrays)])
    )


def _count_shingles(texts_df: DataFrame, similarity: Similarity) -> np.ndarray:
    """Count shingles in one counter table per partition, then sum the tables by stripe."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_STRIPES * _STRIPE_COUNTERS, np.float32)
        for text_slice in slice_arrays(batch["text"] for batch in batches):
            shingles = np.concatenate(similarity.shingle_sets(text_slice))
            np.add.at(
                counters, (shingles >> _COUNTER_SHIFT).view(np.int64), np.float32(1)
            )
        yield _pack_stripes(enumerate(counters.reshape(_STRIPES, -1)))

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_STRIPE_COUNTERS))
        for stripe, counters in _unpack_stripes(batches):
            totals[stripe] += counters
        yield _pack_stripes(totals.items())

    schema = "stripe int, counters binary"
    partial_counts_df = texts_df.select(text_bytes("text").alias("text")).mapInArrow(
        count_partition, schema
    )
    total_counts_df = partial_counts_df.repartition("stripe").mapInArrow(
        sum_stripes, schema
    )
    table = np.zeros((_STRIPES, _STRIPE_COUNTERS), np.float32)
    for stripe, counters in _unpack_stripes(total_counts_df.toArrow().to_batches()):
        table[stripe] = counters
    return table.ravel()


def _pack_stripes(stripes: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    nonzero = {stripe: counters for stripe, counters in stripes if counters.any()}
    compressed = [
        pa.compress(c.astype(np.float32), "zstd", asbytes=True)
        for c in nonzero.values()
    ]
    return pa.record_batch(
        {
            "stripe": pa.array(list(nonzero), pa.int32()),
            "counters": pa.array(compressed, pa.binary()),
        }
    )


def _unpack_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    size_bytes = _STRIPE_COUNTERS * np.float32().itemsize
    for batch in batches:
        for stripe, compressed in zip(
            batch["stripe"].to_pylist(), batch["counters"].to_pylist()
        ):
            yield stripe, np.frombuffer(
                pa.decompress(compressed, size_bytes, "zstd"), np.float32
            )
