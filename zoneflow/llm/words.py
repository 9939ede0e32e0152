"""Word tokenisation and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from zoneflow.llm.arrays import (
    binary_array,
    bytes_of,
    chain_hash,
    lengths_to_offsets,
    lengths_to_run_ids,
)

_SPACE = ord(" ")

# Lowercases A-Z and maps tab, line feed, vertical tab, form feed and carriage return to a space.
_ASCII_NORMALISATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


class TokenisedTexts(NamedTuple):
    """Words in order, dictionary-encoded as ``codes`` into ``distinct``; ``counts`` is per text."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of every word."""
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def tokenise_whitespace(texts: pa.Array) -> TokenisedTexts:
    """Split texts on ASCII whitespace, keeping punctuation and lowercasing A-Z."""
    data, offsets = bytes_of(texts)
    return _split_at_spaces(
        np.frombuffer(data.tobytes().translate(_ASCII_NORMALISATION_TABLE), "u1"),
        offsets,
    )


def whitespace_token_offsets(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text start and end byte offsets and counts of :func:`tokenise_whitespace` words."""
    data, offsets = bytes_of(texts)
    in_word = (
        np.frombuffer(data.tobytes().translate(_ASCII_NORMALISATION_TABLE), "u1")
        != _SPACE
    )
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    text_starts = offsets[lengths_to_run_ids(counts)]
    return starts - text_starts, ends - text_starts, counts


def tokenise_alphanumeric(texts: pa.Array) -> TokenisedTexts:
    """Split texts into lowercased runs of Unicode letters and digits."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    translation_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    translation_table[code_points] = _SPACE
    for code_point in np.flatnonzero(translation_table).tolist():
        if chr(code_point).isalnum():
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    normalised = translation_table.take(code_points).tobytes().decode("utf-32-le")
    offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64)).tolist()
    normalised_texts = [
        normalised[start:stop] for start, stop in zip(offsets, offsets[1:])
    ]
    return _split_at_spaces(*bytes_of(pa.array(normalised_texts, pa.large_string())))


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every complete n-gram of ``length`` words, in order of start position."""
    ngram_count = max(len(word_hashes) - length + 1, 0)
    ngram_hashes = word_hashes[:ngram_count]
    for offset in range(1, length):
        ngram_hashes = chain_hash(
            ngram_hashes, word_hashes[offset : offset + ngram_count]
        )
    return ngram_hashes


def _split_at_spaces(data: np.ndarray, offsets: np.ndarray) -> TokenisedTexts:
    spaces = np.flatnonzero(data == _SPACE)
    # These offsets refer to the buffer after spaces have been removed.
    text_offsets = offsets - np.searchsorted(spaces, offsets)
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    is_boundary[spaces - np.arange(len(spaces))] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    word_bytes = np.frombuffer(data.tobytes().translate(None, b" "), np.uint8)
    encoded = binary_array(word_bytes, word_offsets).dictionary_encode()
    counts = np.diff(np.searchsorted(word_offsets, text_offsets))
    return TokenisedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)
