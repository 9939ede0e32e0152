"""TF-IDF vectorisation and feature selection.

A text's terms are its words and their stems, so unseen forms of a known insult still match. Cosine
similarity over all terms would mostly measure topic and language, which outweigh the few words that
make a text toxic. Only terms that predict the label are therefore selected as features (Yang and
Pedersen, 1997). One extra feature counts all words, to account for the length of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from zoneflow.llm.arrays import is_run_start, lengths_to_run_ids
from zoneflow.llm.kernels import slice_batches, slice_arrays
from zoneflow.llm.toxicity.blockmax import Sparse
from zoneflow.llm.words import TokenisedTexts, tokenise_alphanumeric
from zoneflow.llm.workspace import Workspace

STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = "-"

# Index of the feature that counts all words.
ANY_WORD_INDEX = 0

# A term is selected only if at least this fraction of the examples containing it are toxic.
_MIN_PRECISION = 0.75

# The likelihood-ratio threshold is set so that at most this many terms should pass by chance.
_EXPECTED_FALSE_POSITIVES = 100
_MIN_LIKELIHOOD_RATIO = 10


@dataclass(frozen=True)
class Vocabulary:
    """The ``terms`` in feature order, with their inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Sparse:
        """Return L2-normalised ``(1 + ln tf) * idf`` vectors, empty for texts with no words."""
        counts = _term_counts(texts, self.terms)
        weights = (1 + np.log(counts.values)) * self.idf[counts.terms]
        norms = np.sqrt(np.bincount(counts.rows, weights**2, counts.size))
        return counts._replace(values=weights / norms[counts.rows])


def fit_vocabulary(
    examples: DataFrame, corpus: DataFrame, max_terms: int
) -> Vocabulary:
    """Select terms from the labelled ``examples`` and compute their IDF over all of ``corpus``."""
    terms = pa.array(["", *_select_toxic_terms(examples, max_terms)], pa.string())

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms), np.int64)
        for texts in slice_arrays(batch["text"] for batch in batches):
            doc_freqs += np.bincount(
                _term_counts(texts, terms).terms, minlength=len(terms)
            )
        yield pa.record_batch({"term": np.arange(len(terms)), "documents": doc_freqs})

    partial_counts_df = corpus.mapInArrow(count_documents, "term long, documents long")
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(len(terms))
    doc_freqs[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return Vocabulary(
        terms, np.log((1 + doc_freqs[ANY_WORD_INDEX]) / (1 + doc_freqs)) + 1
    )


def _expand_with_stems(words: TokenisedTexts) -> pa.Array:
    """Return the distinct words, then their stems of each length (null if a word is too short)."""
    full_words = words.distinct.view(pa.string())
    lengths = pc.utf8_length(full_words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, stem_length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(full_words, 0, stem_length), STEM_MARKER, ""
            ),
            None,
        )
        for stem_length in STEM_LENGTHS
    ]
    return pa.concat_arrays([full_words, *stems])


def _term_counts(texts: pa.Array, terms: pa.Array) -> Sparse:
    words = tokenise_alphanumeric(texts)
    counts = _count_term_occurrences(
        words, pc.index_in(_expand_with_stems(words), terms), len(terms)
    )
    non_empty_rows = np.flatnonzero(words.counts)
    row_starts = np.searchsorted(counts.rows, non_empty_rows)
    return Sparse(
        counts.size,
        np.insert(counts.rows, row_starts, non_empty_rows),
        np.insert(counts.terms, row_starts, ANY_WORD_INDEX),
        np.insert(counts.values, row_starts, words.counts[non_empty_rows]),
    )


def _count_term_occurrences(
    words: TokenisedTexts, term_ids: pa.Array, term_count: int
) -> Sparse:
    """Count terms per text, given the term id (or null) of each distinct word and stem."""
    terms_by_word = term_ids.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    matched_idx = np.flatnonzero((terms_by_word >= 0).any(axis=0)[words.codes])
    terms = terms_by_word[:, words.codes[matched_idx]]
    flat_idx = np.sort(
        (lengths_to_run_ids(words.counts)[matched_idx] * term_count + terms)[terms >= 0]
    )
    run_starts = np.flatnonzero(is_run_start(flat_idx))
    counts = np.diff(run_starts, append=len(flat_idx))
    return Sparse(
        len(words.counts), *np.divmod(flat_idx[run_starts], term_count), counts
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most predictive of toxicity by a likelihood-ratio test (Dunning, 1993)."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = tokenise_alphanumeric(batch["text"])
            encoded_terms = _expand_with_stems(words).dictionary_encode()
            vocab_size = len(encoded_terms.dictionary)
            counts = _count_term_occurrences(words, encoded_terms.indices, vocab_size)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[counts.rows]
            yield pa.record_batch(
                {
                    "term": encoded_terms.dictionary,
                    "toxic": np.bincount(counts.terms[is_toxic], minlength=vocab_size),
                    "clean": np.bincount(counts.terms[~is_toxic], minlength=vocab_size),
                }
            )

    with Workspace(examples.sparkSession, "terms") as workspace:
        counts_df, (term_count, base_rate) = workspace.store_and_measure(
            examples.mapInArrow(count_by_label, "term string, toxic long, clean long")
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
            "count(*)",
            # Computed over terms, not examples, since long examples contain more terms by chance.
            "nvl(sum(toxic) / sum(toxic + clean), 0)",
        )
        if not 0 < base_rate < 1:
            return []
        toxic, clean = col("toxic"), col("clean")
        toxic_rate = toxic / (toxic + clean)
        clean_log_ratio = when(
            clean > 0, clean * log((1 - toxic_rate) / (1 - base_rate))
        ).otherwise(0)
        log_ratio = toxic * log(toxic_rate / base_rate) + clean_log_ratio
        min_log_ratio = math.log(
            max(term_count / _EXPECTED_FALSE_POSITIVES, _MIN_LIKELIHOOD_RATIO)
        )
        significant_df = counts_df.filter(
            (toxic_rate >= max(_MIN_PRECISION, base_rate))
            & (log_ratio >= min_log_ratio)
        )
        top_terms_df = significant_df.orderBy(log_ratio.desc(), "term").limit(max_terms)
        return [row.term for row in top_terms_df.collect()]
