"""Substring deduplication: remove every occurrence of long substrings repeated in a corpus.

1. Select the suffixes to sort using anchors (see ``suffixes``). An anchor whose fingerprint is
   unique in the corpus cannot match, so its bytes are left out of the suffix shuffle.
2. Range-partition the remaining suffixes by their leading bytes, using sampled boundaries. Ties are
   broken by document, which prevents skew however common a passage is.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes. Boundary suffixes are
   compared across buckets in an additional pass, which is normally tiny.
4. Merge the repeated spans per document and remove them from the text.

Repeated word passages are found the same way, after encoding the texts with ``word_codes``.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from zoneflow.llm.arrays import bytes_of
from zoneflow.llm.kernels import (
    ROW_KEY,
    select_keyed_texts,
    text_bytes,
    join_on_row_key,
)
from zoneflow.llm.repeats import buckets, word_codes
from zoneflow.llm.workspace import Workspace
from zoneflow.operators.joins import unique_column_name

MIN_BYTES = 400

# Sequences of more than 50 words rarely repeat by chance, and can be far shorter than MIN_BYTES.
MIN_WORDS = 51

# Approximate bytes of suffix data sorted per task. Sorting needs roughly 8x this much memory.
BUCKET_BYTES = 16 << 20

# Above this many buckets, each task processes several adjacent buckets sequentially.
_MOST_TASKS = 100_000

_LONGEST_MIN_BYTES = 1 << 16
_LONGEST_MIN_WORDS = _LONGEST_MIN_BYTES // word_codes.CODE_BYTES
_NO_SPANS = "CAST(array() AS array<struct<start: int, end: int>>)"


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and maximal repeated ``spans`` for documents with repeats.

    A byte of UTF-8 text is repeated if it is part of a ``min_bytes``-byte substring that also
    occurs elsewhere, including in the same document. Overlapping occurrences count, and substrings
    never cross documents. Spans are sorted, with zero-based ``start`` and exclusive ``end``.

    Each row is a separate document regardless of its id, so duplicate rows count as repeats.
    """
    if not 1 <= min_bytes <= _LONGEST_MIN_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {_LONGEST_MIN_BYTES}")
    texts = _select_long_texts(docs, id_column, text_column, min_bytes)
    with Workspace(docs.sparkSession, "repeats") as workspace:
        return workspace.keep(
            _search(workspace, texts, bytes_of, min_bytes, bucket_bytes)
        )


def repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Like :func:`repeated_spans`, but match sequences of ``min_words`` words of any byte length.

    Words are split on ASCII whitespace and compared by hash after lowercasing A-Z. Each span is a
    maximal run of repeated words, from the start of the first word to the end of the last.
    """
    if not 1 <= min_words <= _LONGEST_MIN_WORDS:
        raise ValueError(f"min_words must be between 1 and {_LONGEST_MIN_WORDS}")
    texts = _select_long_texts(docs, id_column, text_column, 2 * min_words - 1)
    window = min_words * word_codes.CODE_BYTES
    with Workspace(docs.sparkSession, "passages") as workspace:
        encoded_spans = workspace.store(
            _search(workspace, texts, word_codes.codes_of, window, bucket_bytes)
        )
        matched = join_on_row_key(texts, encoded_spans, "doc_id", "text", "inner")
        return workspace.keep(
            matched.mapInArrow(word_codes.locate_in_texts, encoded_spans.schema)
        )


def with_repeats_cut(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Add the repeated ``spans`` and ``kept``, the remaining bytes; both are empty for a null text.

    ``options`` are passed to :func:`repeated_spans`.
    """
    doc_spans = repeated_spans(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return _with_spans_removed(docs, doc_spans, id_column, text_column)


def with_passages_cut(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = MIN_BYTES,
    min_words: int = MIN_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add the columns of :func:`with_repeats_cut`, the repeated ``passages``, and ``clean_text``.

    ``clean_text`` is the :func:`remaining_text` after removing spans and passages. Both are
    detected on the original text.
    """
    spans = repeated_spans(docs, min_bytes, id_column, text_column, bucket_bytes)
    passages = repeated_passages(docs, min_words, id_column, text_column, bucket_bytes)
    doc_spans = (
        spans.unionByName(
            passages.withColumnRenamed("spans", "passages"), allowMissingColumns=True
        )
        .groupBy(*ROW_KEY)
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("spans", "passages")
            )
        )
    )
    annotated = _with_spans_removed(docs, doc_spans, id_column, text_column)
    combined_column = unique_column_name("_spans", docs)
    annotated = annotated.withColumn(combined_column, concat("spans", "passages"))
    return annotated.withColumn(
        "clean_text", remaining_text(text_column, combined_column)
    ).drop(combined_column)


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Remove repeated spans from the text column, preserving all rows, columns and nulls.

    Partially repeated characters are kept so that the text remains valid UTF-8.
    """
    doc_spans = repeated_spans(
        docs, id_column=id_column, text_column=text_column, **options
    )
    spans_column = unique_column_name("_spans", docs)
    annotated = join_on_row_key(
        docs, doc_spans.withColumnRenamed("spans", spans_column), id_column, text_column
    )
    return annotated.withColumn(
        text_column, remaining_text(text_column, spans_column)
    ).drop(spans_column)


def remaining_text(text_column: str = "text", spans_column: str = "spans") -> Column:
    """Return the text without the characters fully covered by its spans. Null text stays null."""
    spans = col(spans_column)

    def remove_aligned_spans(data: Column) -> Column:
        return _remove_spans(
            data, transform(spans, lambda span: _align_to_char_boundaries(data, span))
        )

    cleaned = when(
        size(spans) > 0,
        _apply_to_bytes(text_column, remove_aligned_spans).cast("string"),
    )
    return coalesce(cleaned, col(text_column))


def _select_long_texts(
    docs: DataFrame, id_column: str, text_column: str, min_bytes: int
) -> DataFrame:
    texts = select_keyed_texts(docs, id_column, text_column).withColumn(
        "text", text_bytes("text")
    )
    return texts.filter(length("text") >= min_bytes)


def _search(
    workspace: Workspace,
    texts: DataFrame,
    spell: buckets.TextEncoder,
    window: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows in each document's encoded text."""
    key_fields = texts.select(*ROW_KEY).schema.toDDL()
    core_lengths = _core_lengths(window)

    unique_anchors = _find_unique_anchors(
        texts.mapInArrow(
            partial(
                buckets.fingerprint_texts,
                window=window,
                core=core_lengths[0],
                spell=spell,
            ),
            f"{key_fields}, {buckets.FINGERPRINT_FIELDS}",
        )
    )
    segments = join_on_row_key(texts, unique_anchors, "doc_id", "text").mapInArrow(
        partial(
            buckets.suffixes_of_texts, window=window, core=core_lengths[0], spell=spell
        ),
        f"{key_fields}, {buckets.STRETCH_FIELDS}",
    )
    spans_by_pass = []
    for core, next_core in zip(core_lengths, [*core_lengths[1:], window]):
        segments, (size_bytes,) = workspace.store_and_measure(
            segments, "sum(length(content))"
        )
        spans_by_pass.append(segments.filter("content IS NULL"))
        suffixes = segments.filter("content IS NOT NULL")
        bucket_count = (size_bytes or 0) // bucket_bytes + 1
        segments = _run_sort_pass(
            suffixes, bucket_count, bucket_bytes, window, core, next_core
        )
    return _merge_overlapping_spans(reduce(DataFrame.union, spans_by_pass, segments))


def _with_spans_removed(
    docs: DataFrame, doc_spans: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Join the span columns (empty if unmatched) and add ``kept``, the bytes outside ``spans``."""
    span_columns = {
        name: coalesce(name, expr(_NO_SPANS))
        for name in doc_spans.drop(*ROW_KEY).columns
    }
    annotated = join_on_row_key(docs, doc_spans, id_column, text_column).withColumns(
        span_columns
    )
    return annotated.withColumn(
        "kept",
        _apply_to_bytes(text_column, lambda data: _remove_spans(data, col("spans"))),
    )


def _core_lengths(window: int) -> list[int]:
    """Return each pass's core length. Windows per anchor shrink to one in two geometric steps."""
    first_core = max(window // 4, 1)
    return sorted(
        {first_core, window + 1 - math.isqrt(window - first_core + 1), window}
    )


def _find_unique_anchors(fingerprints: DataFrame) -> DataFrame:
    """Return each document's anchor positions whose fingerprint is unique in the corpus.

    Partial aggregation reduces a frequent fingerprint to one row per task.
    """
    return (
        fingerprints.groupBy("fingerprint")
        .agg(
            count("*").alias("occurrences"),
            *(any_value(name).alias(name) for name in (*ROW_KEY, "position")),
        )
        .filter("occurrences = 1")
        .groupBy(*ROW_KEY)
        .agg(collect_list("position").alias("unique"))
    )


def _run_sort_pass(
    suffixes: DataFrame,
    bucket_count: int,
    bucket_bytes: int,
    window: int,
    core: int,
    next_core: int,
) -> DataFrame:
    """Range-partition and sort the suffixes. Spark samples them to choose partition boundaries."""
    sort_keys = [substring("content", col("anchor") + 1, core)]
    # Skip tie-breakers in the final pass, which needs identical windows in the same partition.
    # Each upstream bucket has emitted only one copy of each.
    if core < window:
        sort_keys += [*ROW_KEY, "start"]
    partitioned = suffixes.repartitionByRange(
        min(bucket_count, _MOST_TASKS), *sort_keys
    )
    sort_partition = partial(
        buckets.sort_range, window=window, core=core, next_core=next_core
    )
    if bucket_count <= _MOST_TASKS:
        return partitioned.mapInArrow(
            partial(sort_partition, bucket_bytes=math.inf), suffixes.schema
        )
    sort_in_buckets = partial(sort_partition, bucket_bytes=bucket_bytes)
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        sort_in_buckets, suffixes.schema
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            *ROW_KEY, "start", "end", (col("start") > prev_max_end).alias("opens")
        )
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _apply_to_bytes(text_column: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the text's bytes, bound to a lambda variable so they are copied once."""
    return transform(array(text_bytes(text_column)), func)[0]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Overlapping spans produce an empty slice between them."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(sort_array(spans["start"]), length(data))
    slices = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(slices, "").cast("binary")


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    def find_boundary(position: Column, direction: int) -> Column:
        """Skip up to three UTF-8 continuation bytes (0x80-0xBF) to reach a character boundary."""
        boundary = position + 3 * direction
        for steps in (2, 1, 0):
            byte = substring(data, position + steps * direction + 1, 1)
            is_continuation = byte.between(lit(b"\x80"), lit(b"\xbf"))
            boundary = when(is_continuation, boundary).otherwise(
                position + steps * direction
            )
        return boundary

    start = find_boundary(span["start"], 1)
    end = find_boundary(span["end"], -1)
    return struct(start.alias("start"), greatest(start, end).alias("end"))
