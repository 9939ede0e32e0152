"""Helpers for running NumPy kernels over a column in size-bounded slices."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from zoneflow.llm.arrays import get_lengths, slice_by_weight
from zoneflow.operators.joins import unique_column_name

# Bounds kernel memory use, which is tens of bytes per byte of input text.
SLICE_BYTES = 1 << 21

# Composite row key. Rows that match on both columns are duplicates and share their results.
ROW_KEY = ("doc_id", "text_hash")


def slice_arrays(
    arrays: Iterator[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Slice string or list arrays at row boundaries to at most ``limit`` bytes or elements."""
    for array in arrays:
        for row_slice in slice_by_weight(get_lengths(array), limit):
            yield array[row_slice]


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches like :func:`slice_arrays`, based on the size of one column."""
    for batch in batches:
        for row_slice in slice_by_weight(get_lengths(batch[column]), limit):
            yield batch[row_slice]


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of a string or list column."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(kernel, slice_arrays(arrays))

    return arrow_udf(apply_to_slices, result_type)(values)


def to_valid_utf8(column: str) -> Column:
    """Convert a text column to valid UTF-8. Nulls become empty and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_bytes(column: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same names."""
    struct_column = unique_column_name("_result", df)
    return _flatten_struct(df.withColumn(struct_column, struct), struct_column)


def row_key(id_column: str, text_column: str) -> Column:
    """Build :data:`ROW_KEY` as a struct. Field comparison is null-safe, so null ids also join."""
    return F.struct(col(id_column).alias("doc_id"), _text_hash(text_column))


def select_keyed_texts(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only the :data:`ROW_KEY` columns and ``text``, to avoid column name collisions."""
    text = col(text_column).cast("string").alias("text")
    return docs_df.select(col(id_column).alias("doc_id"), _text_hash(text_column), text)


def join_on_row_key(
    docs_df: DataFrame,
    results_df: DataFrame,
    id_column: str,
    text_column: str,
    how: str = "left",
) -> DataFrame:
    """Join in the non-key columns of ``results_df``, which must be unique on :data:`ROW_KEY`."""
    key_column = unique_column_name("_key", docs_df)
    struct_column = unique_column_name("_result", docs_df)
    result_struct = F.struct(
        *(name for name in results_df.columns if name not in ROW_KEY)
    )
    packed_df = results_df.select(
        F.struct(*ROW_KEY).alias(key_column), result_struct.alias(struct_column)
    )
    joined_df = docs_df.withColumn(key_column, row_key(id_column, text_column)).join(
        packed_df, key_column, how
    )
    return _flatten_struct(joined_df.drop(key_column), struct_column)


def _text_hash(text_column: str) -> Column:
    """Hash a text column with xxhash64, preserving nulls."""
    text = col(text_column).cast("string")
    return when(text.isNotNull(), xxhash64(text)).alias("text_hash")


def _flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    field_names = df.schema[struct_column].dataType.names
    return df.withColumns(
        {name: col(struct_column)[name] for name in field_names}
    ).drop(struct_column)
