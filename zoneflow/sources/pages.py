"""Quickly scan raw Parquet files for corrupt pages, which cannot be detected from the footer."""

from collections.abc import Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.footers import Footer, open_with_arrow

_FILES_PER_TASK = 250
_ROWS_PER_TASK = 10_000_000

# Limit how much a task reads and decodes at a time, regardless of file or row group size.
_READ_BUFFER_BYTES = 64 * 1024
_DECODE_BATCH_ROWS = 4096


def suspect_paths(spark: SparkSession, parts: Sequence[tuple[str, Footer]]) -> set[str]:
    """Find qualified paths whose source columns Arrow cannot decode, in one distributed pass.

    The result is only a hint, as Arrow and Spark can disagree. Files Arrow cannot open are skipped.
    """
    if not parts:
        return set()
    file_columns = ((path, footer.names) for path, footer in parts)
    files_df = create_local_dataframe(
        spark, file_columns, "path string, names array<string>"
    )
    total_rows = sum(footer.rows for _, footer in parts)
    num_tasks = min(
        len(parts), max(len(parts) // _FILES_PER_TASK, total_rows // _ROWS_PER_TASK) + 1
    )
    partitioned_df = (
        files_df.coalesce(1) if num_tasks == 1 else files_df.repartition(num_tasks)
    )
    return {
        path
        for (path,) in partitioned_df.mapInArrow(
            _find_suspect_files, "path string"
        ).collect()
    }


def _find_suspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed_paths = []
        for path, columns in zip(batch["path"].to_pylist(), batch["names"].to_pylist()):
            with suppress(pa.ArrowException, OSError), open_with_arrow(path) as file:
                if not _is_fully_readable(file, columns):
                    failed_paths.append(path)
        yield pa.record_batch({"path": pa.array(failed_paths, pa.string())})


def _is_fully_readable(file: pa.NativeFile, columns: list[str]) -> bool:
    try:
        parquet_file = pq.ParquetFile(
            file, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
        )
        batches = parquet_file.iter_batches(
            _DECODE_BATCH_ROWS, columns=columns, use_threads=False
        )
        return sum(map(len, batches)) == parquet_file.metadata.num_rows
    except (pa.ArrowException, OSError):
        return False
