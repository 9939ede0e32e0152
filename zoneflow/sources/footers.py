"""Read row counts and the schema of the five required trip columns from raw Parquet footers."""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from zoneflow.schema import REQUIRED_COLUMN_SPECS
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.storage import Storage

# Placeholder type for nanosecond timestamps, which Spark can only read as integers.
NANOSECONDS = "nanoseconds"

_FOOTERS_PER_TASK = 250
_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8

# Fallback mapping for columns whose logical type does not determine the Spark type.
_PHYSICAL_TO_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "bigint",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
}


class Footer(NamedTuple):
    """A file's row count and the names and types of the source columns it contains.

    ``rows`` is None if the file is not valid Parquet or has a duplicate source column.
    """

    rows: int | None
    names: tuple[str, ...] = ()
    types: tuple[str, ...] = ()


def read_footers(spark: SparkSession, paths: Sequence[str]) -> dict[str, Footer]:
    """Read the footers of fully qualified paths on the executors.

    Files that Arrow cannot open there fall back to Hadoop on the driver. Hadoop errors propagate.
    """
    if not paths:
        return {}
    paths_df = create_local_dataframe(spark, zip(paths), "path string")
    num_tasks = len(paths) // _FOOTERS_PER_TASK + 1
    partitioned_df = (
        paths_df.coalesce(1)
        if num_tasks == 1
        else paths_df.repartition(num_tasks, "path")
    )
    output_schema = "path string, rows bigint, names array<string>, types array<string>"
    results = partitioned_df.mapInArrow(
        _read_footers_with_arrow, output_schema
    ).collect()
    footers = {
        path: Footer(rows, tuple(names), tuple(types))
        for path, rows, names, types in results
    }
    if fallback_paths := [path for path in paths if path not in footers]:
        storage = Storage(spark)
        footers |= {
            path: parse_footer(partial(storage.read_tail, path))
            for path in fallback_paths
        }
    return footers


def parse_footer(read_tail: Callable[[int], bytes]) -> Footer:
    """Parse a footer, checking only source columns so that others cannot make a file unreadable."""
    trailer = read_tail(_TRAILER_BYTES)
    if not trailer.endswith(_PARQUET_MAGIC):
        return Footer(None)
    tail = read_tail(
        int.from_bytes(trailer.removesuffix(_PARQUET_MAGIC), "little") + _TRAILER_BYTES
    )
    try:
        metadata = pq.read_metadata(pa.BufferReader(tail))
    except (pa.ArrowException, OSError):
        return Footer(None)
    flat_columns = [
        c for c in metadata.schema if c.path == c.name and not c.max_repetition_level
    ]
    by_name = {c.name.lower(): c for c in flat_columns}
    counts = Counter(c.name.lower() for c in flat_columns)
    matches = (
        next(filter(by_name.__contains__, spec.aliases), None)
        for spec in REQUIRED_COLUMN_SPECS
    )
    names = tuple(filter(None, matches))
    if any(counts[name] > 1 for name in names):
        return Footer(None)
    columns = [by_name[name] for name in names]
    return Footer(
        metadata.num_rows,
        tuple(c.name for c in columns),
        tuple(map(_infer_spark_type, columns)),
    )


def open_with_arrow(path: str) -> pa.NativeFile:
    """Open a fully qualified path on an executor, where Python cannot access the Hadoop API."""
    file_system, location = pyarrow.fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return file_system.open_input_file(location)


def _infer_spark_type(column: pq.ColumnSchema) -> str:
    logical_type = json.loads(column.logical_type.to_json())
    match logical_type:
        case {"Type": "Timestamp", "timeUnit": "nanoseconds"}:
            return NANOSECONDS
        case {"Type": "Timestamp", "isAdjustedToUTC": is_adjusted_to_utc}:
            return "timestamp" if is_adjusted_to_utc else "timestamp_ntz"
        case {"Type": "Decimal", "precision": precision, "scale": scale} if (
            precision <= 38
        ):
            return f"decimal({precision}, {scale})"
        case {"Type": "Int", "bitWidth": 64, "isSigned": False}:
            return "decimal(20, 0)"
        case {"Type": "String" | "Enum" | "JSON"}:
            return "string"
        case {"Type": "Date"}:
            return "date"
    return _PHYSICAL_TO_SPARK_TYPES.get(column.physical_type, "binary")


def _read_footers_with_arrow(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    list_type = pa.list_(pa.string())
    schema = pa.schema(
        {
            "path": pa.string(),
            "rows": pa.int64(),
            "names": list_type,
            "types": list_type,
        }
    )
    for batch in batches:
        footers = []
        for path in batch["path"].to_pylist():
            with suppress(pa.ArrowException, OSError):
                with open_with_arrow(path) as file:
                    footer = parse_footer(partial(_read_file_tail, file))
                footers.append({"path": path, **footer._asdict()})
        yield pa.RecordBatch.from_pylist(footers, schema)


def _read_file_tail(file: pa.NativeFile, count: int) -> bytes:
    file.seek(max(file.size() - count, 0))
    return file.read()
