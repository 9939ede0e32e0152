"""List, validate and read raw trip files in the landing folder.

A *file* is a direct child of the folder: a single Parquet file or a folder of part files.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from zoneflow.operators.cleaning import clean, harmonise
from zoneflow.operators.joins import Lookup, fixed_row_bytes
from zoneflow.schema import REQUIRED_COLUMN_SPECS, REQUIRED_COLUMNS, SERVICE_SCHEMAS
from zoneflow.scratch import create_local_dataframe, new_scratch_path
from zoneflow.session import rebind_to_session, clone_session
from zoneflow.sources.footers import NANOSECONDS, Footer, read_footers
from zoneflow.sources.pages import suspect_paths
from zoneflow.sources.storage import (
    FileEntry,
    Storage,
    encode_path_as_uri,
    literal_path,
)

LISTING_SCHEMA = (
    "file_path string, size_bytes bigint, modified_millis bigint, location string"
)

_PATHS_PER_TASK = 100
_SPARK_ERRORS = (Py4JJavaError, PySparkException)
_LEDGER_FIELDS = (
    "file_path",
    "size_bytes",
    "modified_millis",
    "status",
    "missing_column",
    "raw_rows",
)

# Substrings of Spark and Parquet errors for pages that were fetched but could not be decoded.
_DECODING_ERRORS = (
    "ParquetDecodingException",
    "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
    "PARQUET_TYPE_ILLEGAL",
    "can not read class",
    "values in column chunk",
    "could not decode the dictionary",
    "could not decompress",
    "could not read page",
    "IllegalArgumentException",
    "IndexOutOfBoundsException",
    "NegativeArraySizeException",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawFile:
    """Metadata and load status of a listed file.

    ``status`` is ``loaded`` if the file is readable, ``refused`` if no alias of ``missing_column``
    is present, and ``unreadable`` if it is not complete, valid Parquet. ``parts`` pairs each
    physical file with its footer.
    """

    file_path: str
    size_bytes: int
    modified_millis: int | None
    status: str = "unreadable"
    raw_rows: int | None = None
    missing_column: str | None = None
    parts: tuple[tuple[str, Footer], ...] = ()

    def entry(self) -> dict:
        """Return the ledger entry for this file."""
        return {name: getattr(self, name) for name in _LEDGER_FIELDS}


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one :data:`LISTING_SCHEMA` row per file, with the path to read in ``location``.

    File contents are not read. Unlike Spark's own listing, this includes empty files and names
    starting with ``.`` or ``_``. A missing folder is treated as empty.
    """
    storage = Storage(spark)
    entries = storage.entries(folder)
    parts_by_path = {entry.path: [entry] for entry in entries if not entry.is_folder}
    parts_by_path |= _list_part_files(
        storage, (entry.path for entry in entries if entry.is_folder)
    )
    rows = (
        (
            path,
            sum(p.size_bytes for p in parts),
            max(p.modified_millis for p in parts),
            path,
        )
        for path, parts in parts_by_path.items()
        if parts
    )
    return create_local_dataframe(spark, rows, LISTING_SCHEMA)


def _list_part_files(
    storage: Storage, locations: Iterable[str]
) -> dict[str, list[FileEntry]]:
    parts_by_location: dict[str, list[FileEntry]] = {
        location: [] for location in locations
    }
    for part in storage.data_files(*parts_by_location):
        base_path = part.path
        while base_path and base_path not in parts_by_location:
            base_path = base_path.rpartition("/")[0]
        parts_by_location[base_path].append(part)
    return parts_by_location


class RawReader:
    """Reads each file with its own schema, using one scan per distinct schema."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._storage = Storage(spark)

    def inspect(self, listing_rows: Sequence[tuple]) -> list[RawFile]:
        """Read and validate the footers of listed files. A file without a location has no rows."""
        parts = _list_part_files(
            self._storage, filter(None, (location for *_, location in listing_rows))
        )
        footers = read_footers(
            self._spark, [part.path for group in parts.values() for part in group]
        )
        return [
            _judge(
                RawFile(*metadata),
                [(p.path, footers[p.path]) for p in parts.get(location, ())],
            )
            for *metadata, location in listing_rows
        ]

    def consume(
        self,
        files: Sequence[RawFile],
        write_batch: Callable[[DataFrame, list[RawFile]], None],
    ) -> list[RawFile]:
        """Read, clean and write the trips, and return the files with their final status.

        ``write_batch`` receives the cleaned trips, including ``service`` and ``file_path``, and the
        file list. A file with corrupt pages is marked ``unreadable`` and the write is retried
        without it, so a failed call must leave no partial output. All other errors propagate.

        The first corrupt file triggers a single scan for any others, to avoid retrying the whole
        batch for each one. A batch without corrupt files is read only once.
        """
        files, corruption_scan_done = list(files), False
        with ExitStack() as exit_stack:
            paths = {
                path: self._visible(path, exit_stack)
                for file in files
                for path, _ in file.parts
            }
            while True:
                try:
                    write_batch(clean(self._scan(files, paths)), files)
                    break
                except _SPARK_ERRORS as error:
                    corrupt_file = _is_decoding_error(error) and self._culprit(
                        error, files, paths
                    )
                    if not corrupt_file:
                        raise
                    files = _mark_unreadable(files, {corrupt_file})
                if not corruption_scan_done:
                    files = _mark_unreadable(files, self._further_damaged(files, paths))
                    corruption_scan_done = True
        for file in files:
            if file.status == "refused":
                log.warning(
                    "%s is refused: it has no %s", file.file_path, file.missing_column
                )
            elif file.status == "unreadable":
                log.warning("%s cannot be read as Parquet", file.file_path)
        return files

    def _culprit(
        self, error: Exception, files: Sequence[RawFile], paths: dict[str, str]
    ) -> RawFile | None:
        """Return the file that caused a decoding error, or None if each decodes on its own."""
        message = str(error).replace(":///", ":/")
        candidates = [file for file in files if file.parts]
        for file in candidates:
            if any(
                f"file {encode_path_as_uri(paths[path])}. " in message
                for path, _ in file.parts
            ):
                return file
        # Fall back to bisection. Spark decodes dictionary IDs lazily, outside the file reader, so
        # those errors do not include a file path.
        while len(candidates) > 1:
            half = candidates[: len(candidates) // 2]
            candidates = candidates[len(half) :] if self._decodes(half, paths) else half
        return None if self._decodes(candidates, paths) else candidates[0]

    def _decodes(self, files: Sequence[RawFile], paths: dict[str, str]) -> bool:
        return _is_decodable(self._scan(files, paths))

    def _further_damaged(
        self, files: Sequence[RawFile], paths: dict[str, str]
    ) -> set[RawFile]:
        """Find files that would fail the next write, flagged by Arrow and confirmed by Spark."""
        flagged_paths = suspect_paths(
            self._spark, [part for file in files for part in file.parts]
        )
        candidates = [
            file
            for file in files
            if any(path in flagged_paths for path, _ in file.parts)
        ]
        corrupt_files = {
            file
            for file in candidates
            if not _is_decodable(clean(self._scan([file], paths)))
        }
        # Corruption in rows skipped by cleaning only counts if _culprit hits it, so defer to it.
        unconfirmed = [file for file in candidates if file not in corrupt_files]
        return (
            corrupt_files
            if not unconfirmed or self._decodes(unconfirmed, paths)
            else set()
        )

    def _visible(self, path: str, exit_stack: ExitStack) -> str:
        """Return a readable path, using a temporary copy for ``_``-prefixed files Spark ignores."""
        if not path.rpartition("/")[2].startswith("_"):
            return path
        temp_dir = exit_stack.enter_context(
            self._storage.draft_beside(new_scratch_path(self._spark, "raw"))
        )
        self._storage.copy(path, f"{temp_dir}/copy")
        return self._storage.qualified(f"{temp_dir}/copy")

    def _scan(self, files: Sequence[RawFile], paths: dict[str, str]) -> DataFrame:
        paths_by_schema = defaultdict(list)
        lookup_rows = []
        for file in files:
            for path, footer in file.parts:
                paths_by_schema[footer.names, footer.types].append(
                    literal_path(paths[path])
                )
                lookup_rows.append((encode_path_as_uri(paths[path]), file.file_path))
        if not lookup_rows:
            empty_df = create_local_dataframe(
                self._spark, [], "service string, file_path string"
            )
            return harmonise(empty_df, empty_df.columns)
        scans = (
            self._scan_layout(*schema, group)
            for schema, group in paths_by_schema.items()
        )
        lookup_df = create_local_dataframe(
            self._spark, lookup_rows, "uri string, file_path string"
        )
        size_bytes = len(lookup_rows) * fixed_row_bytes(lookup_df) + len(
            str(lookup_rows).encode()
        )
        trips_df = Lookup(lookup_df, size_bytes).join(
            reduce(DataFrame.unionByName, scans), ["uri"], "left"
        )
        return trips_df.drop("uri")

    def _scan_layout(self, names: tuple, types: tuple, paths: list[str]) -> DataFrame:
        extra_columns = [
            f"'{_infer_service(names)}' AS service",
            "_metadata.file_path AS uri",
        ]
        schema = ", ".join(map(" ".join, zip(names, types))).replace(
            NANOSECONDS, "bigint"
        )
        timestamp_casts = {
            n: _nanos_to_timestamp(n)
            for n, dtype in zip(names, types)
            if dtype == NANOSECONDS
        }
        if not timestamp_casts and len(paths) <= _PATHS_PER_TASK:
            return harmonise(
                self._spark.read.schema(schema).parquet(*paths), extra_columns
            )
        spark_conf = {
            "spark.sql.legacy.parquet.nanosAsLong": "true",
            # By default Spark would start one task per path just to look up its size.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                len(paths) // _PATHS_PER_TASK + 1
            ),
        }
        raw_df = (
            clone_session(self._spark, spark_conf).read.schema(schema).parquet(*paths)
        )
        return rebind_to_session(
            harmonise(raw_df.withColumns(timestamp_casts), extra_columns), self._spark
        )


def _judge(file: RawFile, parts: list[tuple[str, Footer]]) -> RawFile:
    footers = [footer for _, footer in parts]
    if any(footer.rows is None for footer in footers):
        return file
    file = replace(file, raw_rows=sum(footer.rows for footer in footers))
    for footer in footers:
        column_names = {name.lower() for name in footer.names}
        for spec in REQUIRED_COLUMN_SPECS:
            if column_names.isdisjoint(spec.aliases):
                return replace(file, status="refused", missing_column=spec.name)
    return replace(file, status="loaded", parts=tuple(parts))


def _mark_unreadable(
    files: Sequence[RawFile], corrupt_files: set[RawFile]
) -> list[RawFile]:
    return [
        replace(f, status="unreadable", parts=()) if f in corrupt_files else f
        for f in files
    ]


def _is_decodable(df: DataFrame) -> bool:
    try:
        df.write.save(format="noop", mode="overwrite")
    except _SPARK_ERRORS as error:
        if _is_decoding_error(error):
            return False
        raise
    return True


def _is_decoding_error(error: Exception) -> bool:
    return any(map(str(error).__contains__, _DECODING_ERRORS))


def _infer_service(source_columns: Sequence[str]) -> str:
    """Infer the service from the pickup timestamp column name, which is unique to each service."""
    pickup_index = REQUIRED_COLUMNS.index("pickup_datetime")
    service_by_column = {
        schema.names[pickup_index]: service
        for service, schema in SERVICE_SCHEMAS.items()
    }
    return service_by_column[source_columns[pickup_index].lower()]


def _nanos_to_timestamp(column: str) -> Column:
    micros = f"({column} - pmod({column}, 1000)) DIV 1000"
    return expr(
        f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
