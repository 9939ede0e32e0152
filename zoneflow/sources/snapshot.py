"""Versioned Parquet tables that can be safely replaced with data derived from their own contents."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.storage import Storage, literal_path

# Retain the current version, plus the previous one for in-flight reads.
_RETAINED_VERSIONS = 2

_VERSION_PREFIX = "version-"
_METADATA_FILE = "_notes.json"


class Snapshot:
    """A set of tables, defined by name and schema, that are replaced together atomically.

    Spark cannot overwrite a table while reading it, and a crash during an overwrite would lose
    data. Each version is therefore written to its own numbered folder, and the highest number is
    current. An instance prunes only the versions it wrote. Every table is partitioned by the
    ``partition_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schemas = schemas
        self._partition_by = list(partition_by)
        self._storage = Storage(spark)
        self._own_versions: list[str] = []

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or an empty dict if no version exists."""
        return self._storage.read_json(
            f"{self._path(self._current())}/{_METADATA_FILE}", {}
        )

    def read(self, table_name: str) -> DataFrame:
        """Return a table from the current version, or an empty DataFrame if no version exists."""
        version = self._current()
        if version == 0:
            return create_local_dataframe(self._spark, [], self._schemas[table_name])
        path = literal_path(f"{self._path(version)}/{table_name}")
        return self._spark.read.schema(self._schemas[table_name]).parquet(path)

    def replace(self, tables: Mapping[str, DataFrame], **metadata: Any) -> None:
        """Write all tables and metadata as a new version, then commit it atomically."""
        target_dir = self._path(self._current() + 1)
        with self._storage.new_folder(target_dir) as staging_dir:
            for name in self._schemas:
                tables[name].write.parquet(
                    f"{staging_dir}/{name}", partitionBy=self._partition_by
                )
            self._storage.write_json(f"{staging_dir}/{_METADATA_FILE}", metadata)
        self._own_versions.append(target_dir)
        if len(self._own_versions) > _RETAINED_VERSIONS:
            self._storage.discard(self._own_versions.pop(0))

    def _current(self) -> int:
        return max(self._storage.numbers(self._folder, _VERSION_PREFIX), default=0)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{_VERSION_PREFIX}{version}"
