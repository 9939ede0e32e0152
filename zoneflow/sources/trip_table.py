"""The cleaned trips table, stored as Parquet with one ``batch_id=N`` partition per batch."""

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from zoneflow.operators.joins import Lookup
from zoneflow.schema import CLEANED_COLUMNS, CLEANED_SCHEMA
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.storage import Storage, literal_path

CATALOG_NAME = "cleaned_table"

_PARTITION_PREFIX = "batch_id="
_METADATA_FILE = "_notes.json"


class TripTable:
    """A table of the seven cleaned columns, the source ``file_path`` and any ``extra_fields``.

    Each batch is written to a hidden staging directory and committed by a rename, so readers never
    see a partial batch. This requires atomic directory renames and a single writer per table.

    A batch can supersede trips that earlier batches loaded from given source files. Superseded rows
    remain in storage, but :meth:`read` filters them out as soon as the new batch is committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, extra_fields: Sequence[StructField] = ()
    ):
        self.spark = spark
        self.folder = path
        self.name: str | None = None
        self._storage = Storage(spark)
        self._stored = StructType(
            [*CLEANED_SCHEMA, StructField("file_path", StringType()), *extra_fields]
        )
        self._schema = StructType([*self._stored, StructField("batch_id", LongType())])
        self._replacements = f"{path}/_replacements"

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, name: str = CATALOG_NAME, path: str | None = None
    ) -> "TripTable":
        """Get or create a table in the session catalog. Batches are visible to SQL once committed.

        A missing table is created with the seven cleaned columns at ``path``, which defaults to a
        warehouse subdirectory. Raises ``ValueError`` if an existing table has no location or is
        not at the given ``path``.
        """
        storage = Storage(spark)
        if not spark.catalog.tableExists(name):
            path = path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
            storage.make_folder(path)
            spark.catalog.createTable(
                name,
                storage.qualified(path),
                "parquet",
                CLEANED_SCHEMA,
                recursiveFileLookup="true",
            )
        table_info = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name}
        ).collect()
        location = next(
            (row.data_type for row in table_info if row.col_name == "Location"), None
        )
        if not location or storage.qualified(location) != storage.qualified(
            path or location
        ):
            raise ValueError(f"{name} is not a table in {path or 'a folder'}")
        table = cls(spark, location)
        table.name = name
        spark.catalog.refreshTable(name)
        return table

    def read(self) -> DataFrame:
        """Read all columns plus ``batch_id``. Batches appended after this call are not included."""
        if not self._storage.exists(self.folder):
            return create_local_dataframe(self.spark, [], self._schema)
        trips = self.spark.read.schema(self._schema).parquet(literal_path(self.folder))
        if not self.has_replacements():
            return trips
        # A replacement manifest is written before its batch commits, so only apply visible batches.
        partitions = {path.rsplit("/", 2)[1] for path in trips.inputFiles()}
        manifests = [
            e.path
            for e in self._storage.entries(self._replacements)
            if e.name in partitions
        ]
        latest_batches = (
            self.spark.read.json(
                [*map(literal_path, manifests)], "file_path string, batch_id bigint"
            )
            .groupBy("file_path")
            .agg(F.max("batch_id").alias("_current"))
        )
        joined = Lookup.materialised(latest_batches).join(trips, ["file_path"], "left")
        return joined.filter("batch_id >= nvl(_current, batch_id)").select(
            *trips.columns
        )

    def trips(self) -> DataFrame:
        """Read the seven cleaned columns, through the catalog where possible."""
        use_catalog = self.name and not self.has_replacements()
        return (self.spark.table(self.name) if use_catalog else self.read()).select(
            *CLEANED_COLUMNS
        )

    def batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read one or more batches as originally written, without listing other partitions."""
        paths = (literal_path(self._batch_folder(batch_id)) for batch_id in batch_ids)
        return self.spark.read.schema(self._stored).parquet(*paths)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._storage.numbers(self.folder, _PARTITION_PREFIX)

    def signature(self) -> str:
        """Return a digest that changes whenever a batch is added, removed or rewritten."""
        entries = (
            entry for entry in self._storage.entries(self.folder) if not entry.is_hidden
        )
        return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()

    def has_replacements(self) -> bool:
        return self._storage.exists(self._replacements)

    def notes(self, batch_id: int) -> dict[str, Any] | None:
        """Return the metadata stored with a batch, or None if the batch does not exist."""
        return self._storage.read_json(
            f"{self._batch_folder(batch_id)}/{_METADATA_FILE}"
        )

    def append(
        self,
        batch_id: int,
        trips: DataFrame,
        replaces: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        """Write a batch and its metadata, creating the table if it does not exist.

        ``replaces`` lists the source file paths whose earlier trips this batch supersedes. Using it
        on a catalog table raises ``ValueError``, because SQL queries would still see those trips.
        Raises ``FileExistsError`` if the batch ID exists: committed rows are never overwritten.
        """
        if replaces and self.name:
            raise ValueError(
                f"files cannot be replaced in the catalog table {self.name}"
            )
        target = self._batch_folder(batch_id)
        if self._storage.exists(target):
            raise FileExistsError(target)
        with self._storage.new_folder(target) as staging_path:
            trips.select(*self._stored.names).to(self._stored).write.parquet(
                staging_path
            )
            self._storage.write_json(f"{staging_path}/{_METADATA_FILE}", metadata)
            manifest_path = f"{self._replacements}/{_PARTITION_PREFIX}{batch_id}"
            # An interrupted run may have left a stale manifest for this ID, listing other files.
            if replaces or self._storage.exists(manifest_path):
                lines = (
                    json.dumps({"file_path": path, "batch_id": batch_id})
                    for path in replaces
                )
                self._storage.write_text(manifest_path, "\n".join(lines))
        if self.name:
            self.spark.catalog.refreshTable(self.name)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/{_PARTITION_PREFIX}{batch_id}"
