"""Track which raw files the loader has processed."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    btrim,
    concat,
    explode,
    expr,
    from_json,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
)

from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.storage import Storage, literal_path

LEDGER_SCHEMA = (
    "file_path string, size_bytes bigint, modified_millis bigint, batch_id bigint, "
    "processed_at timestamp_ntz, status string, missing_column string, raw_rows bigint"
)

# Number of per-batch files that triggers ledger compaction.
MAX_BATCH_FILES = 200

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_BATCH_PREFIX = "batch-"
_GENERATION_PREFIX = "generation-"


class Ledger:
    """An append-only JSON Lines log with one entry per attempt to load a file.

    Only ``file_path`` is required; ``status`` defaults to ``loaded``. Paths without a scheme are
    resolved against ``root``, such as ``hdfs://host``.

    Each batch adds a small file. Compaction rewrites all entries into a few large files in a new
    generation under ``_compacted``, which serves all subsequent reads and appends.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str = ""):
        self._spark = spark
        self._folder = folder
        self._root = root
        self._storage = Storage(spark)
        self._own_generations: list[str] = []

    def is_empty(self) -> bool:
        """Return True if the ledger has never been written to."""
        return not self._storage.exists(self._folder)

    def read(self) -> DataFrame:
        """Read all entries (empty if the ledger does not exist). Malformed entries fail the job."""
        if self.is_empty():
            return create_local_dataframe(self._spark, [], LEDGER_SCHEMA)
        reader = self._spark.read.options(
            mode="FAILFAST", timestampNTZFormat=_TIME_FORMAT
        )
        entries_df = reader.json(literal_path(self._generation()), LEDGER_SCHEMA)
        return entries_df.fillna({"status": "loaded"})

    def read_qualified(self) -> DataFrame:
        """Read all entries, qualifying their paths to match those in a file listing."""
        path = regexp_replace("file_path", r"\A([a-z]+):///", "$1:/")
        qualified = when(path.startswith("/"), concat(lit(self._root), path)).otherwise(
            path
        )
        return (
            self.read().withColumn("file_path", qualified)
            if self._root
            else self.read()
        )

    def turned_down(self) -> list[Row]:
        """Return the path and last recorded size and modification time of files never loaded."""
        if self.is_empty():
            return []
        latest = max_by(struct("size_bytes", "modified_millis"), "batch_id").alias(
            "latest"
        )
        ever_loaded = expr("bool_or(status = 'loaded') AS loaded")
        files_df = self.read().groupBy("file_path").agg(latest, ever_loaded)
        return files_df.filter("NOT loaded").select("file_path", "latest.*").collect()

    def reconcile(self, stored_ids: Sequence[int]) -> tuple[int, list[int]]:
        """Return the highest recorded or stored batch ID, and stored IDs with no ledger entries."""
        if self.is_empty():
            return max(stored_ids, default=0), list(stored_ids)
        recorded_df = (
            self.read().selectExpr("batch_id", "true AS is_entered").distinct()
        )
        stored_df = create_local_dataframe(
            self._spark, zip(stored_ids), "batch_id bigint"
        )
        joined_df = recorded_df.join(stored_df, "batch_id", "full")
        missing_ids_expr = (
            "sort_array(collect_list(batch_id) FILTER (WHERE is_entered IS NULL))"
        )
        return tuple(
            joined_df.selectExpr("nvl(max(batch_id), 0)", missing_ids_expr).first()
        )

    def record(self, batch_id: int, files: Sequence[dict]) -> None:
        """Atomically append one batch's entries with the current UTC timestamp."""
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")
        entries = (
            {**file, "batch_id": batch_id, "processed_at": now} for file in files
        )
        json_lines = "".join(f"{json.dumps(entry)}\n" for entry in entries)
        self._storage.write_text(
            f"{self._generation()}/{_BATCH_PREFIX}{batch_id:08}.json", json_lines
        )

    def adopt(self, entries_df: DataFrame) -> None:
        """Import entries from another ledger so that its files are not loaded again."""
        writer = entries_df.write.option("timestampNTZFormat", _TIME_FORMAT)
        writer.json(self._generation(), mode="append")

    def compact(self, most_batch_files: int = MAX_BATCH_FILES) -> None:
        """Compact into a new generation once there are at least ``most_batch_files`` batch files.

        Must not run while a batch is in progress.
        """
        file_names = self._storage.names(self._generation())
        if (
            sum(name.startswith(_BATCH_PREFIX) for name in file_names)
            < most_batch_files
        ):
            return
        with self._storage.new_folder(
            target_dir := self._generation(ahead=1)
        ) as staging_dir:
            writer = (
                self.read()
                .hint("rebalance")
                .write.option("timestampNTZFormat", _TIME_FORMAT)
            )
            writer.json(staging_dir, compression="gzip")
        # Retain the previous generation for in-flight reads.
        self._own_generations.append(target_dir)
        if len(self._own_generations) > 2:
            self._storage.discard(self._own_generations.pop(0))

    def _generation(self, ahead: int = 0) -> str:
        compacted_dir = f"{self._folder}/_compacted"
        generation = (
            max(self._storage.numbers(compacted_dir, _GENERATION_PREFIX), default=0)
            + ahead
        )
        return (
            f"{compacted_dir}/{_GENERATION_PREFIX}{generation}"
            if generation
            else self._folder
        )


class PathManifest:
    """A minimal ledger stored as a single JSON array of paths, for exchange with other tools."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._storage = Storage(spark)

    def read(self) -> DataFrame:
        """Return one ``file_path`` row per element, or no rows if the manifest does not exist."""
        if not self._storage.exists(self._path):
            return create_local_dataframe(self._spark, [], "file_path string")
        if not self._storage.read_tail(self._path, 1024).rstrip().endswith(b"]"):
            raise ValueError(f"{self._path} does not hold a whole JSON array")
        # JSON strings cannot span lines, so each line can be parsed as a separate array.
        elements = btrim("value", lit("[], \t"))
        json_array = concat(lit("["), elements, lit("]"))
        paths = from_json(json_array, "array<string>", {"mode": "FAILFAST"})
        lines_df = self._spark.read.text(literal_path(self._path))
        return lines_df.select(explode(paths).alias("file_path"))

    def merge(self, files_df: DataFrame) -> None:
        """Merge ``files_df.file_path`` into the manifest and rewrite it, deduplicated and sorted."""
        elements_df = (
            self.read()
            .unionByName(files_df.select("file_path"))
            .distinct()
            .selectExpr("to_json(array(file_path)) AS json", "file_path")
            .selectExpr(
                "1 AS part", "file_path", "substr(json, 2, length(json) - 2) AS text"
            )
        )
        brackets_df = create_local_dataframe(
            self._spark, [(0, "", "["), (2, "", "]")], elements_df.schema
        )
        # The format requires a single file. Stream it line by line rather than hold it in memory.
        lines_df = (
            elements_df.unionByName(brackets_df)
            .repartition(1)
            .sortWithinPartitions("part", "file_path")
            .selectExpr(
                "IF(monotonically_increasing_id() > 1 AND part = 1, ',', '') || text"
            )
        )
        with self._storage.draft_beside(self._path) as staging_dir:
            lines_df.write.text(staging_dir, compression="none")
            (part_file,) = self._storage.data_files(staging_dir)
            self._storage.publish(part_file.path, self._path)
