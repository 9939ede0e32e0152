"""Ingestion job that loads each eligible raw file into the cleaned table exactly once.

Each batch is committed together with its file manifest and then recorded in the ledger. If the job
stops between these steps, the next run detects the unrecorded batch and backfills the ledger from
the manifest. Recovery needs no reload or rollback.
"""

import logging
import sys
from collections.abc import Callable
from functools import partial
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from zoneflow.operators.admission import MAX_BATCH_BYTES, eligible_files, plan_batches
from zoneflow.scratch import materialise_with_metrics
from zoneflow.session import run_concurrently
from zoneflow.sources.ledger import Ledger
from zoneflow.sources.raw_folder import RawFile, RawReader, list_folder
from zoneflow.sources.storage import Storage
from zoneflow.sources.trip_table import TripTable

PARALLEL_BATCHES = 8

# Bound driver memory on large backlogs: only collect batches that start within this many files.
_PLAN_AHEAD = 50_000

_DELIVERY = ("size_bytes", "modified_millis")

log = logging.getLogger(__name__)


class Loader:
    """Appends pending files to a table in size-capped batches.

    ``list_files`` returns the current file listing, with the schema of ``raw_folder.list_folder``.
    One batch is too small to saturate a large cluster, so ``parallel_batches`` run concurrently.

    A file that is corrupt or missing a required column is recorded in the ledger with the reason
    and does not fail the job. It is retried when its size or modification time changes. A loaded
    file is not read again unless ``replace_republished`` is enabled. In that case, a valid new
    version replaces the file's stored trips, while an invalid one leaves them unchanged.
    """

    def __init__(
        self,
        list_files: Callable[[], DataFrame],
        table: TripTable,
        ledger: Ledger,
        cap_bytes: int = MAX_BATCH_BYTES,
        parallel_batches: int = PARALLEL_BATCHES,
        replace_republished: bool = False,
    ):
        self.table = table
        self.ledger = ledger
        self._list_files = list_files
        self._cap_bytes = cap_bytes
        self._parallel_batches = parallel_batches
        self._replace_republished = replace_republished
        self._reader = RawReader(table.spark)
        self._last_batch_id: int | None = None
        self._planned: list[list[Row]] = []
        self._idle_listing: Row | None = None

    @classmethod
    def for_folders(
        cls,
        spark: SparkSession,
        raw: str,
        table: str | TripTable,
        ledger: str,
        **options: int,
    ) -> "Loader":
        """Create a loader for the ``raw`` directory. The table and ledger need not exist yet.

        Ledger paths without a URI scheme are resolved against the raw directory's file system.
        """
        return cls(
            partial(list_folder, spark, raw),
            TripTable(spark, table) if isinstance(table, str) else table,
            Ledger(spark, ledger, Storage(spark).root_of(raw)),
            **options,
        )

    def load(self, max_batches: int = sys.maxsize) -> list[int]:
        """Load up to ``max_batches`` batches of pending files and return the new batch IDs.

        Batches that are planned but not loaded are kept for the next call.
        """
        last_batch_id = (
            self.recover() if self._last_batch_id is None else self._last_batch_id
        )
        # Clear cached state until all batches are recorded, so a retry after failure runs recovery.
        planned_batches, self._planned, self._last_batch_id = self._planned, [], None
        loaded_ids: list[int] = []
        is_plan_complete = False
        while len(loaded_ids) < max_batches and (
            planned_batches or not is_plan_complete
        ):
            if not planned_batches:
                planned_batches, is_plan_complete = self._plan()
            batch_limit = max_batches - len(loaded_ids)
            loaded_ids += self._load_batches(
                last_batch_id + len(loaded_ids) + 1, planned_batches[:batch_limit]
            )
            planned_batches = planned_batches[batch_limit:]
        self._planned, self._last_batch_id = planned_batches, last_batch_id + len(
            loaded_ids
        )
        return loaded_ids

    def recover(self) -> int:
        """Record committed batches missing from the ledger and return the highest batch ID used."""
        last_batch_id, unrecorded_ids = self.ledger.reconcile(self.table.batch_ids())
        for batch_id in unrecorded_ids:
            if files := (self.table.notes(batch_id) or {}).get("files"):
                log.warning(
                    "batch %d was stored but not entered; entering it now", batch_id
                )
                self.ledger.record(batch_id, files)
        return last_batch_id

    def pending(self, listing: DataFrame) -> DataFrame:
        """Filter a listing to the files to load or retry, adding a ``was_loaded`` flag."""
        if self.ledger.is_empty():
            return eligible_files(listing).withColumn("was_loaded", lit(False))
        load_history = (
            self.ledger.read_qualified()
            .groupBy("file_path")
            .agg(
                expr("bool_or(status = 'loaded') AS was_loaded"),
                F.max(struct("batch_id", *_DELIVERY)).alias("latest"),
            )
        )
        # A null size or modification time in an older ledger entry is treated as unchanged.
        changed_sql = " OR ".join(
            f"{column} != latest.{column}" for column in _DELIVERY
        )
        retryable_sql = "true" if self._replace_republished else "NOT was_loaded"
        return (
            eligible_files(listing)
            .join(load_history, "file_path", "left")
            .filter(f"latest IS NULL OR {retryable_sql} AND ({changed_sql})")
            .selectExpr(*listing.columns, "nvl(was_loaded, false) AS was_loaded")
        )

    def _plan(self) -> tuple[list[list[Row]], bool]:
        """Return the next batches and whether they cover all pending files.

        The ledger is not read if the listing is unchanged since the last idle poll.
        """
        listing = self._list_files()
        if (
            self._idle_listing is not None
            and self._idle_listing == _fingerprint_listing(listing)
        ):
            return [], True
        pending_files, (file_count, total_bytes) = materialise_with_metrics(
            self.pending(listing), "count(*)", "sum(size_bytes)"
        )
        if not file_count:
            self._idle_listing = _fingerprint_listing(listing)
            return [], True
        if total_bytes < self._cap_bytes:
            return [sorted(pending_files.collect())], True
        plan_df = plan_batches(pending_files, self._cap_bytes)
        if file_count > _PLAN_AHEAD:
            lookahead_df = (
                plan_df.select("batch_no").orderBy("batch_no").limit(_PLAN_AHEAD)
            )
            plan_df = plan_df.filter(
                col("batch_no") <= lookahead_df.agg(F.max("batch_no")).first()[0]
            )
        rows = sorted(plan_df.collect())
        batches = [list(batch) for _, batch in groupby(rows, lambda row: row.batch_no)]
        return batches, len(rows) == file_count

    def _load_batches(self, first_batch_id: int, batches: list[list[Row]]) -> list[int]:
        if not batches:
            return []
        rows = [row for batch in batches for row in batch]
        republished_paths = {row.file_path for row in rows if row.was_loaded}
        file_metadata = [
            (r.file_path, r.size_bytes, r.modified_millis, r.location) for r in rows
        ]
        inspected_files = iter(self._reader.inspect(file_metadata))
        numbered_batches = enumerate(batches, first_batch_id)
        files = {
            batch_id: list(islice(inspected_files, len(batch)))
            for batch_id, batch in numbered_batches
        }
        run_concurrently(
            self.table.spark,
            lambda batch_id: self._load_batch(
                batch_id, files[batch_id], republished_paths
            ),
            files,
            self._parallel_batches,
        )
        self.ledger.compact()
        return list(files)

    def _load_batch(
        self, batch_id: int, files: list[RawFile], republished_paths: set[str]
    ) -> None:
        def append_batch(trips: DataFrame, files: list[RawFile]) -> None:
            valid_paths = {file.file_path for file in files if file.status == "loaded"}
            entries = [file.entry() for file in files]
            self.table.append(
                batch_id, trips, sorted(valid_paths & republished_paths), files=entries
            )

        self.ledger.record(
            batch_id,
            [file.entry() for file in self._reader.consume(files, append_batch)],
        )
        log.info("batch %d stored with %d files", batch_id, len(files))


def _fingerprint_listing(listing: DataFrame) -> Row:
    return listing.agg(count("*"), bit_xor(xxhash64("file_path", *_DELIVERY))).first()


def load_report(table: TripTable, ledger: Ledger) -> DataFrame:
    """Return the load status of every file in the ledger or table, using only persisted state.

    ``batch_id``, ``status``, ``missing_column`` and ``raw_rows`` come from the file's latest ledger
    entry. ``ledger_entries`` counts its entries and ``loaded_rows`` counts its rows in the table.
    """
    latest_entry = F.max(struct("batch_id", "status", "missing_column", "raw_rows"))
    row_counts = table.read().groupBy("file_path").agg(count("*").alias("loaded_rows"))
    return (
        ledger.read()
        .groupBy("file_path")
        .agg(latest_entry.alias("latest"), count("*").alias("ledger_entries"))
        .join(row_counts, "file_path", "full")
        .select("file_path", "latest.*", "loaded_rows", "ledger_entries")
        .fillna(0, ["loaded_rows", "ledger_entries"])
    )


def load_raw_folder(
    spark: SparkSession, raw: str, table: str | TripTable, ledger: str, **options: int
) -> TripTable:
    """Load all pending files in the ``raw`` directory, passing ``options`` to :class:`Loader`."""
    loader = Loader.for_folders(spark, raw, table, ledger, **options)
    loader.load()
    return loader.table
