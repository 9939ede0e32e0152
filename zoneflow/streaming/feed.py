"""Stream incoming files as micro-batches of cleaned trips.

Only file metadata is streamed. Each micro-batch is then read the same way as in the batch loader:
each file uses its own schema and gets a ledger status, and a bad file does not block the others.
"""

import hashlib
import json
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.streaming import StreamingQuery

from zoneflow.operators.admission import MAX_BATCH_BYTES, Cadence
from zoneflow.sources.ledger import Ledger
from zoneflow.sources.raw_folder import RawFile, RawReader
from zoneflow.sources.storage import Storage, literal_path

# By default Spark ignores files that are a week older than the newest, such as a late backfill.
_MAX_FILE_AGE = "36500d"

_FILE_SOURCE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ARRIVAL_SCHEMA = "file_path string, size_bytes bigint, modified_millis bigint"

# Atomically writes the trips for a batch ID. Returns False if the batch was already committed.
BatchWriter = Callable[[DataFrame, int], bool]


@dataclass(frozen=True)
class Feed:
    """A streaming source that monitors a directory for trip files.

    With ``drain``, a job processes the available files and stops; otherwise it polls every
    ``poll_seconds``. A batch is limited to ``cap_bytes`` of new files, but includes at least one.
    Files must be renamed into place atomically, with a name that matches the glob ``pattern``.
    """

    spark: SparkSession
    folder: str
    drain: bool = True
    poll_seconds: float = Cadence.poll_seconds
    cap_bytes: int = MAX_BATCH_BYTES
    pattern: str = "[^.]*.parquet"

    @property
    def glob(self) -> str:
        return f"{literal_path(self.folder)}/{self.pattern}"

    def start(self, write_batch: BatchWriter, output_dir: str) -> StreamingQuery:
        """Start a query that passes cleaned trips, with ``service`` and ``file_path``, to a writer.

        The checkpoint and :func:`stream_ledger` are stored in ``output_dir``. After a crash, the
        last batch is replayed.
        """
        tracker = _ArrivalTracker(self, output_dir, write_batch)
        tracker.announce()
        trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        query = (
            tracker.stream()
            .writeStream.foreachBatch(tracker.take)
            .option("checkpointLocation", f"{output_dir}/_checkpoint")
            .trigger(**({"availableNow": True} if self.drain else trigger))
            .start()
        )
        if not self.drain:
            threading.Thread(
                target=tracker.keep_announcing, args=[query], daemon=True
            ).start()
        return query


def stream_ledger(spark: SparkSession, output_dir: str) -> Ledger:
    """Return the ledger of file statuses for the stream that writes to ``output_dir``."""
    return Ledger(spark, f"{output_dir}/_feed/ledger")


class _ArrivalTracker:
    """Discovers and processes the input files of one streaming query.

    Spark's file source skips empty files, names that start with an underscore and paths it has
    already seen. Each such file gets a small marker file, which the query also streams.
    """

    def __init__(self, feed: Feed, output_dir: str, write_batch: BatchWriter):
        self._feed = feed
        self._write_batch = write_batch
        self._announced = f"{output_dir}/_feed/announced"
        self._ledger = stream_ledger(feed.spark, output_dir)
        self._reader = RawReader(feed.spark)
        self._storage = Storage(feed.spark)
        self._storage.make_folder(self._announced)
        self._turned_down = {
            path: tuple(version) for path, *version in self._ledger.turned_down()
        }
        self._is_first_batch = True

    def stream(self) -> DataFrame:
        spark = self._feed.spark
        # Without the recursive lookup, a path with a character such as '[' would be read twice.
        options = {"maxFileAge": _MAX_FILE_AGE, "recursiveFileLookup": True}
        files = spark.readStream.options(
            **options, maxBytesPerTrigger=self._feed.cap_bytes
        ).load(self._feed.glob, "binaryFile", _FILE_SOURCE_SCHEMA)
        markers = spark.readStream.options(**options).json(
            literal_path(self._announced), _ARRIVAL_SCHEMA
        )
        return markers.union(
            files.select("path", "length", unix_millis("modificationTime"))
        )

    def announce(self) -> None:
        """Write markers for files that Spark skips and for new versions of rejected files."""
        existing_markers = set(self._storage.names(self._announced))
        for file in self._storage.matching(self._feed.glob):
            version = (file.size_bytes, file.modified_millis)
            is_redelivered = self._turned_down.get(file.path, version) != version
            if not file.is_folder and (
                file.is_hidden or not file.size_bytes or is_redelivered
            ):
                line = json.dumps(RawFile(file.path, *version).entry())
                if (
                    name := hashlib.sha256(line.encode()).hexdigest()
                ) not in existing_markers:
                    self._storage.write_text(f"{self._announced}/{name}", line)

    def keep_announcing(self, query: StreamingQuery) -> None:
        """Write markers while the query is active. Stop it on failure to avoid missing files."""
        try:
            while query.isActive:
                self.announce()
                time.sleep(self._feed.poll_seconds)
        finally:
            query.stop()

    def take(self, arrivals: DataFrame, batch_id: int) -> None:
        def write_trips(trips: DataFrame, _files: list[RawFile]) -> None:
            if not self._write_batch(trips, batch_id):
                # Rereading the files is the only way to tell which the committed batch excluded.
                trips.write.save(format="noop", mode="overwrite")

        # Only a run's first batch can be a replay. Skip compaction so its entries stay replaceable.
        if not self._is_first_batch:
            self._ledger.compact()
        self._is_first_batch = False
        pending = {
            row.file_path: (*row, row.file_path)
            for row in self._untried(arrivals, batch_id)
        }
        files = self._reader.consume(
            self._reader.inspect(sorted(pending.values())), write_trips
        )
        self._ledger.record(batch_id, [file.entry() for file in files])
        for file in files:
            if file.status == "loaded":
                self._turned_down.pop(file.file_path, None)
            else:
                self._turned_down[file.file_path] = (
                    file.size_bytes,
                    file.modified_millis,
                )

    def _untried(self, arrivals: DataFrame, batch_id: int) -> list[Row]:
        """Return files no earlier batch loaded, oldest first. Only markers can repeat a path."""
        if self._storage.names(self._announced):
            loaded_files = self._ledger.read().filter(
                f"status = 'loaded' AND batch_id < {batch_id}"
            )
            arrivals = arrivals.join(loaded_files, "file_path", "left_anti")
        return sorted(arrivals.collect(), key=lambda row: row.modified_millis)
