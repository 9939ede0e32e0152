"""An incremental pre-aggregation of the cleaned table with everything the analysis needs.

The analysis only uses a trip's minute of the week and its two zones. There are at most 10080 such
combinations per route, so analysing their counts gives the same results as the full table at a
cost that no longer depends on its size. Pre-aggregating is worthwhile once there are several times
as many trips as combinations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.schema import ROW_WEIGHT_COLUMN
from zoneflow.sources.storage import Storage, literal_path
from zoneflow.sources.trip_table import TripTable

# A summary with this many parts is compacted into a single part on its next refresh.
MAX_PARTS = 8

_GROUP_KEYS = ("pickup_hour_of_week", "pulocationid", "dolocationid")
_SCHEMA = f"pickup_hour_of_week double, pulocationid bigint, dolocationid bigint, {ROW_WEIGHT_COLUMN} long"
_PART_PREFIX = "part-"
_METADATA_FILE = "_notes.json"


class TripSummary:
    """Trip counts for a table, grouped by pickup hour and route.

    Each refresh appends a part with the counts for the new batches, so the same key can appear in
    several parts. The latest part's metadata lists all active parts and the batches they cover.
    """

    def __init__(self, table: TripTable, folder: str, most_parts: int = MAX_PARTS):
        self._table = table
        self._folder = folder
        self._most_parts = most_parts
        self._storage = Storage(table.spark)
        self._own_parts: set[int] = set()

    def covering(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return trip counts for exactly these batches, reading only those not yet aggregated."""
        latest_part = max(self._storage.numbers(self._folder, _PART_PREFIX), default=0)
        metadata = self._storage.read_json(
            f"{self._path(latest_part)}/{_METADATA_FILE}", {}
        )
        parts, processed_ids = metadata.get("parts", []), set(
            metadata.get("batch_ids", [])
        )
        if not processed_ids <= set(batch_ids):
            # A batch was removed from the table, which invalidates the stored counts.
            parts, processed_ids = [], set()
        new_ids = [batch_id for batch_id in batch_ids if batch_id not in processed_ids]
        if not new_ids:
            return self._read(parts)

        trips_df = self._table.batches(new_ids).selectExpr(
            *_GROUP_KEYS, f"1L AS {ROW_WEIGHT_COLUMN}"
        )
        if len(parts) >= self._most_parts:
            trips_df = trips_df.unionByName(self._read(parts))
            parts = []
        parts.append(latest_part + 1)
        with self._storage.new_folder(self._path(latest_part + 1)) as staging_path:
            trips_df.groupBy(*_GROUP_KEYS).agg(
                F.sum(ROW_WEIGHT_COLUMN).alias(ROW_WEIGHT_COLUMN)
            ).write.parquet(staging_path)
            metadata = {"parts": parts, "batch_ids": list(batch_ids)}
            self._storage.write_json(f"{staging_path}/{_METADATA_FILE}", metadata)
        for stale_part in self._own_parts.difference(parts):
            self._storage.discard(self._path(stale_part))
        self._own_parts = self._own_parts.intersection(parts) | {latest_part + 1}
        return self._read(parts)

    def _read(self, parts: Sequence[int]) -> DataFrame:
        paths = (literal_path(self._path(part)) for part in parts)
        return self._table.spark.read.schema(_SCHEMA).parquet(*paths)

    def _path(self, part: int) -> str:
        return f"{self._folder}/{_PART_PREFIX}{part}"
