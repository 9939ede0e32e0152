"""Streaming ingestion into the cleaned trips table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zoneflow.sources.storage import Storage
from zoneflow.sources.trip_table import TripTable
from zoneflow.streaming.feed import Feed


def append_once(table: TripTable, trips: DataFrame, batch_id: int) -> bool:
    """Append a micro-batch idempotently. Return False if this query has already committed it.

    Raises ``FileExistsError`` if another writer used the same batch ID, since skipping the batch
    would lose trips. This can happen if the checkpoint was lost or the batch loader wrote the table.
    """
    query_id = Storage(table.spark).read_json(f"{table.folder}/_checkpoint/metadata")[
        "id"
    ]
    batch_metadata = table.notes(batch_id)
    if batch_metadata is None:
        table.append(batch_id, trips, stream=query_id)
    elif batch_metadata.get("stream") != query_id:
        raise FileExistsError(
            f"batch {batch_id} of {table.folder} comes from another writer"
        )
    return batch_metadata is None


def start_ingest(feed: Feed, table: TripTable) -> StreamingQuery:
    """Append the feed's trips to a table, creating it if absent, exactly once across restarts."""
    return feed.start(partial(append_once, table), table.folder)
