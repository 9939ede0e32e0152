"""Test streaming jobs with restarts, batch replays and late-arriving files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_rows
from tests.datasets import write_raw_file, write_schema_drift_files, make_trip
from zoneflow.functions.filenames import file_name
from zoneflow.jobs.loader import load_raw_folder
from zoneflow.operators.admission import Cadence
from zoneflow.operators.periods import repeatable_periods
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.model_file import write_model
from zoneflow.sources.snapshot import Snapshot
from zoneflow.sources.trip_table import TripTable
from zoneflow.streaming.feed import Feed, stream_ledger
from zoneflow.streaming.ingest import start_ingest
from zoneflow.streaming.periods import StreamingLabels, StreamingPeriods
from zoneflow.streaming.routes import StreamingEdges, StreamingRanks


@pytest.fixture
def feed(spark, tmp_path):
    write_raw_file(
        tmp_path / "raw",
        "a [1].parquet",
        [make_trip(1, 2, 1.0), make_trip(None)],
        "yellow",
    )
    write_raw_file(tmp_path / "raw", "b.parquet", [make_trip(1, 2, 3.0)], "green")
    for ignored_name in (".hidden.parquet", "c.parquet.tmp"):
        write_raw_file(tmp_path / "raw", ignored_name, [make_trip(9)])
    return Feed(spark, f"{tmp_path}/raw")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def delete_checkpoint_commits(output_dir):
    for commit_file in output_dir.rglob("_checkpoint/commits/*"):
        commit_file.unlink()


def run_with_simulated_crash(feed, output_dir, start_query):
    """Drain the feed, delete the checkpoint commits to simulate a crash, then drain it again.

    A late-arriving file with a very old modification time is added before the restart.
    """
    start_query(feed).awaitTermination()
    delete_checkpoint_commits(output_dir)
    late_file = write_raw_file(
        feed.folder,
        "late.parquet",
        [make_trip(1, 2, 2.0), make_trip(5, 5, 100.0)],
        "fhvhv",
    )
    os.utime(late_file, (0, 0))
    start_query(feed).awaitTermination()


def wait_for(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_trips_are_appended_exactly_once(spark, feed, output):
    table = TripTable(spark, str(output))
    run_with_simulated_crash(feed, output, lambda feed: start_ingest(feed, table))
    stored_rows = collect_sorted_rows(table.read(), "batch_id", "pickup_hour_of_week")
    assert stored_rows == [(0, 1.0), (0, 3.0), (1, 2.0), (1, 100.0)]


def test_batches_from_another_writer_are_not_treated_as_replays(
    spark, feed, output, tmp_path
):
    table = load_raw_folder(spark, feed.folder, str(output), f"{tmp_path}/ledger")
    with pytest.raises(StreamingQueryException, match="another writer"):
        start_ingest(replace(feed, cap_bytes=1), table).awaitTermination()


def test_streaming_and_batch_loaders_produce_same_rows_and_statuses(
    spark, output, tmp_path
):
    raw_dir = tmp_path / "drifting"
    ledger_path = f"{tmp_path}/ledger"
    expected = sorted(write_schema_drift_files(raw_dir).items())
    batch_table = load_raw_folder(spark, str(raw_dir), f"{tmp_path}/table", ledger_path)
    stream_table = TripTable(spark, str(output))
    for _ in ("first run", "replay"):
        start_ingest(Feed(spark, str(raw_dir)), stream_table).awaitTermination()
        assert collect_sorted_rows(
            stream_table.read().drop("batch_id")
        ) == collect_sorted_rows(batch_table.read().drop("batch_id"))
        ledger_entries = stream_ledger(spark, str(output)).read()
        assert (
            collect_sorted_rows(ledger_entries, file_name("file_path"), "status")
            == expected
        )
        delete_checkpoint_commits(output)


def test_files_skipped_by_file_source_still_trigger_a_batch(
    spark, feed, output, tmp_path
):
    (tmp_path / "raw" / "empty.parquet").touch()
    # Simulate an HTML error page saved with a Parquet extension.
    (tmp_path / "raw" / "page.parquet").write_text("<html>Access denied</html>")
    table = TripTable(spark, str(output))
    start_ingest(feed, table).awaitTermination()
    for zone, name in enumerate(["_late", "page", "empty", "_late", "page"], start=5):
        write_raw_file(feed.folder, f"{name}.parquet", [make_trip(zone)])
        start_ingest(feed, table).awaitTermination()
    assert collect_sorted_rows(table.trips(), "pulocationid") == [
        (1,),
        (1,),
        (5,),
        (6,),
        (7,),
    ]


def test_edges_are_counted_exactly_once(spark, feed, output):
    run_with_simulated_crash(
        feed, output, lambda feed: StreamingEdges(spark, str(output)).start(feed)
    )
    assert collect_sorted_rows(StreamingEdges(spark, str(output)).read()) == [
        (0, 1, 2, 3, make_trip(hour=3.0)[3]),
        (4, 5, 5, 1, make_trip(hour=100.0)[3]),
    ]


def test_labels_and_totals_are_written_exactly_once(spark, feed, output, tmp_path):
    model_path = f"{tmp_path}/weekdays.json"
    empty_trips = create_local_dataframe(spark, [], "pickup_hour_of_week double")
    write_model(spark, model_path, repeatable_periods(empty_trips))
    run_with_simulated_crash(
        feed,
        output,
        lambda feed: StreamingLabels(spark, str(output)).start(feed, model_path),
    )
    labels = StreamingLabels(spark, str(output))
    expected = [
        (0, "fhvhv", 2.0),
        (0, "green", 3.0),
        (0, "yellow", 1.0),
        (4, "fhvhv", 100.0),
    ]
    assert (
        collect_sorted_rows(
            labels.table.read(), "cluster", "service", "pickup_hour_of_week"
        )
        == expected
    )
    assert collect_sorted_rows(labels.totals()) == [
        (*group, 1, hour, hour) for *group, hour in expected
    ]


def test_online_model_processes_each_trip_exactly_once(spark, feed, output):
    run_with_simulated_crash(
        feed, output, lambda feed: StreamingPeriods(spark, str(output), k=2).start(feed)
    )
    periods = StreamingPeriods(spark, str(output)).model().periods
    assert [(period.centre, period.trips) for period in periods] == [
        (2.0, 3),
        (100.0, 1),
    ]


def test_ranks_are_published_at_batch_interval_and_on_completion(
    spark, feed, output, monkeypatch
):
    published_batch_counts = []
    original_replace = Snapshot.replace

    def record_and_replace(snapshot, tables, **metadata):
        if "ranks" in tables:
            published_batch_counts.append(metadata["batches"])
        original_replace(snapshot, tables, **metadata)

    monkeypatch.setattr(Snapshot, "replace", record_and_replace)
    write_raw_file(feed.folder, "d.parquet", [make_trip()])
    for _ in range(2):
        StreamingRanks(spark, str(output), Cadence(batches=2)).run(
            replace(feed, cap_bytes=1)
        )
    assert published_batch_counts == [2, 3]


def test_polling_feed_publishes_ranks_after_idle_timeout(spark, feed, output):
    ranks = StreamingRanks(spark, str(output), Cadence(idle_seconds=1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ranks.run, replace(feed, drain=False, poll_seconds=0.5))
        try:
            wait_for(lambda: future.done() or ranks.batches() == 1)
            write_raw_file(feed.folder, "_friday.parquet", [make_trip(hour=100.0)])
            wait_for(lambda: future.done() or ranks.batches() == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert collect_sorted_rows(ranks.read().select("weekday").distinct()) == [
        (0,),
        (4,),
    ]
