"""Test file selection, batch planning and analysis triggers."""

import random
import re
from datetime import timedelta

import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import MONDAY
from zoneflow.operators.admission import (
    Cadence,
    replay_analysis_triggers,
    select_first_batch,
    pending_files,
    plan_batches,
)
from zoneflow.scratch import create_local_dataframe
from zoneflow.session import clone_session


@pytest.mark.parametrize(
    "batches",
    [
        [[400, 500], [200]],
        pytest.param([[400], [600]], id="reaching the cap does not fit"),
        pytest.param([[400], [700, 10]], id="no file jumps ahead"),
        pytest.param([[1200], [0, 10], [1000]], id="a file beyond the cap goes alone"),
        [],
    ],
)
def test_batches_respect_size_limit(spark, batches):
    expected = [
        (batch_no, file_no, size)
        for batch_no, sizes in enumerate(batches, start=1)
        for file_no, size in enumerate(sizes, start=1)
    ]
    listing = [
        (f"/raw/{position}", size) for position, (*_, size) in enumerate(expected)
    ]
    files_df = create_local_dataframe(
        spark, reversed(listing), "file_path string, size_bytes bigint"
    )
    assert (
        collect_sorted_rows(
            plan_batches(files_df, 1000), "batch_no", "file_no", "size_bytes"
        )
        == expected
    )


def test_pending_files_excludes_hidden_non_parquet_and_processed_files(spark):
    paths = ["/.d/a.parquet", "/d/b.parquet", "/d/B.parquet"]
    paths += ["/d/.c.parquet", "/d/e.PARQUET", "/d/f"]
    listing_df = create_local_dataframe(spark, zip(paths), "file_path string")
    ledger_df = create_local_dataframe(
        spark, [("/d/b.parquet",)] * 2, "file_path string"
    )
    assert collect_sorted_rows(pending_files(listing_df, ledger_df)) == [
        ("/.d/a.parquet",),
        ("/d/B.parquet",),
    ]


@pytest.fixture
def many_ranges(spark):
    """Return a session with AQE coalescing off, so small tables span multiple range partitions."""
    return clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def test_batches_span_range_partitions_without_python_udfs(many_ranges, capsys):
    rng = random.Random(3)
    sizes = [rng.randrange(40) for _ in range(50)] + [0] * 100
    sizes += [rng.choice([0, 50, 100, rng.randrange(150)]) for _ in range(49)]
    expected = []
    batch_no = 1
    file_no = 0
    batch_bytes = 0
    for position, size in enumerate(sizes):
        if batch_bytes + size >= 100:
            batch_no = batch_no + 1
            file_no = 0
            batch_bytes = 0
        file_no = file_no + 1
        batch_bytes = batch_bytes + size
        expected.append((f"/{position:03}", size, batch_no, file_no))
    listing = (row[:2] for row in expected)
    files_df = create_local_dataframe(
        many_ranges, listing, "file_path string, size_bytes bigint"
    )
    plan_df = plan_batches(files_df, 100)
    assert collect_sorted_rows(plan_df) == expected
    assert collect_sorted_rows(select_first_batch(files_df, 100)) == [
        row[:2] for row in expected if row[2] == 1
    ]
    plan_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_plan_batches_scales_to_one_million_files(many_ranges):
    files_df = many_ranges.range(1_000_000).selectExpr(
        "format_string('/%07d', id) AS file_path", "3L AS size_bytes", "id"
    )
    plan_df = plan_batches(files_df, cap_bytes=3 * 125_001)
    expected_condition = "batch_no = id DIV 125000 + 1 AND file_no = id % 125000 + 1"
    assert collect_sorted_rows(
        plan_df.selectExpr("count(*)", f"every({expected_condition})")
    ) == [(1_000_000, True)]


def test_analysis_triggers_span_range_partitions(many_ranges):
    timestamps = [MONDAY + timedelta(seconds=n + 100 * (n >= 25)) for n in range(40)]
    ledger_df = create_local_dataframe(
        many_ranges, enumerate(timestamps), "batch_id long, processed_at timestamp_ntz"
    )
    runs = collect_sorted_rows(
        replay_analysis_triggers(ledger_df), "run_no", "last_batch_id", "batches"
    )
    assert runs == [(1, 9, 10), (2, 19, 10), (3, 24, 5), (4, 34, 10), (5, 39, 5)]


def test_analysis_triggers_on_batch_count_or_idle_timeout(spark):
    def timestamp_at(seconds):
        return MONDAY + timedelta(seconds=seconds)

    entries = [
        (1, timestamp_at(0)),
        (1, timestamp_at(1)),
        (2, timestamp_at(30.9)),
        (3, timestamp_at(31)),
        (4, timestamp_at(61)),
    ]
    entries += [(None, timestamp_at(62)), (5, None)]
    ledger_df = create_local_dataframe(
        spark, entries, "batch_id bigint, processed_at timestamp_ntz"
    )
    assert collect_sorted_rows(
        replay_analysis_triggers(ledger_df, Cadence(batches=2, idle_seconds=30))
    ) == [
        (1, 2, 2, "batches", timestamp_at(30.9)),
        (2, 3, 1, "idle", timestamp_at(61)),
        (3, 4, 1, "idle", timestamp_at(91)),
    ]


def test_analysis_trigger_rejects_zero_batches():
    with pytest.raises(ValueError):
        Cadence(batches=0)
