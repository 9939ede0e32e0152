"""Loader tests against files on disk. File names and corrupt contents are synthetic."""

import json
import os
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.datasets import (
    TRIP_SCHEMAS,
    MONDAY,
    write_corrupt_row_group,
    write_raw_file,
    write_schema_drift_files,
    make_trip,
    write_parquet,
)
from zoneflow.functions.filenames import file_name
from zoneflow.jobs import loader as loader_module
from zoneflow.jobs.landing import check_staging_folder
from zoneflow.jobs.loader import Loader, load_raw_folder, load_report
from zoneflow.schema import CLEANED_SCHEMA
from zoneflow.scratch import create_local_dataframe
from zoneflow.session import clone_session
from zoneflow.sources.ledger import Ledger, PathManifest
from zoneflow.sources.storage import Storage
from zoneflow.sources.trip_table import TripTable


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw [x]"


@pytest.fixture
def new_loader(spark, tmp_path, raw):
    """Return a factory for loaders that start from persisted state only."""
    folders = (str(raw), f"{tmp_path}/table", f"{tmp_path}/ledger")
    return lambda **options: Loader.for_folders(spark, *folders, **options)


def read_loaded_zones(loader):
    return collect_sorted_rows(
        loader.table.read(), file_name("file_path"), "pulocationid"
    )


def test_all_source_schemas_load_into_one_table_idempotently(spark, tmp_path, raw):
    write_raw_file(
        raw, "a.parquet", [make_trip(1), make_trip(1), make_trip(None)], "yellow"
    )
    write_raw_file(raw, "b.parquet", [make_trip(2)], "green")
    write_raw_file(raw, "c.parquet", [make_trip(3)], "fhvhv")
    legacy_row = (4.9, "2", "1e1", "2023-03-06 12:00:00", "2023-03-06T12:10:00", MONDAY)
    write_raw_file(raw, "d.parquet", [legacy_row], "legacy")
    write_raw_file(raw, "no rows.parquet", [])
    for ignored_name in (".hidden.parquet", "e.parquet.tmp", "f.PARQUET"):
        write_raw_file(raw, ignored_name, [make_trip(9)])
    write_raw_file(raw / "archive", "g.parquet", [make_trip(9)])
    for _ in range(2):
        table = load_raw_folder(
            spark, str(raw), f"{tmp_path}/table", f"{tmp_path}/ledger"
        )
        assert collect_sorted_rows(table.trips()) == [
            (*make_trip(z), 12.0, 12 + 10 / 60) for z in (1, 1, 2, 3, 4)
        ]
    assert table.trips().schema == CLEANED_SCHEMA
    assert table.batch_ids() == [1]


def test_source_path_is_tracked_for_special_characters_and_multipart_files(
    new_loader, raw
):
    names = [
        "a (1).parquet",
        "a [1].parquet",
        "a%20+{b}*.parquet",
        "übersicht #?^\xa0.parquet",
    ]
    for zone, name in enumerate(names):
        write_raw_file(raw, name, [make_trip(zone)])
    write_raw_file(raw / "parts.parquet", "part-0", [make_trip(7)], "yellow")
    write_raw_file(raw / "parts.parquet" / "day=2", "part-1", [make_trip(8)], "fhvhv")
    (raw / "parts.parquet" / "_SUCCESS").write_text("done")
    loader = new_loader()
    loader.load()
    expected = [*zip(names, range(4)), ("parts.parquet", 7), ("parts.parquet", 8)]
    assert read_loaded_zones(loader) == sorted(expected)


def test_batches_respect_size_cap_and_have_sequential_ids(new_loader, raw, monkeypatch):
    monkeypatch.setattr(loader_module, "_PLAN_AHEAD", 1)
    file_sizes = [
        write_raw_file(raw, f"{zone}.parquet", [make_trip(zone)]).stat().st_size
        for zone in range(5)
    ]
    loader = new_loader(cap_bytes=3 * min(file_sizes))
    assert loader.load(max_batches=1) == [1]
    assert loader.load() == [2, 3]
    loaded_rows = collect_sorted_rows(loader.table.read(), "batch_id", "pulocationid")
    assert loaded_rows == [(1, 0), (1, 1), (2, 2), (2, 3), (3, 4)]


def test_bad_files_are_recorded_with_reason_and_retried_once_replaced(new_loader, raw):
    write_raw_file(raw, "good.parquet", [make_trip(1)])
    write_raw_file(raw, "no fare.parquet", [make_trip(2.0, 2.0)], "fhv")
    (raw / "page.parquet").write_text("<html>Access denied</html>")
    valid_bytes = write_raw_file(raw, "cut.parquet", [make_trip(3)]).read_bytes()
    (raw / "cut.parquet").write_bytes(valid_bytes[:-20])
    duplicate_column_schema = [*TRIP_SCHEMAS["yellow"], ("pulocationid", pa.int64())]
    write_parquet(raw / "twice.parquet", duplicate_column_schema, [(*make_trip(5), 6)])
    loader = new_loader()
    assert loader.load() == [1]
    assert collect_sorted_rows(
        loader.ledger.read(), file_name("file_path"), "status", "missing_column"
    ) == [
        ("cut.parquet", "unreadable", None),
        ("good.parquet", "loaded", None),
        ("no fare.parquet", "refused", "base_passenger_fare"),
        ("page.parquet", "unreadable", None),
        ("twice.parquet", "unreadable", None),
    ]
    assert loader.load() == []
    (raw / "cut.parquet").write_bytes(valid_bytes)
    write_raw_file(raw, "good.parquet", [make_trip(zone) for zone in range(50)])
    assert loader.load() == [2]
    assert read_loaded_zones(loader) == [("cut.parquet", 3), ("good.parquet", 1)]
    report_df = load_report(loader.table, loader.ledger)
    report_rows = collect_sorted_rows(
        report_df, file_name("file_path"), "status", "loaded_rows", "ledger_entries"
    )
    assert report_rows[:3] == [
        ("cut.parquet", "loaded", 1, 2),
        ("good.parquet", "loaded", 1, 1),
        ("no fare.parquet", "refused", 0, 1),
    ]


@pytest.mark.parametrize("same_process", [False, True])
@pytest.mark.parametrize(
    "failing_step",
    [(Storage, "rename"), (Ledger, "record")],
    ids=["before append", "after append"],
)
def test_crash_recovery_loads_each_file_exactly_once(
    new_loader, raw, monkeypatch, failing_step, same_process
):
    for zone in (1, 2):
        write_raw_file(raw, f"{zone}.parquet", [make_trip(zone)])
    loader = new_loader(cap_bytes=1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(*failing_step, Mock(side_effect=OSError("crash")))
        loader.load()
    write_raw_file(raw, "0.parquet", [make_trip(0)])
    loader = loader if same_process else new_loader()
    loader.load()
    assert read_loaded_zones(loader) == [(f"{zone}.parquet", zone) for zone in range(3)]
    ledger_rows = collect_sorted_rows(loader.ledger.read(), "file_path", "batch_id")
    assert ledger_rows == collect_sorted_rows(
        loader.table.read(), "file_path", "batch_id"
    )


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_files_in_imported_ledger_are_skipped(spark, new_loader, raw, scheme):
    old_path = write_raw_file(raw, "old.parquet", [make_trip(1)])
    write_raw_file(raw, "new.parquet", [make_trip(2)])
    loader = new_loader()
    entries = [
        (f"{scheme}{old_path}", None, None),
        ("/gone", 20, MONDAY.replace(microsecond=7)),
    ]
    schema = "file_path string, batch_id bigint, processed_at timestamp_ntz"
    loader.ledger.adopt(create_local_dataframe(spark, entries, schema))
    assert loader.load() == [21]
    assert read_loaded_zones(loader) == [("new.parquet", 2)]
    ledger_rows = collect_sorted_rows(
        loader.ledger.read(), "file_path", "batch_id", "processed_at"
    )
    assert set(entries) < set(ledger_rows)


def test_load_handles_missing_directories(new_loader):
    loader = new_loader()
    assert loader.load() == []
    assert loader.table.trips().isEmpty()


def test_catalog_table_reflects_loaded_batches(spark, tmp_path, raw):
    for zone in (1, 2):
        write_raw_file(raw, f"{zone}.parquet", [make_trip(zone)])
    table = TripTable.in_catalog(spark, "registered_trips")
    loader = Loader.for_folders(
        spark, str(raw), table, f"{tmp_path}/ledger", cap_bytes=1
    )
    snapshots = [
        collect_sorted_rows(spark.sql("SELECT pulocationid FROM registered_trips"))
    ]
    while loader.load(max_batches=1):
        snapshots.append(
            collect_sorted_rows(spark.sql("SELECT pulocationid FROM registered_trips"))
        )
    assert snapshots == [[], [(1,)], [(1,), (2,)]]
    assert spark.table("registered_trips").schema == CLEANED_SCHEMA
    assert TripTable.in_catalog(spark, "registered_trips").batch_ids() == [1, 2]
    with pytest.raises(ValueError, match="not a table in"):
        TripTable.in_catalog(spark, "registered_trips", f"{tmp_path}/elsewhere")


def read_file_statuses(ledger):
    return dict(collect_sorted_rows(ledger.read(), file_name("file_path"), "status"))


def test_invalid_files_do_not_block_valid_files(new_loader, raw):
    expected = write_schema_drift_files(raw)
    loader = new_loader()
    assert (loader.load(), new_loader().load()) == ([1], [])
    assert read_file_statuses(loader.ledger) == expected
    assert collect_sorted_rows(loader.table.trips()) == [
        (*make_trip(zone, fare=7.0 if zone == 3 else 10.0), 12.0, 12 + 10 / 60)
        for zone in range(1, 6)
    ]


def test_load_supports_hadoop_only_filesystem(spark, tmp_path):
    expected = write_schema_drift_files(tmp_path / "raw")
    viewfs_session = clone_session(
        spark, {"fs.viewfs.mounttable.depot.link./in": tmp_path.as_uri()}
    )
    folders = (f"viewfs://depot/in/{name}" for name in ("raw", "table", "ledger"))
    loader = Loader.for_folders(viewfs_session, *folders)
    loader.load()
    assert read_file_statuses(loader.ledger) == expected


def test_repaired_file_with_same_size_is_loaded_once(new_loader, raw):
    raw.mkdir()
    valid_bytes = write_corrupt_row_group(raw / "a.parquet", [make_trip(1)] * 40)
    os.utime(raw / "a.parquet", (0, 0))
    assert (new_loader().load(), new_loader().load()) == ([1], [])
    (raw / "a.parquet").write_bytes(valid_bytes)
    assert (new_loader().load(), new_loader().load()) == ([2], [])
    assert read_loaded_zones(new_loader()) == [("a.parquet", 1)] * 40


def corrupt_last_codes(path, at):
    pq.write_table(pq.read_table(path), path, compression="none")
    column_chunk = pq.read_metadata(path).row_group(0).column(at)
    content = bytearray(path.read_bytes())
    # Synthetic corruption: give the last values out-of-range dictionary indices.
    end_offset = (
        column_chunk.dictionary_page_offset + column_chunk.total_compressed_size
    )
    content[end_offset - 3 : end_offset] = b"\xff" * 3
    path.write_bytes(content)


def write_corrupt_fares_file(raw, name):
    """Write a corrupt file whose Spark read error does not include the file path."""
    corrupt_last_codes(
        write_raw_file(raw, name, [make_trip(1, fare=n % 5.0) for n in range(400)]),
        at=2,
    )


def test_corrupt_file_is_identified_when_error_omits_path(new_loader, raw):
    for zone in range(3):
        write_raw_file(raw, f"{zone}.parquet", [make_trip(zone)])
    path = write_raw_file(
        raw, "1 damaged.parquet", [make_trip(zone % 5) for zone in range(400)]
    )
    corrupt_last_codes(path, at=0)
    loader = new_loader()
    loader.load()
    assert read_loaded_zones(loader) == [(f"{zone}.parquet", zone) for zone in range(3)]
    assert read_file_statuses(loader.ledger)[path.name] == "unreadable"


def test_multiple_corrupt_files_cause_one_write_retry_and_lose_no_valid_rows(
    new_loader, raw
):
    write_raw_file(
        raw,
        "repeats.parquet",
        [make_trip(1), make_trip(1), make_trip(None), make_trip(2, fare=float("nan"))],
    )
    write_raw_file(raw, "nulls.parquet", [make_trip(None)], "green")
    write_raw_file(raw, "no rows.parquet", [])
    valid_file_statuses = dict.fromkeys((path.name for path in raw.iterdir()), "loaded")
    # Inject synthetic corruption.
    (raw / "empty.parquet").touch()
    write_raw_file(raw / "parts.parquet", "part-0", [make_trip(3)])
    for name in (
        "a.parquet",
        "_b.parquet",
        "c [1] %20.parquet",
        "parts.parquet/part-1",
    ):
        write_corrupt_row_group(raw / name, [make_trip(4)] * 40)
    for name in ("d.parquet", "e.parquet"):
        write_corrupt_fares_file(raw, name)
    loader = new_loader()
    loader.table.append = Mock(wraps=loader.table.append)
    assert loader.load() == [1]
    assert (
        read_file_statuses(loader.ledger)
        == {path.name: "unreadable" for path in raw.iterdir()} | valid_file_statuses
    )
    assert read_loaded_zones(loader) == [("repeats.parquet", 1)] * 2
    assert loader.table.append.call_count == 2


def test_page_scan_runs_only_after_read_failure_and_spark_confirms_corruption(
    new_loader, raw, monkeypatch
):
    mock_suspect_paths = Mock(side_effect=lambda _, parts: {path for path, _ in parts})
    monkeypatch.setattr("zoneflow.sources.raw_folder.suspect_paths", mock_suspect_paths)
    write_raw_file(raw, "a.parquet", [make_trip(1)])
    loader = new_loader()
    assert (loader.load(), mock_suspect_paths.call_count) == ([1], 0)
    write_raw_file(raw, "b.parquet", [make_trip(2)])
    # Inject synthetic corruption.
    write_corrupt_row_group(raw / "c.parquet", [make_trip(3)] * 40)
    assert (loader.load(), mock_suspect_paths.call_count) == ([2], 1)
    assert read_loaded_zones(loader) == [("a.parquet", 1), ("b.parquet", 2)]


@pytest.mark.parametrize(
    ("unknown_fares", "status"), [(False, "loaded"), (True, "unreadable")]
)
def test_corruption_in_filtered_rows_is_detected_only_when_isolating_other_corruption(
    new_loader, raw, unknown_fares, status
):
    raw.mkdir()
    # Inject synthetic corruption.
    write_corrupt_row_group(
        raw / "a.parquet", [make_trip(1)] * 20 + [make_trip(1, fare=None)] * 20
    )
    write_corrupt_row_group(raw / "b.parquet", [make_trip(2)] * 40)
    if unknown_fares:
        write_corrupt_fares_file(raw, "c.parquet")
    loader = new_loader()
    loader.load()
    assert read_file_statuses(loader.ledger)["a.parquet"] == status
    assert read_loaded_zones(loader) == (
        [("a.parquet", 1)] * 20 if status == "loaded" else []
    )


def test_unavailable_file_fails_job_and_is_not_marked_unreadable(
    new_loader, raw, monkeypatch
):
    path = write_raw_file(raw, "a.parquet", [make_trip(1)])
    original_append = TripTable.append

    def append_with_missing_file(*args, **kwargs):
        path.rename(raw / "away")
        original_append(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="FILE_NOT_EXIST"
    ):
        patch.setattr(TripTable, "append", append_with_missing_file)
        new_loader().load()
    assert new_loader().ledger.is_empty()


def test_empty_download_is_reported_as_rejected_not_missing(spark, tmp_path):
    (tmp_path / "green_tripdata_2023-01.parquet").touch()
    report_df = check_staging_folder(spark, str(tmp_path), "2023", "01")
    assert ("green", "rejected") in collect_sorted_rows(report_df, "service", "status")


def test_republished_file_replaces_its_trips_unless_corrupt(new_loader, raw):
    for name in "abc":
        os.utime(
            write_raw_file(raw, f"{name}.parquet", [make_trip(1), make_trip(1)]), (0, 0)
        )
    new_loader().load()
    write_raw_file(raw, "a.parquet", [make_trip(2)])
    write_raw_file(raw, "b.parquet", [])
    (raw / "c.parquet").write_text("<html>Access denied</html>")
    assert new_loader().load() == []
    loader = new_loader(replace_republished=True, cap_bytes=1)
    assert (loader.load(), loader.load()) == ([2, 3, 4], [])
    assert read_loaded_zones(loader) == [
        ("a.parquet", 2),
        ("c.parquet", 1),
        ("c.parquet", 1),
    ]


@pytest.mark.parametrize(
    ("step", "zone"), [("batch_id=2", 1), ("batch-00000002.json", 2)]
)
def test_file_replacement_is_atomic_on_crash(new_loader, raw, monkeypatch, step, zone):
    os.utime(write_raw_file(raw, "b.parquet", [make_trip(1)]), (0, 0))
    new_loader().load()
    write_raw_file(raw, "b.parquet", [make_trip(2)])
    original_rename = Storage.rename

    def failing_rename(storage, source, target):
        if target.endswith(step) and "_replacements" not in target:
            raise OSError("crash")
        original_rename(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Storage, "rename", failing_rename)
        new_loader(replace_republished=True).load()
    assert read_loaded_zones(new_loader()) == [("b.parquet", zone)]
    write_raw_file(raw, "a.parquet", [make_trip(9)])
    new_loader().load()
    assert read_loaded_zones(new_loader()) == [("a.parquet", 9), ("b.parquet", zone)]
    new_loader(replace_republished=True).load()
    assert read_loaded_zones(new_loader()) == [("a.parquet", 9), ("b.parquet", 2)]


def test_idle_poll_does_not_read_ledger_or_table(new_loader, raw, monkeypatch):
    write_raw_file(raw, "a.parquet", [make_trip(1)])
    loader = new_loader()
    assert (loader.load(), loader.load()) == ([1], [])
    with monkeypatch.context() as patch:
        patch.setattr(Ledger, "read", Mock(side_effect=AssertionError))
        patch.setattr(TripTable, "batch_ids", Mock(side_effect=AssertionError))
        assert loader.load() == []
    write_raw_file(raw, "b.parquet", [make_trip(2)])
    assert loader.load() == [2]


def test_ledger_compaction_preserves_entries_and_reduces_file_count(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    for batch_id in range(1, 11):
        ledger.record(batch_id, [{"file_path": f"/{batch_id}"}])
        ledger.compact(most_batch_files=3)
    entries_df = Ledger(spark, f"{tmp_path}/ledger").read()
    assert collect_sorted_rows(entries_df, "batch_id", "file_path") == [
        (n, f"/{n}") for n in range(1, 11)
    ]
    assert len(entries_df.inputFiles()) == 2


@pytest.mark.parametrize("indent", [None, 4])
def test_manifest_accepts_any_indentation_and_rejects_truncated_json(
    spark, tmp_path, indent
):
    path = tmp_path / "paths.json"
    file_paths = ["/a],", "[b"]
    path.write_text(json.dumps(file_paths, indent=indent))
    assert collect_sorted_rows(PathManifest(spark, str(path)).read()) == list(
        zip(file_paths)
    )
    path.write_text(path.read_text()[:-1])
    with pytest.raises(ValueError, match="whole"):
        PathManifest(spark, str(path)).read()


def test_manifest_merge_writes_single_deduplicated_json_array(spark, tmp_path):
    path = tmp_path / "paths.json"
    file_paths = ['/a "b"\n', "/ü", "", "/z"]
    manifest = PathManifest(spark, str(path))
    manifest.merge(manifest.read())
    assert json.loads(path.read_text()) == []
    for batch in (file_paths[:2], file_paths[1:], file_paths[1:]):
        manifest.merge(create_local_dataframe(spark, zip(batch), "file_path string"))
    assert json.loads(path.read_text(encoding="utf-8")) == sorted(file_paths)
    assert collect_sorted_rows(manifest.read()) == sorted(zip(file_paths))
    assert [entry for entry in tmp_path.iterdir() if entry.suffix != ".crc"] == [path]
