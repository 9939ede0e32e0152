"""Test table merges, replacements and exports. All paths and trips are synthetic."""

import logging

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from tests.compare import collect_sorted_rows
from tests.datasets import make_trip
from zoneflow.jobs.exports import (
    append_with_quarantine,
    export_by_period,
    read_by_period,
)
from zoneflow.jobs.incremental import RouteCounts
from zoneflow.jobs.landing import check_staging_folder, register_valid_files
from zoneflow.operators.cleaning import clean
from zoneflow.operators.periods import best_periods
from zoneflow.plans.zone_ranks import zone_rank_personalized
from zoneflow.schema import CLEANED_SCHEMA
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.snapshot import Snapshot
from zoneflow.sources.storage import Storage
from zoneflow.sources.trip_table import TripTable


def make_trip_batch_df(spark, path, *trips):
    return create_local_dataframe(spark, trips, CLEANED_SCHEMA[:5]).withColumn(
        "file_path", lit(path)
    )


def test_file_merge_is_idempotent(spark, tmp_path):
    first_batch = make_trip_batch_df(spark, "/a", make_trip(1, 2), make_trip(3, 3))
    second_batch = make_trip_batch_df(
        spark, "/b", make_trip(1, 2), make_trip(2, 1), make_trip(None)
    )
    assert RouteCounts(spark, str(tmp_path)).merge(first_batch)
    reopened_counts = RouteCounts(spark, str(tmp_path))
    assert reopened_counts.merge(first_batch.union(second_batch))
    assert not reopened_counts.merge(second_batch)
    assert collect_sorted_rows(reopened_counts.read()) == [
        (0, 1, 2, 1, 2),
        (0, 2, 1, 0, 1),
        (0, 3, 3, 1, 1),
    ]


def test_snapshot_replace_is_atomic_and_prunes_only_its_own_versions(spark, tmp_path):
    schemas = {"a": "id bigint", "b": "id bigint"}
    Snapshot(spark, str(tmp_path), schemas).replace(
        dict.fromkeys(schemas, spark.range(1))
    )
    (preexisting_version,) = tmp_path.glob("version-*")
    snapshot = Snapshot(spark, str(tmp_path), schemas)
    for step in range(3):
        incremented_df = snapshot.read("a").selectExpr("id + 1 AS id")
        snapshot.replace(dict.fromkeys(schemas, incremented_df), step=step)
    assert preexisting_version.exists() and len(list(tmp_path.glob("version-*"))) == 3

    failing_df = spark.range(1).selectExpr("BIGINT(raise_error('crash')) AS id")
    with pytest.raises(SparkRuntimeException):
        snapshot.replace({"a": spark.range(9), "b": failing_df}, step=3)
    assert (collect_sorted_rows(snapshot.read("a")), snapshot.notes()) == (
        [(3,)],
        {"step": 2},
    )


def test_storage_rejects_deleting_paths_it_did_not_create(spark, tmp_path):
    with pytest.raises(KeyError):
        Storage(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_export_replaces_previous_version_and_supports_partition_pruning(
    spark, tmp_path
):
    trips = clean(
        make_trip_batch_df(
            spark,
            "/a",
            make_trip(1, hour=1.0),
            make_trip(2, hour=2.0),
            make_trip(3, hour=99.0),
        )
    )
    for k in (3, 2):
        export_by_period(trips, best_periods(trips, k), str(tmp_path))
    assert collect_sorted_rows(read_by_period(spark, str(tmp_path)), "cluster") == [
        (0,),
        (0,),
        (1,),
    ]
    other_partition_files = list(
        tmp_path.glob("version-2/by_period/cluster=0/*.parquet")
    )
    assert other_partition_files
    for path in other_partition_files:
        path.write_text("fails if it is opened")
    assert collect_sorted_rows(
        read_by_period(spark, str(tmp_path), cluster=1), "pulocationid"
    ) == [(3,)]


def test_export_survives_failed_overwrite_and_can_be_reexported_in_place(
    spark, tmp_path
):
    export_dir = str(tmp_path)
    trips = clean(
        make_trip_batch_df(spark, "/a", make_trip(1, hour=1.0), make_trip(2, hour=99.0))
    )
    export_by_period(trips, best_periods(trips, 1), export_dir)
    exported_df = read_by_period(spark, export_dir)
    two_periods = best_periods(trips, 2)

    failing_df = exported_df.withColumn(
        "dolocationid", raise_error("crash").cast("bigint")
    )
    with pytest.raises(SparkRuntimeException):
        export_by_period(failing_df, two_periods, export_dir)
    assert collect_sorted_rows(
        read_by_period(spark, export_dir), "pulocationid", "cluster"
    ) == [(1, 0), (2, 0)]

    export_by_period(exported_df, two_periods, export_dir)
    assert collect_sorted_rows(
        read_by_period(spark, export_dir), "pulocationid", "cluster"
    ) == [(1, 0), (2, 1)]


def test_every_row_is_either_stored_or_quarantined(spark, tmp_path):
    table = TripTable(spark, f"{tmp_path}/table")
    batch_df = make_trip_batch_df(spark, "/a", make_trip(1), make_trip(2, fare=None))
    quarantined_df = append_with_quarantine(
        batch_df, 1, table, f"{tmp_path}/quarantine"
    )
    assert collect_sorted_rows(table.trips(), "pulocationid") == [(1,)]
    assert collect_sorted_rows(quarantined_df, "pulocationid", "missing_columns") == [
        (2, "base_passenger_fare")
    ]


def test_only_valid_downloads_are_registered(spark, tmp_path, caplog):
    (tmp_path / "staging").mkdir()
    for service, size in (("yellow", 1000), ("green", 999)):
        (tmp_path / "staging" / f"{service}_tripdata_2023-01.parquet").write_bytes(
            b"x" * size
        )
    checked_files = check_staging_folder(spark, f"{tmp_path}/staging", "2023")
    with caplog.at_level(logging.WARNING):
        assert register_valid_files(checked_files, f"{tmp_path}/inbound").count() == 36
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/inbound"), "service"
    ) == [("yellow",)]
    assert "34 expected files are missing" in caplog.text


def test_rejected_profiles_are_reported_with_missing_zones(
    spark, awkward_dir, tmp_path, caplog
):
    report_path = f"{tmp_path}/refusals"
    with caplog.at_level(logging.WARNING):
        zone_rank_personalized(spark, awkward_dir, report_path)
    rejected_profiles = collect_sorted_rows(
        spark.read.parquet(report_path), "profile_id", "status", "missing_zones"
    )
    assert rejected_profiles[:2] == [
        (3, "zero_sum", []),
        (4, "incomplete", [1, 2, 3, 264]),
    ]
    assert f"3 rankings lack usable vectors; see {report_path}" in caplog.text
