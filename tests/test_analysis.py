"""Tests for the analysis job, result publishing and load/analysis scheduling."""

import csv
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import collect_sorted_rows
from tests.datasets import write_raw_file, make_trip
from zoneflow.jobs.analysis import AnalysisJob, Recipe, analyse, analyse_table
from zoneflow.jobs.loader import Loader
from zoneflow.jobs.summary import TripSummary
from zoneflow.jobs.turns import load_and_analyse, take_turns
from zoneflow.operators.admission import Cadence
from zoneflow.operators.pagerank import Stop
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.dataset import TABLE_SCHEMAS
from zoneflow.sources.result_files import ResultFiles, ResultFilesError
from zoneflow.sources.storage import Storage
from zoneflow.sources.trip_table import TripTable

SPAN_HEADER = "Cluster,Max Pickup Hour of Week,Min Pickup Hour of Week"


@pytest.fixture
def folders(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("raw", "table", "ledger")]


@pytest.fixture
def loader(spark, folders):
    """Return a loader whose table has one batch, with trips early and late in the week."""
    write_raw_file(
        folders[0],
        "first.parquet",
        [make_trip(1, 2, 1.0), make_trip(2, 3, 2.5), make_trip(4, 264, 160.0)],
    )
    loader = Loader.for_folders(spark, *folders, cap_bytes=1)
    loader.load()
    return loader


def periods(k, **options):
    return Recipe(periods=k, **options)


def read_published_csvs(results_dir):
    """Return the lines of each currently published CSV file, keyed by relative path."""
    files = (results_dir / "current").rglob("*.csv")
    return {
        str(f.relative_to(results_dir / "current")): f.read_text().splitlines()
        for f in files
    }


def test_run_replaces_previous_results_only_on_success(spark, loader, tmp_path):
    results_dir = tmp_path / "results [1]"
    run = partial(analyse_table, spark, loader.table.folder, str(results_dir))
    run(periods(2))
    previous_csvs = read_published_csvs(results_dir)
    assert previous_csvs["timespanRange.csv"] == [
        SPAN_HEADER,
        "0,2.5,1.0",
        "1,160.0,160.0",
    ]
    header, *ranks = csv.reader(previous_csvs["pagerank_cluster_1.csv"])
    assert header == ["Key", "Value"]
    assert [int(zone) for zone, _ in ranks] == list(range(1, 265))
    assert sum(float(rank) for _, rank in ranks) == pytest.approx(1)

    (results_dir / "notes.txt").write_text("not ours")
    with pytest.raises(SparkRuntimeException, match="not converged"):
        run(periods(1, stop=Stop(max_steps=1)))
    assert read_published_csvs(results_dir) == previous_csvs

    run(periods(1))
    assert set(read_published_csvs(results_dir)) == {
        "timespanRange.csv",
        "pagerank_cluster_0.csv",
    }
    assert (results_dir / "notes.txt").exists()


@pytest.mark.parametrize("step", ["cluster_0.csv", "periods.json", "set-1", "current"])
def test_crash_during_publish_preserves_previous_results(
    loader, tmp_path, monkeypatch, step
):
    job = AnalysisJob(loader.table, f"{tmp_path}/results", periods(2))
    job.run()
    previous_audit = collect_sorted_rows(job.files.audit())
    original_rename = Storage.rename

    def failing_rename(storage, source, target):
        if target.endswith(step):
            raise OSError("crash")
        original_rename(storage, source, target)

    job = AnalysisJob(loader.table, f"{tmp_path}/results", periods(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Storage, "rename", failing_rename)
        job.run()
    assert collect_sorted_rows(job.files.audit()) == previous_audit
    job.refresh()
    assert read_published_csvs(tmp_path / "results")["timespanRange.csv"] == [
        SPAN_HEADER,
        "0,160.0,1.0",
    ]


def test_refresh_reruns_when_config_or_batches_change(spark, loader, tmp_path):
    def did_refresh(table=loader.table, **options):
        return (
            AnalysisJob(table, f"{tmp_path}/results", Recipe(**options)).refresh()
            is not None
        )

    def make_vectors_df(weight):
        return create_local_dataframe(
            spark, [(1, "nstart", 1, weight)], TABLE_SCHEMAS["zone_weights"]
        )

    other_table = TripTable(spark, f"{tmp_path}/other")
    other_table.append(2, loader.table.read())
    assert (
        did_refresh(periods=2) and did_refresh(periods=3) and not did_refresh(periods=3)
    )
    assert did_refresh(other_table, periods=3)
    assert did_refresh(vectors=make_vectors_df(1.0)) and not did_refresh(
        vectors=make_vectors_df(1.0)
    )
    assert did_refresh(vectors=make_vectors_df(2.0))


def test_every_profile_ranking_is_published_or_recorded_as_rejected(
    spark, loader, tmp_path, caplog
):
    weights = [(0, "personalization", zone, float(zone == 2)) for zone in (1, 2, 3)]
    weights += [(profile, "nstart", 1, None) for profile in range(1, 151)]
    vectors_df = create_local_dataframe(spark, weights, TABLE_SCHEMAS["zone_weights"])
    config = periods(2, zones=range(1, 4), damping=0.0, vectors=vectors_df)
    job = AnalysisJob(loader.table, f"{tmp_path}/results", config)
    job.run()
    files = read_published_csvs(tmp_path / "results")
    assert set(files) == {"timespanRange.csv", "profile_0/pagerank_cluster_0.csv"}
    assert collect_sorted_rows(job.files.read_ranks(profile_id=0)) == [
        (1, 0.0, 0),
        (2, 1.0, 0),
        (3, 0.0, 0),
    ]
    rejections = collect_sorted_rows(spark.read.parquet(job.files.refusals_path()))
    assert len(rejections) == 301
    assert rejections[:2] == [
        (0, 1, "personalization", "incomplete", [4, 264]),
        (1, 0, "nstart", "incomplete", [1, 2, 3]),
    ]
    assert "301 rankings" in caplog.text and job.files.refusals_path() in caplog.text


def test_small_size_cap_splits_load_and_triggers_analysis_after_ten_batches(
    spark, folders, tmp_path
):
    for zone in range(12):
        write_raw_file(
            folders[0], f"{zone:02}.parquet", [make_trip(zone, hour=float(zone))]
        )
    files = load_and_analyse(
        spark, *folders, f"{tmp_path}/results", periods(1), cap_bytes=1
    )
    assert collect_sorted_rows(files.read_spans()) == [(0, 11.0, 0.0)]
    (archived_spans_path,) = tmp_path.glob("results/earlier/*/timespanRange.csv")
    assert archived_spans_path.read_text().splitlines() == [SPAN_HEADER, "0,9.0,0.0"]


def test_summary_writes_only_new_counts_until_compaction(spark, loader, tmp_path):
    summary = TripSummary(loader.table, f"{tmp_path}/summary", most_parts=2)
    part_row_counts = []
    for batch_id in (1, 2, 3):
        counts_df = summary.covering(range(1, batch_id + 1))
        part_row_counts.append(
            spark.read.parquet(f"{tmp_path}/summary/part-{batch_id}").count()
        )
        loader.table.append(
            batch_id + 1, loader.table.batches([1]).filter("pulocationid = 1")
        )
    assert part_row_counts == [3, 1, 3]
    assert collect_sorted_rows(counts_df) == [
        (1.0, 1, 2, 3),
        (2.5, 2, 3, 1),
        (160.0, 4, 264, 1),
    ]


def test_analysing_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        analyse_table(spark, f"{tmp_path}/mistyped", f"{tmp_path}/results")


def test_refresh_runs_only_for_new_batches_across_restarts(loader, folders, tmp_path):
    new_job = partial(AnalysisJob, loader.table, f"{tmp_path}/results", periods(1))
    assert new_job().refresh().model.periods[0].trips == 3
    assert new_job().refresh() is None
    write_raw_file(folders[0], "second.parquet", [make_trip()])
    loader.load()
    assert new_job().refresh().model.periods[0].trips == 4
    assert new_job().status()["last_batch_id"] == 2


def test_refresh_retries_interrupted_analysis_without_new_batches(
    loader, tmp_path, monkeypatch
):
    job = AnalysisJob(loader.table, f"{tmp_path}/results", periods(1))
    job.run()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(ResultFiles, "replace", Mock(side_effect=OSError("crash")))
        job.run()
    assert job.status()["state"] == "running"
    assert job.refresh() is not None


def test_incremental_job_does_not_reread_batches(loader, folders, tmp_path):
    config = periods(2, weighted=True)
    new_job = partial(
        AnalysisJob, loader.table, f"{tmp_path}/results", config, incremental=True
    )
    first_result = new_job().run()
    write_raw_file(
        folders[0],
        "second.parquet",
        [make_trip(1, 2, 1.0), make_trip(1, 2, 1.0), make_trip(1, 3, 9.0)],
    )
    loader.load()
    full_result = analyse(loader.table.trips(), config)
    for part_file in tmp_path.glob("table/batch_id=1/*.parquet"):
        part_file.write_text("fails if it is opened")
    second_result = new_job().run()
    assert (second_result.model, collect_sorted_rows(second_result.ranks)) == (
        full_result.model,
        collect_sorted_rows(full_result.ranks),
    )
    assert first_result.model != second_result.model


def test_summary_excludes_removed_batches(loader, folders, tmp_path):
    write_raw_file(folders[0], "second.parquet", [make_trip(7, 8, 9.0)] * 2)
    loader.load()
    summary = TripSummary(loader.table, f"{tmp_path}/summary")
    assert summary.covering([1, 2]).count() == 4
    assert collect_sorted_rows(summary.covering([2])) == [(9.0, 7, 8, 2)]


def test_restart_runs_missed_analysis(spark, loader, folders, tmp_path):
    files = load_and_analyse(spark, *folders, f"{tmp_path}/results", periods(1))
    assert collect_sorted_rows(files.read_spans()) == [(0, 160.0, 1.0)]
    assert loader.table.batch_ids() == [1]


def test_analysis_triggers_on_batch_count_or_idle_timeout(loader, folders, tmp_path):
    for name in "abc":
        write_raw_file(folders[0], f"{name}.parquet", [make_trip()])
    events = []

    def fake_wait(seconds):
        events.append(seconds)
        if len(events) == 2:
            write_raw_file(folders[0], "late.parquet", [make_trip()])
        return len(events) > 5

    job = AnalysisJob(loader.table, f"{tmp_path}/results", periods(1))
    for run in take_turns(loader, job, Cadence(batches=3, idle_seconds=20), fake_wait):
        events.append((run.reason, run.batches, run.analysis.model.periods[0].trips))
    assert events == [("batches", 3, 5), 10, 10, 10, ("idle", 2, 7), 10]


# Synthetic result files, deliberately malformed.
@pytest.mark.parametrize(
    ("spans", "ranks", "complaint"),
    [
        ("Cluster,Min,Max\n0,2,1", "Key,Value\n1,1.0", "header"),
        (f"{SPAN_HEADER}\n0,2,1", "key,value\n1,1.0", "header"),
        (
            f"{SPAN_HEADER}\n0,2,1",
            "Key,Value\n1,0.5\n1,0.5",
            "cluster 0 has a repeated zone",
        ),
        (f"{SPAN_HEADER}\n0,2,1", "Key,Value\n1,", "cluster 0 has an empty field"),
        (f"{SPAN_HEADER}\n0,2,1\n1,4,3", "Key,Value\n1,1.0", "cluster 1 has no ranks"),
        (SPAN_HEADER, "Key,Value\n1,1.0", "cluster 0 has no span"),
    ],
)
def test_audit_detects_malformed_result_files(spark, tmp_path, spans, ranks, complaint):
    (tmp_path / "current").mkdir()
    for name, text in (("timespanRange.csv", spans), ("pagerank_cluster_0.csv", ranks)):
        (tmp_path / "current" / name).write_text(text)
    with pytest.raises(ResultFilesError, match=complaint):
        ResultFiles(spark, str(tmp_path)).audit()
