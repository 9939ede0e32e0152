"""End-to-end CLI tests, from raw file ingestion to audited results."""

import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import collect_sorted_rows
from tests.datasets import write_raw_file, make_trip
from zoneflow import cli
from zoneflow.catalogue import QUERIES
from zoneflow.scratch import create_local_dataframe
from zoneflow.sources.dataset import TABLE_SCHEMAS
from zoneflow.sources.result_files import ResultFiles
from zoneflow.sources.trip_table import TripTable
from zoneflow.streaming.periods import StreamingLabels
from zoneflow.streaming.routes import StreamingEdges, StreamingRanks


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@`` to a temp directory with one file in ``raw``."""
    monkeypatch.setattr(cli, "build_session", lambda _master, _settings: spark)
    write_raw_file(
        tmp_path / "raw", "a.parquet", [make_trip(1, 2, 1.0), make_trip(3, 4, 100.0)]
    )
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_run_then_audit(run, capsys):
    run("run @raw @table @ledger @results --method repeatable --weighted")
    run("audit @results")
    assert capsys.readouterr().out.count("\t263\t") == 2


def test_load_into_catalog_then_analyse(spark, run, tmp_path):
    run("load @raw @table @ledger --register command_trips")
    run("analyse command_trips @results --from-catalog --periods 1")
    assert collect_sorted_rows(
        ResultFiles(spark, f"{tmp_path}/results").read_spans()
    ) == [(0, 100.0, 1.0)]
    run("analyse command_trips @results --from-catalog --periods 1 --if-changed")
    assert not (tmp_path / "results" / "earlier").exists()


def test_ranking_options_are_passed_to_analysis(spark, run, tmp_path):
    weights = [(7, "personalization", zone, float(zone == 5)) for zone in range(1, 6)]
    create_local_dataframe(spark, weights, TABLE_SCHEMAS["zone_weights"]).write.parquet(
        f"{tmp_path}/vectors"
    )
    command = (
        "run @raw @table @ledger @results --periods 1 --first-zone 4 --last-zone 5"
    )
    run(f"{command} --damping 0 --vectors @vectors --ranking joins")
    ranks_df = ResultFiles(spark, f"{tmp_path}/results").read_ranks(profile_id=7)
    assert collect_sorted_rows(ranks_df, "zone_id", "rank") == [
        (zone, float(zone == 5)) for zone in range(1, 6)
    ]
    with pytest.raises(SparkRuntimeException, match="in 3 steps"):
        run(
            "analyse @table @results --method seeded --seed 1 --tolerance 0 --max-steps 3"
        )


def test_load_report_is_not_truncated(spark, run, tmp_path, capsys):
    for i in range(60):
        (tmp_path / "raw" / f"{i}.parquet").touch()
    run("load @raw @table @ledger")
    run("load-report @table @ledger")
    assert capsys.readouterr().out.count("unreadable") == 60
    run("load-report @table @ledger --save @report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 61


def test_analyse_if_changed_skips_up_to_date_results(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no cleaned table"):
        run("analyse @table @results")
    run("load @raw @table @ledger")
    run("load-report @table @ledger")
    assert "a.parquet\t1\tloaded" in capsys.readouterr().out
    run("analyse @table @results --incremental")
    published_paths = set(tmp_path.rglob("*.csv"))
    run("analyse @table @results --if-changed")
    assert len(published_paths) == 3 and set(tmp_path.rglob("*.csv")) == published_paths


def test_ledger_import_and_export_round_trip_json_array(run, tmp_path):
    paths = [f"{tmp_path}/raw/a.parquet"]
    (tmp_path / "in.json").write_text(json.dumps(paths))
    run("import-ledger @in.json @ledger")
    run("load @raw @table @ledger")
    run("export-ledger @ledger @out.json")
    assert not (tmp_path / "table").exists()
    assert json.loads((tmp_path / "out.json").read_text()) == paths


def test_stream_load_processes_all_available_files(spark, run, tmp_path):
    run("stream-load @raw @table")
    assert TripTable(spark, f"{tmp_path}/table").trips().count() == 2


def test_streaming_analysis_commands_process_all_available_files(spark, run, tmp_path):
    run("stream-edges @raw @edges")
    run("stream-ranks @raw @ranks")
    run("stream-periods @raw @periods")
    run("stream-labels @raw @periods/periods.json @labels")
    assert StreamingEdges(spark, f"{tmp_path}/edges").read().count() == 2
    assert StreamingRanks(spark, f"{tmp_path}/ranks").read().count() == 2 * 263
    assert collect_sorted_rows(
        StreamingLabels(spark, f"{tmp_path}/labels").totals(), "cluster"
    ) == [(0,), (1,)]


def test_check_download_reports_missing_files(run, capsys):
    run("check-download @raw @inbound --year 2023 --month 01")
    assert capsys.readouterr().out.count("missing") == 3


def test_named_query_result_can_be_saved(spark, run, sample_dir, tmp_path):
    run(f"query week_minute_profile {sample_dir} --save @profile")
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 10080


def test_every_named_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in text] == []
