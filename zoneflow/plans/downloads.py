"""Download status queries: which files were fetched and which need a retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from zoneflow.jobs.landing import register_valid_files
from zoneflow.operators.downloads import check_downloads
from zoneflow.scratch import new_scratch_path
from zoneflow.sources.dataset import Dataset


def _land_runs(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    runs = Dataset(spark, data_dir).table("download_runs").filter(condition)
    return register_valid_files(
        check_downloads(runs).drop("started_at"), new_scratch_path(spark, "inbound")
    )


def land_year_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register valid files and return the status of all 36 files in each full-year run."""
    return _land_runs(spark, data_dir, "req_month IS NULL")


def land_month_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register valid files and return the status of all three files in each single-month run."""
    return _land_runs(spark, data_dir, "req_month IS NOT NULL")


def download_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count, success count and latest download status for each file name."""
    return (
        check_downloads(Dataset(spark, data_dir).table("download_runs"))
        .groupBy("file_name")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(status = 'ok') AS ok_attempts"),
            expr("max(struct(started_at, run_id, status)) AS latest"),
        )
        .selectExpr(
            "file_name",
            "attempts",
            "ok_attempts",
            "latest.run_id AS last_run_id",
            "latest.status AS last_status",
        )
    )
