"""Validate staged downloads and register them for loading."""

import logging

from pyspark.sql import DataFrame, SparkSession

from zoneflow.functions.filenames import download_status, file_name
from zoneflow.operators.downloads import expected_files
from zoneflow.scratch import create_local_dataframe, materialise
from zoneflow.sources.raw_folder import list_folder

log = logging.getLogger(__name__)


def check_staging_folder(
    spark: SparkSession, staging_dir: str, year: str, month: str | None = None
) -> DataFrame:
    """Return the ``status`` of each file expected in ``staging_dir`` for a month or a full year."""
    request_df = create_local_dataframe(
        spark, [(year, month)], "req_year string, req_month string"
    )
    staged_files = list_folder(spark, staging_dir).withColumn(
        "file_name", file_name("file_path")
    )
    return (
        expected_files(request_df)
        .join(staged_files, "file_name", "left")
        .select(
            "file_name",
            "service",
            "size_bytes",
            download_status("size_bytes").alias("status"),
        )
    )


def register_valid_files(status_df: DataFrame, inbound_dir: str) -> DataFrame:
    """Append the files whose ``status`` is ``ok`` to the manifest in ``inbound_dir``.

    Missing and rejected files are logged and do not fail the run. All input rows are returned.
    """
    status_df = materialise(status_df)
    status_df.filter("status = 'ok'").drop("status").write.parquet(
        inbound_dir, mode="append"
    )
    for status, file_count in (
        status_df.filter("status != 'ok'").groupBy("status").count().collect()
    ):
        log.warning("%d expected files are %s", file_count, status)
    return status_df
