"""Status queries for the raw directory and the loader's ledger of processed files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from zoneflow.functions.filenames import (
    BYTES_PER_MB,
    download_status,
    file_name,
    extract_file_year,
)
from zoneflow.operators.admission import (
    replay_analysis_triggers,
    with_file_status,
    select_first_batch,
    pending_files,
    plan_batches,
)
from zoneflow.operators.downloads import expected_files
from zoneflow.scratch import materialise, new_scratch_path
from zoneflow.sources.dataset import Dataset
from zoneflow.sources.ledger import PathManifest


def _get_pending_files(dataset: Dataset) -> DataFrame:
    listing = dataset.table("raw_files").select("file_path", "size_bytes")
    return pending_files(listing, dataset.table("processed_files"))


def raw_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's size in MB and its status: ``new`` or the reason it is skipped."""
    dataset = Dataset(spark, data_dir)
    return with_file_status(
        dataset.table("raw_files"), dataset.table("processed_files")
    ).select(
        "file_path",
        file_name("file_path").alias("file_name"),
        (col("size_bytes") / BYTES_PER_MB).alias("size_mb"),
        "status",
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending file's batch assignment and the total size of that batch."""
    batch_bytes = F.sum("size_bytes").over(Window.partitionBy("batch_no"))
    return plan_batches(_get_pending_files(Dataset(spark, data_dir))).select(
        "file_path", "batch_no", "file_no", batch_bytes.alias("batch_bytes")
    )


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ledger and the next batch into a JSON path manifest and return its contents."""
    dataset = Dataset(spark, data_dir)
    batch = materialise(
        select_first_batch(_get_pending_files(dataset)).selectExpr(
            "file_path", "true AS is_new"
        )
    )
    manifest = PathManifest(spark, f"{new_scratch_path(spark, 'ledger')}/paths.json")
    manifest.merge(dataset.table("processed_files"))
    manifest.merge(batch)
    return manifest.read().join(batch, "file_path", "left").fillna({"is_new": False})


def analysis_due_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analysis trigger times: after ten batches, or 60 idle seconds after at least one."""
    return replay_analysis_triggers(Dataset(spark, data_dir).table("processed_files"))


def monthly_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected monthly file is loaded, waiting, rejected or missing.

    A year is included if the listing or the ledger has a file for that year whose name exactly
    matches the monthly naming pattern.
    """
    dataset = Dataset(spark, data_dir)
    listing = dataset.table("raw_files").selectExpr(
        "file_path", "size_bytes", "false AS loaded"
    )
    processed = dataset.table("processed_files").selectExpr(
        "file_path", "true AS loaded"
    )
    known_files = (
        listing.unionByName(processed, allowMissingColumns=True)
        .groupBy(file_name("file_path").alias("file_name"))
        .agg(expr("max(size_bytes) AS size_bytes"), expr("bool_or(loaded) AS loaded"))
    )
    years = (
        known_files.select(extract_file_year("file_name").alias("req_year"))
        .dropna()
        .distinct()
    )
    size_status = download_status("size_bytes")
    status = (
        when(col("loaded"), "loaded")
        .when(size_status == "ok", "waiting")
        .otherwise(size_status)
    )
    return (
        expected_files(years.selectExpr("req_year", "STRING(NULL) AS req_month"))
        .join(known_files, "file_name", "left")
        .select(
            col("req_year").cast("int").alias("file_year"),
            col("month").cast("int").alias("file_month"),
            "service",
            "size_bytes",
            status.alias("status"),
        )
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger against the raw listing, with batch and row counts for each file.

    The status is ``gone`` if the file is no longer listed, ``unknown`` if the ledger has no size
    for it, ``same`` if it was processed at its current size, and ``changed`` otherwise.
    """
    dataset = Dataset(spark, data_dir)
    listing = dataset.table("raw_files").selectExpr(
        "file_path", "size_bytes AS listed_bytes"
    )
    row_counts = (
        dataset.deliveries().groupBy("file_path").agg(expr("count(*) AS raw_rows"))
    )
    status_expr = """CASE
        WHEN count(listed_bytes) = 0 THEN 'gone'
        WHEN count(size_bytes) = 0 THEN 'unknown'
        WHEN bool_or(size_bytes = listed_bytes) THEN 'same'
        ELSE 'changed' END AS status"""
    return (
        dataset.table("processed_files")
        .select("file_path", "size_bytes", "batch_id")
        .distinct()
        .join(listing, "file_path", "left")
        .groupBy("file_path")
        .agg(expr("count(DISTINCT batch_id) AS batches"), expr(status_expr))
        .join(row_counts, "file_path", "left")
        .fillna({"raw_rows": 0})
    )
