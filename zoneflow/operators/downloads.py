"""Reconcile the files staged by download runs against the files they requested."""

from pyspark.sql import DataFrame

from zoneflow.functions.filenames import download_status, monthly_file_name
from zoneflow.schema import SERVICES

_SERVICES_ARRAY_SQL = "array({})".format(
    ", ".join(f"'{service}'" for service in SERVICES)
)
_MONTHS_ARRAY_SQL = "array({})".format(
    ", ".join(f"'{month:02}'" for month in range(1, 13))
)


def expected_files(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per file, adding ``month``, ``service`` and ``file_name``.

    A null ``req_month`` requests all of ``req_year``. Both values are used verbatim in file names.
    """
    months_sql = f"IF(req_month IS NULL, {_MONTHS_ARRAY_SQL}, array(req_month))"
    return (
        requests.selectExpr("*", f"explode({months_sql}) AS month")
        .selectExpr("*", f"explode({_SERVICES_ARRAY_SQL}) AS service")
        .withColumn("file_name", monthly_file_name("service", "req_year", "month"))
    )


def check_downloads(runs: DataFrame) -> DataFrame:
    """Return one row per run and requested file, with the largest size staged under that name.

    ``runs`` has ``run_id``, ``req_year``, ``req_month``, ``started_at`` and ``staged``, an array of
    ``(file_name, size_bytes)``. The result has ``run_id``, ``started_at``, ``file_name``,
    ``service``, ``size_bytes`` and ``status`` (``ok``, ``rejected`` or ``missing``). Staged files
    that the run did not request are ignored. No shuffle is required.
    """
    # Sort descending so the first entry for each file name has the largest size.
    with_sorted_files = runs.selectExpr(
        "*", "sort_array(staged, false) AS ordered"
    ).selectExpr("*", "ordered.file_name AS names", "ordered.size_bytes AS sizes")
    size_sql = "get(sizes, INT(array_position(names, file_name)) - 1) AS size_bytes"
    return (
        expected_files(with_sorted_files)
        .selectExpr("run_id", "started_at", "file_name", "service", size_sql)
        .withColumn("status", download_status("size_bytes"))
    )
