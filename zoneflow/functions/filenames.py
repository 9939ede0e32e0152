"""Name and size helpers for monthly trip files: ``{service}_tripdata_{year}-{month}.parquet``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from zoneflow.schema import SERVICES

BYTES_PER_MB = 1024 * 1024

# A download below this size is a web server's error page, not a trip file.
MIN_TRIP_FILE_BYTES = 1000

_YEAR_MONTH = r"([0-9]{4})-(0[1-9]|1[0-2])"
_MONTHLY_FILE_PATTERN = rf"\A(?:{'|'.join(SERVICES)})_tripdata_{_YEAR_MONTH}\.parquet\z"


def file_name(path_col: str) -> Column:
    """Return the basename: the text after the last ``/``, or the whole path if it has none."""
    return substring_index(path_col, "/", -1)


def monthly_file_name(service_col: str, year_col: str, month_col: str) -> Column:
    """Build a monthly file name from the service, year and month string columns."""
    return expr(
        f"concat({service_col}, '_tripdata_', {year_col}, '-', {month_col}, '.parquet')"
    )


def extract_file_year(name_col: str) -> Column:
    """Extract the four-digit year, or null unless the name fully matches the monthly pattern."""
    return nullif(regexp_extract(name_col, _MONTHLY_FILE_PATTERN, 1), lit(""))


def extract_file_month(path_col: str) -> Column:
    """Extract the first ``YYYY-MM`` following ``_tripdata_`` anywhere in the path, or null."""
    return nullif(regexp_extract(path_col, f"_tripdata_({_YEAR_MONTH})", 1), lit(""))


def download_status(size_bytes_col: str) -> Column:
    """Classify a download as ``missing`` (null size), ``rejected`` (error page) or ``ok``."""
    size = col(size_bytes_col)
    return (
        when(size.isNull(), "missing")
        .when(size < MIN_TRIP_FILE_BYTES, "rejected")
        .otherwise("ok")
    )


def file_skip_reason(path_col: str) -> Column:
    """Return why the loader skips a file (``hidden`` or ``not_parquet``), or null if eligible."""
    name = file_name(path_col)
    return when(name.startswith("."), "hidden").when(
        ~name.endswith(".parquet"), "not_parquet"
    )
