"""DuckDB reference queries for :mod:`zoneflow.plans.downloads`."""

from zoneflow.plans.common_sql import query

_ATTEMPTS_CTE = """
asked AS (
    SELECT run_id, started_at, req_month IS NULL AS whole_year, service,
           service || '_tripdata_' || req_year || '-'
               || coalesce(req_month, printf('%02d', m)) || '.parquet' AS file_name
    FROM download_runs, range(1, 13) r(m), (VALUES ('yellow'), ('green'), ('fhvhv')) s(service)
    WHERE req_month IS NULL OR m = 1),
staged AS (
    SELECT run_id, file_name, max(size_bytes) AS size_bytes
    FROM (SELECT run_id, unnest(staged, recursive := true) FROM download_runs) GROUP BY ALL),
attempts AS (
    SELECT *, CASE WHEN size_bytes >= 1000 THEN 'ok'
                   WHEN size_bytes < 1000 THEN 'rejected' ELSE 'missing' END AS status
    FROM asked LEFT JOIN staged USING (run_id, file_name))"""

_LANDING_SELECT = "SELECT run_id, file_name, service, size_bytes, status FROM attempts"

LAND_YEAR_DOWNLOADS = query(_ATTEMPTS_CTE, f"{_LANDING_SELECT} WHERE whole_year")

LAND_MONTH_DOWNLOADS = query(_ATTEMPTS_CTE, f"{_LANDING_SELECT} WHERE NOT whole_year")

DOWNLOAD_HISTORY = query(
    _ATTEMPTS_CTE,
    """SELECT file_name, count(*) AS attempts, count(*) FILTER (status = 'ok') AS ok_attempts,
              last(run_id ORDER BY started_at, run_id) AS last_run_id,
              last(status ORDER BY started_at, run_id) AS last_status
       FROM attempts GROUP BY file_name""",
)
