"""DuckDB reference queries for :mod:`zoneflow.plans.files`."""

from zoneflow.plans.common_sql import RAW_TRIPS_CTE, IN_LEDGER, query

LISTING_CTE = """
listing AS (SELECT *, string_split(file_path, '/')[-1] AS file_name FROM raw_files),
eligible AS (FROM listing WHERE suffix(file_name, '.parquet') AND NOT prefix(file_name, '.'))"""

BATCHES_CTE = f"""{LISTING_CTE},
pending AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_path) AS n FROM eligible WHERE NOT {IN_LEDGER}),
batches(n, file_path, size_bytes, batch_no, file_no, held) AS (
    SELECT n, file_path, size_bytes, 1::BIGINT, 1::BIGINT, size_bytes FROM pending WHERE n = 1
    UNION ALL
    SELECT n, file_path, size_bytes, IF(fits, batch_no, batch_no + 1), IF(fits, file_no + 1, 1),
           IF(fits, held, 0) + size_bytes
    FROM (SELECT p.*, batch_no, file_no, held, held + p.size_bytes < 1048576000 AS fits
          FROM batches b JOIN pending p ON p.n = b.n + 1))"""

RAW_FILE_STATUS = query(
    LISTING_CTE,
    f"""SELECT file_path, file_name, size_bytes / 1048576 AS size_mb,
               CASE WHEN {IN_LEDGER} THEN 'processed' WHEN prefix(file_name, '.') THEN 'hidden'
                    WHEN suffix(file_name, '.parquet') THEN 'new' ELSE 'not_parquet' END AS status
        FROM listing""",
)

BATCH_PLAN = query(
    BATCHES_CTE,
    """SELECT file_path, batch_no, file_no,
              (sum(size_bytes) OVER (PARTITION BY batch_no))::BIGINT AS batch_bytes
       FROM batches""",
)

LEDGER_MERGE = query(
    BATCHES_CTE,
    """SELECT file_path, true AS is_new FROM batches WHERE batch_no = 1
       UNION SELECT file_path, false FROM processed_files""",
)

ANALYSIS_DUE_POINTS = query(
    """ended AS (
        SELECT batch_id, max(processed_at) AS ended_at FROM processed_files
        WHERE batch_id IS NOT NULL AND processed_at IS NOT NULL GROUP BY batch_id)""",
    """gaps AS (
        SELECT *, coalesce(lead(ended_at) OVER (ORDER BY ended_at, batch_id)
                               >= ended_at + INTERVAL 60 SECOND, true) AS idle
        FROM ended)""",
    """bursts AS (
        SELECT *, sum(idle::INT) OVER (ORDER BY ended_at, batch_id) - idle::INT AS burst
        FROM gaps)""",
    """counted AS (
        SELECT *, (row_number() OVER (PARTITION BY burst ORDER BY ended_at, batch_id) - 1) % 10 + 1
                      AS batches
        FROM bursts)""",
    """SELECT row_number() OVER (ORDER BY ended_at, batch_id) AS run_no, batch_id AS last_batch_id,
              batches, IF(batches = 10, 'batches', 'idle') AS reason,
              IF(batches = 10, ended_at, ended_at + INTERVAL 60 SECOND) AS due_at
       FROM counted WHERE batches = 10 OR idle""",
)

MONTHLY_FILE_COVERAGE = query(
    LISTING_CTE,
    "taken AS (SELECT string_split(file_path, '/')[-1] AS file_name FROM processed_files)",
    r"""years AS (
        SELECT DISTINCT file_name[-15:-12] AS y
        FROM (SELECT file_name FROM listing UNION FROM taken)
        WHERE regexp_full_match(
            file_name, '(yellow|green|fhvhv)_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet'))""",
    """expected AS (
        SELECT y::INT AS file_year, m::INT AS file_month, service,
               printf('%s_tripdata_%s-%02d.parquet', service, y, m) AS name,
               (SELECT max(size_bytes) FROM listing WHERE file_name = name) AS size_bytes
        FROM years, range(1, 13) r(m), (VALUES ('yellow'), ('green'), ('fhvhv')) s(service))""",
    """SELECT file_year, file_month, service, size_bytes,
              CASE WHEN name IN (FROM taken) THEN 'loaded' WHEN size_bytes IS NULL THEN 'missing'
                   WHEN size_bytes < 1000 THEN 'rejected' ELSE 'waiting' END AS status
       FROM expected""",
)

LEDGER_RECONCILIATION = query(
    RAW_TRIPS_CTE,
    """taken AS (
        SELECT file_path, count(DISTINCT batch_id) AS batches,
               list(size_bytes) FILTER (size_bytes IS NOT NULL) AS sizes
        FROM processed_files GROUP BY file_path)""",
    """SELECT file_path, batches,
              CASE WHEN size_bytes IS NULL THEN 'gone' WHEN sizes IS NULL THEN 'unknown'
                   WHEN list_contains(sizes, size_bytes) THEN 'same' ELSE 'changed' END AS status,
              (SELECT count(*) FROM deliveries d WHERE d.file_path = t.file_path) AS raw_rows
       FROM taken t LEFT JOIN raw_files USING (file_path)""",
)
