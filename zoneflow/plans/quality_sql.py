"""DuckDB SQL equivalents of the queries in :mod:`zoneflow.plans.quality`."""

from zoneflow.plans.common_sql import (
    RAW_TRIPS_CTE,
    REQUIRED_COLUMNS_SQL,
    IN_LEDGER,
    IS_COMPLETE,
    TRIPS_CTE,
    query,
)

QUARANTINE_INCOMPLETE_TRIPS = query(
    RAW_TRIPS_CTE,
    f"""SELECT *, concat_ws(',',
               IF(pulocationid IS NULL, 'pulocationid', NULL),
               IF(dolocationid IS NULL, 'dolocationid', NULL),
               IF(NOT isnan(base_passenger_fare), NULL, 'base_passenger_fare'),
               IF(pickup_datetime IS NULL, 'pickup_datetime', NULL),
               IF(dropoff_datetime IS NULL, 'dropoff_datetime', NULL)) AS missing_columns
        FROM deliveries WHERE NOT {IS_COMPLETE}""",
)

FILE_CLEANING_REPORT = query(
    TRIPS_CTE,
    "raw AS (SELECT service, file_path, count(*) AS raw_rows FROM deliveries GROUP BY ALL)",
    """SELECT service, file_path, raw_rows, count(weekday) AS kept_rows,
              count(*) FILTER (base_passenger_fare < 0) AS negative_fares,
              count(*) FILTER (dropoff_datetime < pickup_datetime) AS reversed_times,
              count(*) FILTER (least(pulocationid, dolocationid) < 1
                               OR greatest(pulocationid, dolocationid) > 263) AS outside_zones,
              min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
       FROM raw LEFT JOIN trips USING (service, file_path) GROUP BY ALL""",
)

LATE_TRIP_REPORT = query(
    TRIPS_CTE,
    """dated AS (
        SELECT *, nullif(regexp_extract(file_path, '_tripdata_([0-9]{4}-(0[1-9]|1[0-2]))', 1), '')
                      AS file_month
        FROM trips)""",
    """SELECT service, file_month,
              date_diff('month', pickup_month, (file_month || '-01')::DATE)::INT AS months_late,
              count(*) AS trips
       FROM dated WHERE file_month IS NOT NULL GROUP BY ALL""",
)

REPEATED_TRIP_AUDIT = query(
    TRIPS_CTE,
    f"""SELECT {REQUIRED_COLUMNS_SQL}, count(*) AS copies, count(DISTINCT file_path) AS file_count,
               min(file_path) AS first_file
        FROM trips GROUP BY ALL HAVING copies > 1""",
)

CLEANED_TABLE_BY_MONTH = query(
    TRIPS_CTE,
    f"""SELECT pickup_month, count(*) FILTER ({IN_LEDGER}) AS trips_before, count(*) AS trips_after
        FROM trips GROUP BY pickup_month""",
)
