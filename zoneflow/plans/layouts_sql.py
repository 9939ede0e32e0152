"""DuckDB reference queries for :mod:`zoneflow.plans.layouts`."""

from zoneflow.plans.common_sql import (
    RAW_TRIPS_CTE,
    REQUIRED_COLUMNS_SQL,
    IS_COMPLETE,
    hour_of_week,
    query,
)


def _double_to_zone_id_sql(column: str) -> str:
    return f"TRY_CAST(trunc({column}) AS BIGINT)"


def _parse_string_sql(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {sql_type}) END"


_FARE_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"(\d{3}[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}"

CONVERTED_LEGACY_CTE = f"""
legacy AS (
    SELECT file_path,
           {_double_to_zone_id_sql("pulocationid")} AS pulocationid,
           {_parse_string_sql("dolocationid", "[+-]?[0-9]+", "BIGINT")} AS dolocationid,
           nullif(nullif({_parse_string_sql("fare_amount", _FARE_PATTERN, "DOUBLE")}, 'inf'), '-inf')
               AS base_passenger_fare,
           {_parse_string_sql("pickup_datetime", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS pickup_datetime,
           {_parse_string_sql("tpep_dropoff_datetime", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS dropoff_datetime
    FROM legacy_trips)"""

HARMONISE_LAYOUTS = query(
    RAW_TRIPS_CTE,
    f"""SELECT service AS layout, {REQUIRED_COLUMNS_SQL} FROM deliveries
        UNION ALL
        SELECT 'fhv', {_double_to_zone_id_sql("pulocationid")}, {_double_to_zone_id_sql("dolocationid")}, NULL,
               pickup_datetime, dropoff_datetime
        FROM fhv_trips""",
)

CLEAN_LEGACY_LAYOUT = query(
    CONVERTED_LEGACY_CTE,
    f"""SELECT {REQUIRED_COLUMNS_SQL}, {hour_of_week("pickup_datetime")} AS pickup_hour_of_week,
               {hour_of_week("dropoff_datetime")} AS dropoff_hour_of_week
        FROM legacy WHERE {IS_COMPLETE}""",
)

# Source columns for the fare, pickup time and dropoff time in each layout.
_SOURCE_COLUMNS_BY_LAYOUT = {
    "fhvhv": ("base_passenger_fare", "pickup_datetime", "dropoff_datetime"),
    "yellow": ("fare_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("fare_amount", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "legacy": ("fare_amount", "pickup_datetime", "tpep_dropoff_datetime"),
    "fhv": ("NULL", "pickup_datetime", "dropoff_datetime"),
}

LAYOUT_ALIAS_REPORT = " UNION ALL ".join(
    f"""SELECT '{layout}' AS layout, '{required}' AS required_column,
               nullif('{source}', 'NULL') AS source_column, count(*) AS raw_rows,
               count(*) FILTER ({source} IS NULL OR (
                   typeof({source}) = 'DOUBLE' AND suffix({source}::VARCHAR, 'nan'))) AS empty_rows
        FROM {layout}_trips"""
    for layout, source_columns in _SOURCE_COLUMNS_BY_LAYOUT.items()
    for required, source in zip(
        REQUIRED_COLUMNS_SQL.split(", "),
        ("pulocationid", "dolocationid", *source_columns),
    )
)
