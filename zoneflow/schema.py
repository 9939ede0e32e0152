"""Schemas for raw and cleaned trips."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)


class RequiredColumn(NamedTuple):
    """A required trip column and the source column names that map to it."""

    name: str
    type: DataType
    aliases: tuple[str, ...]


# The five required trip columns. Aliases are lowercase and listed in order of precedence.
REQUIRED_COLUMN_SPECS = (
    RequiredColumn("pulocationid", LongType(), ("pulocationid",)),
    RequiredColumn("dolocationid", LongType(), ("dolocationid",)),
    RequiredColumn(
        "base_passenger_fare", DoubleType(), ("base_passenger_fare", "fare_amount")
    ),
    RequiredColumn(
        "pickup_datetime",
        TimestampNTZType(),
        ("pickup_datetime", "lpep_pickup_datetime", "tpep_pickup_datetime"),
    ),
    RequiredColumn(
        "dropoff_datetime",
        TimestampNTZType(),
        ("dropoff_datetime", "lpep_dropoff_datetime", "tpep_dropoff_datetime"),
    ),
)
REQUIRED_COLUMNS = tuple(column.name for column in REQUIRED_COLUMN_SPECS)

CLEANED_SCHEMA = StructType(
    [
        *(StructField(column.name, column.type) for column in REQUIRED_COLUMN_SPECS),
        StructField("pickup_hour_of_week", DoubleType()),
        StructField("dropoff_hour_of_week", DoubleType()),
    ]
)
CLEANED_COLUMNS = tuple(CLEANED_SCHEMA.names)

# In pre-aggregated data, the column holding the number of trips each row represents.
ROW_WEIGHT_COLUMN = "stands_for"


def trips_per_row_sql(schema: StructType) -> str:
    """Return a SQL expression for a row's trip count: the row weight column if present, else 1."""
    return ROW_WEIGHT_COLUMN if ROW_WEIGHT_COLUMN in schema.names else "1"


def _build_service_schema(fare_column: str, datetime_prefix: str) -> StructType:
    return StructType(
        [
            StructField("pulocationid", LongType()),
            StructField("dolocationid", LongType()),
            StructField(fare_column, DoubleType()),
            StructField(f"{datetime_prefix}pickup_datetime", TimestampNTZType()),
            StructField(f"{datetime_prefix}dropoff_datetime", TimestampNTZType()),
        ]
    )


# Read schemas for each service's monthly files, with columns in REQUIRED_COLUMN_SPECS order.
# The Parquet reader upcasts 32-bit zone IDs, so one schema covers both int32 and int64 files.
SERVICE_SCHEMAS = {
    "yellow": _build_service_schema("fare_amount", "tpep_"),
    "green": _build_service_schema("fare_amount", "lpep_"),
    "fhvhv": _build_service_schema("base_passenger_fare", ""),
}
SERVICES = tuple(SERVICE_SCHEMAS)
