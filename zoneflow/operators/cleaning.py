"""Convert raw rows of any source schema to cleaned trips, using only projections and filters."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import DataType, StructField, StructType

from zoneflow.functions.conversion import FLOATING_TYPES, build_cast_sql
from zoneflow.functions.week import hour_of_week
from zoneflow.schema import REQUIRED_COLUMN_SPECS


def resolve_source_columns(schema: StructType) -> dict[str, StructField | None]:
    """Map each required column to the first of its aliases found in the schema, ignoring case.

    Resolution depends only on the schema: a preferred column is used even in rows where it is null.
    """
    fields_by_name = {field.name.lower(): field for field in schema}
    return {
        spec.name: next(
            (
                fields_by_name[alias]
                for alias in spec.aliases
                if alias in fields_by_name
            ),
            None,
        )
        for spec in REQUIRED_COLUMN_SPECS
    }


def harmonise(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select ``carry`` expressions, then the five required columns with canonical names and types.

    No rows are dropped. Values that are missing or cannot be cast become null.
    """
    source_fields = resolve_source_columns(raw.schema)
    cast_exprs = (
        f"{build_cast_sql(source_fields[spec.name], spec.type)} AS {spec.name}"
        for spec in REQUIRED_COLUMN_SPECS
    )
    return raw.selectExpr(*carry, *cast_exprs)


def union_layouts(
    tables: Mapping[str, DataFrame], label: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Harmonise and union the tables, recording each source name in the ``label`` column."""
    harmonised_tables = (
        harmonise(raw, [f"'{name}' AS {label}", *carry]) for name, raw in tables.items()
    )
    return reduce(DataFrame.unionByName, harmonised_tables)


def is_missing_sql(column: str, data_type: DataType) -> str:
    """Build a SQL predicate that tests whether a column is null or a floating-point NaN."""
    if isinstance(data_type, FLOATING_TYPES):
        return f"(`{column}` IS NULL OR isnan(`{column}`))"
    return f"(`{column}` IS NULL)"


def is_complete() -> Column:
    """Return a predicate for harmonised rows with all five values. Supports Parquet pushdown."""
    predicates = (
        f"NOT {is_missing_sql(spec.name, spec.type)}" for spec in REQUIRED_COLUMN_SPECS
    )
    return expr(" AND ".join(predicates))


def clean(harmonised: DataFrame) -> DataFrame:
    """Keep rows that have all five required values and add the hour-of-week columns.

    Duplicates and implausible values, such as negative fares or unknown zones, are retained.
    """
    return harmonised.filter(is_complete()).withColumns(
        {
            "pickup_hour_of_week": hour_of_week("pickup_datetime"),
            "dropoff_hour_of_week": hour_of_week("dropoff_datetime"),
        }
    )


def incomplete(harmonised: DataFrame) -> DataFrame:
    """Return the rows :func:`clean` drops, listing their missing fields in ``missing_columns``."""
    missing_names = (
        expr(f"IF({is_missing_sql(spec.name, spec.type)}, '{spec.name}', NULL)")
        for spec in REQUIRED_COLUMN_SPECS
    )
    rejected = harmonised.filter(~is_complete())
    return rejected.withColumn("missing_columns", concat_ws(",", *missing_names))
