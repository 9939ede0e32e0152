"""Strict casts for loosely typed columns. Invalid values become null instead of failing the job.

Spark's built-in casts are too permissive: they accept ``Infinity`` and ``12d`` as fares and a bare
year as a timestamp. Strings are therefore validated against a regex before casting.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_AND_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
_TEXT_PATTERNS = {
    "bigint": _INTEGER,
    "double": _DECIMAL,
    "timestamp_ntz": _DATE_AND_TIME,
}

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
FLOATING_TYPES = (FloatType, DoubleType)


def build_cast_sql(source_field: StructField | None, target_type: DataType) -> str:
    """Build a SQL expression that casts ``source_field`` to bigint, double or timestamp_ntz.

    A column that already has the target type is left unchanged. Casts to bigint truncate toward
    zero, and timezone-aware timestamps become local time in the session time zone. A missing
    column or an incompatible type yields a typed null.
    """
    type_name = target_type.simpleString()
    null_sql = f"CAST(NULL AS {type_name})"
    if source_field is None:
        return null_sql
    column = f"`{source_field.name}`"
    if source_field.dataType == target_type:
        return column
    if isinstance(source_field.dataType, StringType):
        return _cast_string_sql(column, type_name)
    if isinstance(source_field.dataType, FLOATING_TYPES) and type_name == "bigint":
        # TRY_CAST alone would clamp 2^63, which is out of range, to the maximum bigint.
        return f"IF({column} < {2.0**63}D, TRY_CAST({column} AS BIGINT), NULL)"
    compatible_types = _TIME_TYPES if type_name == "timestamp_ntz" else NumericType
    return (
        f"TRY_CAST({column} AS {type_name})"
        if isinstance(source_field.dataType, compatible_types)
        else null_sql
    )


def _cast_string_sql(column: str, type_name: str) -> str:
    cast_sql = f"TRY_CAST(trim({column}) AS {type_name})"
    is_valid_sql = rf"trim({column}) RLIKE r'\A{_TEXT_PATTERNS[type_name]}\z'"
    if type_name == "double":
        is_valid_sql += f" AND abs({cast_sql}) < DOUBLE('Infinity')"
    return f"IF({is_valid_sql}, {cast_sql}, NULL)"
