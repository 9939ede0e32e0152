"""Helpers for comparing Spark results against DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


@cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        table = pq.read_table(path)
        connection.register(
            "loaded",
            table.rename_columns([name.lower() for name in table.column_names]),
        )
        connection.execute(f"CREATE TABLE {path.stem} AS FROM loaded")
    connection.unregister("loaded")
    return connection


def run_sql(sql, data_dir):
    """Run a DuckDB query against a dataset's tables and return an Arrow table."""
    return pa.table(_connect_duckdb(data_dir).sql(sql))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_row_sort_key)


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects the result.
    """
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table):
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row):
    def value_sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.10g}"))
        return (1, value)

    return [value_sort_key(value) for value in row]


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right
