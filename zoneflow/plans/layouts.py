"""Queries that harmonise the source file layouts into a common schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.cleaning import (
    clean,
    harmonise,
    is_missing_sql,
    resolve_source_columns,
    union_layouts,
)
from zoneflow.schema import SERVICES
from zoneflow.sources.dataset import ALL_LAYOUTS, Dataset


def harmonise_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four typed layouts into the common schema, filling missing columns with null."""
    dataset = Dataset(spark, data_dir)
    return union_layouts(
        {name: dataset.raw_rows(name) for name in (*SERVICES, "fhv")}, label="layout"
    )


def clean_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy text export, dropping rows with unparseable values instead of failing."""
    return clean(harmonise(Dataset(spark, data_dir).raw_rows("legacy")))


def layout_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source column and missing-value count for each layout and required column."""
    dataset = Dataset(spark, data_dir)
    reports = (
        _build_alias_report(layout, dataset.raw_rows(layout)) for layout in ALL_LAYOUTS
    )
    return reduce(DataFrame.unionByName, reports)


def _build_alias_report(layout: str, raw: DataFrame) -> DataFrame:
    count_exprs, stack_rows = [], []
    for name, source in resolve_source_columns(raw.schema).items():
        is_missing = is_missing_sql(source.name, source.dataType) if source else "true"
        source_literal = f"'{source.name.lower()}'" if source else "STRING(NULL)"
        count_exprs.append(f"count_if({is_missing}) AS empty_{name}")
        stack_rows.append(f"'{name}', {source_literal}, raw_rows, empty_{name}")
    return raw.selectExpr("count(*) AS raw_rows", *count_exprs).selectExpr(
        f"'{layout}' AS layout",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        " AS (required_column, source_column, raw_rows, empty_rows)",
    )
