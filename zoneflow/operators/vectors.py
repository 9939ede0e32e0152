"""Validate, normalise and attach the weight vectors used by PageRank."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, size, try_divide, when

from zoneflow.functions.numbers import safe_scale, weight_or_null, weight_or_zero
from zoneflow.operators.graphs import VECTOR_ROLES, Graphs
from zoneflow.operators.joins import cross_join_values
from zoneflow.scratch import materialise

_MAX_IDS_IN_MESSAGE = 20


class InvalidVectorError(ValueError):
    """A vector is missing vertices or sums to 0. ``missing`` holds every missing ``id``."""

    def __init__(self, message: str, missing: DataFrame):
        super().__init__(message)
        self.missing = missing


def normalise_weights(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise each column to sum to 1, or set it to null if its total is 0.

    Null, NaN, infinite and negative values are treated as 0. One pass computes the totals and a
    second divides by them, so the input rows are never shuffled.
    """
    weights = df.withColumns({name: weight_or_zero(name) for name in columns})
    overflow_scale = safe_scale(math.inf)
    sum_exprs = (
        array(F.sum(name), F.sum(col(name) * overflow_scale)) for name in columns
    )
    normalised_cols = {}
    for name, (total, scaled_total) in zip(columns, weights.select(*sum_exprs).first()):
        scale, total = (
            (overflow_scale, scaled_total) if total == math.inf else (1.0, total or 0.0)
        )
        normalised_cols[name] = try_divide(col(name) * scale, lit(total))
    return weights.withColumns(normalised_cols)


def with_vector(graphs: Graphs, role: str, weights: DataFrame) -> Graphs:
    """Attach ``weights`` as the ``start``, ``teleport`` or ``dangling`` vector of the graphs.

    ``weights`` has ``id``, ``weight`` and any subset of the graph keys, with one row per key and
    id. Ids that are not vertices are ignored. Raises :class:`InvalidVectorError` unless every
    vertex has a finite, non-negative weight and every graph has a positive total.
    """
    if role not in VECTOR_ROLES:
        raise ValueError(f"role must be one of {VECTOR_ROLES}, not {role!r}")
    listed = graphs.listed.drop(role)
    if not graphs.variants:
        listed = (
            graphs.vertices().join(listed, [*graphs.keys, "id"], "left").fillna(0.0)
        )
    join_keys = [*(key for key in graphs.keys if key in weights.columns), "id"]
    vector = weights.select(*join_keys, weight_or_null("weight").alias(role))
    listed = materialise(listed.join(vector, join_keys, "left"))

    missing = listed.filter(col(role).isNull()).select("id").distinct().orderBy("id")
    if ids := [row.id for row in missing.take(_MAX_IDS_IN_MESSAGE)]:
        message = f"the {role} vector lacks vertices, first of all {ids}, {missing.count()} in all"
        raise InvalidVectorError(message, missing)
    totals = listed.groupBy(*graphs.keys).agg(F.sum(role).alias("total"))
    if not totals.filter("total = 0").isEmpty():
        raise InvalidVectorError(f"the {role} vector adds up to 0", missing)
    return replace(graphs, listed=listed)


def check_vectors(
    graph: Graphs, weights: DataFrame, vector_keys: Sequence[str]
) -> DataFrame:
    """Return one row per vector with ``missing_ids``, ``extra_ids``, ``weight_sum`` and ``status``.

    ``weights`` has the ``vector_keys`` columns, ``id`` and ``weight``, with one row per vector and
    id. A vertex is missing if it has no finite, non-negative weight. The status is ``incomplete``
    if any vertex is missing, else ``zero_sum`` if the vertex weights sum to 0, else ``ok``.
    """
    # Every expected row is either in the input or reported as missing, so the cross join is bounded
    # by the combined size of the input and output.
    expected = cross_join_values(
        weights.select(*vector_keys).distinct(), graph.vertices()
    )
    return (
        weights.select(*vector_keys, "id", weight_or_null("weight").alias("weight"))
        .join(expected.withColumn("is_vertex", lit(True)), [*vector_keys, "id"], "full")
        .groupBy(*vector_keys)
        .agg(
            expr(
                "sort_array(collect_list(IF(is_vertex AND weight IS NULL, id, NULL)))"
            ).alias("missing_ids"),
            expr("count_if(is_vertex IS NULL) AS extra_ids"),
            expr("nvl(sum(IF(is_vertex, weight, NULL)), 0D) AS weight_sum"),
        )
        .withColumn("status", vector_status("missing_ids", "weight_sum"))
    )


def vector_status(missing_ids_col: str, weight_sum_col: str) -> Column:
    """Return the validation status of a vector: ``incomplete``, ``zero_sum`` or ``ok``."""
    return (
        when(size(missing_ids_col) > 0, "incomplete")
        .when(col(weight_sum_col) == 0, "zero_sum")
        .otherwise("ok")
    )
