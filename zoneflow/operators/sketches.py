"""Single-pass estimates whose shuffle size does not grow with cardinality.

Each task emits one fixed-size sketch per group. The sketches are merged in two stages, so no single
task has to merge the sketches from the entire cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

_MERGE_BUCKETS = 64

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
_LOG2_REGISTERS = 14

# A frequent-items sketch tracking m items has a count error of at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def frequent_values(
    rows: DataFrame, column: str, share: float, slack: float
) -> DataFrame:
    """Return the values of a non-null column that occur in roughly ``share`` of the rows or more.

    Every value with a frequency of at least ``share + slack`` is returned, and none below
    ``share - slack``. The result has ``value``, its count ``estimate``, accurate to within
    ``slack`` times the row count, and the exact ``total_rows``.
    """
    if not 0 < slack < share:
        raise ValueError("slack must be positive and below share")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / slack)
    top_k = min(max_items_tracked, math.ceil(1 / (share - slack)))
    return (
        _with_merge_bucket(rows)
        .groupBy("_lane")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS rows"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(rows) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "total_rows",
        )
        .filter(f"estimate >= {share}D * total_rows")
    )


def estimate_graph_sizes(edge_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``edge_rows`` exactly and estimate distinct ``vertices`` and ``edges`` per key."""

    def hll_sketch_sql(expr: str) -> str:
        return f"hll_sketch_agg({expr}, {_LOG2_REGISTERS})"

    return (
        _with_merge_bucket(edge_rows)
        .groupBy(*keys, "_lane")
        .agg(
            F.expr("count(*) AS edge_rows"),
            F.expr(
                f"hll_union({hll_sketch_sql('src')}, {hll_sketch_sql('dst')}) AS vertices"
            ),
            F.expr(f"{hll_sketch_sql('xxhash64(src, dst)')} AS edges"),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(edge_rows) AS edge_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(vertices)) AS vertices"),
            F.expr("hll_sketch_estimate(hll_union_agg(edges)) AS edges"),
        )
    )


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)
