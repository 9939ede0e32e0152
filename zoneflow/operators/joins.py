"""Broadcast and salted joins that keep tasks balanced when join keys are skewed."""

import dataclasses
import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from zoneflow.operators.sketches import frequent_values
from zoneflow.scratch import create_local_dataframe, materialise_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
INLINE_VALUES_LIMIT = 10_000

_ROW_OVERHEAD_BYTES = 32

# Minimum fraction of rows for a key to count as hot. This bounds the number of hot keys.
_SMALLEST_HOT_SHARE = 0.0001


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def fixed_row_bytes(table: DataFrame) -> int:
    """Estimate the broadcast size of one row in bytes, excluding string contents."""
    return _ROW_OVERHEAD_BYTES + 8 * len(table.columns)


def _broadcast_size_sql(table: DataFrame) -> str:
    string_cols = (
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    )
    terms = [
        f"{fixed_row_bytes(table)}L",
        *(f"nvl(octet_length(`{name}`), 0)" for name in string_cols),
    ]
    return f"coalesce(sum({' + '.join(terms)}), 0)"


@dataclasses.dataclass(frozen=True)
class Lookup:
    """A lookup table of numeric, temporal and string columns, with a known size, for skewed joins.

    A table within the broadcast limit is broadcast to avoid a shuffle. Otherwise both sides are
    shuffled, and each hot key is salted in proportion to its row count.
    """

    table: DataFrame
    size_bytes: int
    limit_bytes: int = dataclasses.field(default_factory=lambda: BROADCAST_LIMIT_BYTES)

    @classmethod
    def measured(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from a table that is cheap to reread. Runs one job to measure it."""
        return cls(table, table.selectExpr(_broadcast_size_sql(table)).collect()[0][0])

    @classmethod
    def materialised(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from an expensive table, checkpointing and measuring it in one pass."""
        checkpointed, (size_bytes,) = materialise_with_metrics(
            table, _broadcast_size_sql(table)
        )
        return cls(checkpointed, size_bytes)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= self.limit_bytes

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy with renamed columns, reusing the size estimate."""
        return dataclasses.replace(self, table=self.table.withColumnsRenamed(new_names))

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        hot_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the table using ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how, hot_keys)


def compute_hot_key_salts(keys: DataFrame) -> DataFrame:
    """Return the hash and salt count of each hot key in a DataFrame of join keys."""
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(1 / num_partitions, _SMALLEST_HOT_SHARE)
    hashes = keys.select(xxhash64(*keys.columns).alias("key"))
    hot_keys = frequent_values(hashes, "key", min_share, min_share / 2).collect()
    salt_counts = (
        (key_hash, math.ceil(2 * num_partitions * count / total))
        for key_hash, count, total in hot_keys
    )
    return create_local_dataframe(
        keys.sparkSession, salt_counts, "key bigint, salts int"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    Detecting hot keys takes an extra pass over ``rows`` unless the result of
    :func:`compute_hot_key_salts` is passed as ``hot_keys``.
    """
    if hot_keys is None:
        hot_keys = compute_hot_key_salts(rows.select(*on))
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    hash_col, salt_count_col, salt_col = (
        unique_column_name(name, rows, table) for name in ("_key", "_salts", "_salt")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        # The broadcast has at most 2 / _SMALLEST_HOT_SHARE rows.
        salt_counts = broadcast(hot_keys.toDF(hash_col, salt_count_col))
        with_salt_counts = df.withColumn(hash_col, key_hash).join(
            salt_counts, hash_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, expr(salt_sql)).drop(
            hash_col, salt_count_col
        )

    # Salting by input partition ID distributes even identical rows and is stable on task retries.
    salted_rows = add_salt(rows, f"spark_partition_id() % nvl({salt_count_col}, 1)")
    replicated_table = add_salt(
        table, f"explode(sequence(0, nvl({salt_count_col}, 1) - 1))"
    )
    return salted_rows.join(replicated_table, [*on, salt_col], how).drop(salt_col)


def cross_join_values(
    rows: DataFrame, values: DataFrame, inline_limit: int = INLINE_VALUES_LIMIT
) -> DataFrame:
    """Cross join ``rows`` with a single-column DataFrame of distinct numbers or strings.

    Intended for results that require every combination, such as a vertex list shared by several
    graphs. Up to ``inline_limit`` values are inlined as an array literal to avoid a shuffle. Larger
    sets are hashed into buckets, and every row is replicated to each bucket.
    """
    (field,) = values.schema
    collected_values = [value for (value,) in values.limit(inline_limit + 1).collect()]
    if len(collected_values) <= inline_limit:
        values_array = from_json(
            lit(json.dumps(collected_values)), ArrayType(field.dataType)
        )
        return rows.withColumn(field.name, explode(values_array))
    num_buckets = values.count() // inline_limit + 1
    bucketed_values = values.withColumn(
        "_slice", pmod(F.hash(field.name), lit(num_buckets))
    )
    replicated_rows = rows.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS _slice"
    )
    # Each row fans out to a whole bucket of values, so even a small input needs many partitions.
    num_partitions = max(num_buckets, rows.sparkSession.sparkContext.defaultParallelism)
    return (
        Lookup.measured(bucketed_values)
        .join(replicated_rows.repartition(num_partitions), ["_slice"])
        .drop("_slice")
    )
