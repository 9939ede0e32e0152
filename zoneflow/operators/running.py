"""Running aggregates over an ordered table, without moving all rows into one window partition.

The rows are range-partitioned. Each range computes its own running aggregate and combines it with
the aggregate of the preceding ranges. Only one total per range passes through a shared window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from zoneflow.operators.joins import Lookup
from zoneflow.scratch import materialise


def _null_safe_add(earlier: Column, later: Column) -> Column:
    return coalesce(earlier, lit(0)) + coalesce(later, lit(0))


@dataclass(frozen=True)
class Ordered:
    """Rows ordered by ``order_by`` within each group of ``keys``. Keys must not be null."""

    ranged: DataFrame
    keys: tuple[str, ...]
    order_by: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
    ) -> "Ordered":
        # Range boundaries are sampled, so materialise the rows to keep the partitioning stable.
        partitioned = df.repartitionByRange(*keys, *order_by)
        with_range_id = materialise(
            partitioned.withColumn("_range", spark_partition_id())
        )
        return cls(with_range_id, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop("_range")

    def with_sums_before(self, **values: Column) -> "Ordered":
        """Add each value's sum over the preceding rows of its group (0 for the first row)."""
        return self._with_before(values, F.sum, _null_safe_add)

    def with_maxima_before(self, **values: Column) -> "Ordered":
        """Add each value's max over the preceding rows of its group (null for the first row)."""
        return self._with_before(values, F.max, greatest)

    def _with_before(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Ordered":
        range_keys = [*self.keys, "_range"]
        frame = (Window.unboundedPreceding, -1)
        cross_range_window = (
            Window.partitionBy(*self.keys).orderBy("_range").rowsBetween(*frame)
        )
        local_window = (
            Window.partitionBy(*range_keys).orderBy(*self.order_by).rowsBetween(*frame)
        )
        range_totals = self.ranged.groupBy(*range_keys).agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        prefix = struct(
            *(
                aggregate(col(name)).over(cross_range_window).alias(name)
                for name in values
            )
        )
        prefix_totals = range_totals.select(*range_keys, prefix.alias("_carried"))
        if self.keys:
            joined = Lookup.materialised(prefix_totals).join(self.ranged, range_keys)
        else:
            # Safe to broadcast: one row per shuffle partition.
            joined = self.ranged.join(broadcast(prefix_totals), range_keys)
        running_cols = {
            name: combine(col("_carried")[name], aggregate(value).over(local_window))
            for name, value in values.items()
        }
        return replace(self, ranged=joined.withColumns(running_cols).drop("_carried"))
