"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash, independent of input order.

    A hash prefilter keeps about twice ``max_rows`` rows to avoid sorting the full input.
    """
    row_hash = xxhash64(*df.columns)
    candidates = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.distinct().orderBy(row_hash).limit(max_rows)
