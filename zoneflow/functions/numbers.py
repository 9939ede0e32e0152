"""Helpers for validating and sanitising floating-point values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

# Summing weights this large could overflow. Scaling by a power of two preserves their ratios.
_HUGE_WEIGHT_THRESHOLD = 2.0**900
_DOWNSCALE_FACTOR = 2.0**-128


def safe_scale(max_weight: float | None) -> float:
    """Return a scale factor that keeps the sum of weights finite, or 1 if none is needed."""
    return _DOWNSCALE_FACTOR if (max_weight or 0) >= _HUGE_WEIGHT_THRESHOLD else 1.0


def finite_or_null(value_col: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return expr(f"IF(abs({value_col}) < DOUBLE('Infinity'), {value_col}, NULL)")


def weight_or_null(weight_col: str) -> Column:
    """Return the weight if it is finite and non-negative, otherwise null."""
    return expr(
        f"IF({weight_col} >= 0 AND {weight_col} < DOUBLE('Infinity'), {weight_col}, NULL)"
    )


def weight_or_zero(weight_col: str) -> Column:
    """Return the weight if it is finite and non-negative, otherwise 0."""
    return coalesce(weight_or_null(weight_col), lit(0.0))
