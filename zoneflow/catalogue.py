"""Registry of named queries used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zoneflow.plans import (
    downloads,
    files,
    layouts,
    period_ranks,
    periods,
    points,
    quality,
    quantiles,
    zone_graph,
    zone_ranks,
)
from zoneflow.streaming import backfill

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    downloads,
    files,
    layouts,
    quality,
    periods,
    quantiles,
    zone_graph,
    zone_ranks,
    period_ranks,
    points,
    backfill,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
