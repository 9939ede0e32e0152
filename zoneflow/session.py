"""SparkSession setup and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from operator import call
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from zoneflow.scratch import create_local_dataframe

# Defaults tuned for these jobs. The library works in any session; they do not affect results.
DEFAULT_SPARK_CONF = {
    # PageRank checkpoints every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Allow one quantile sketch per weekday and zone before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("zoneflow").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` overridden by ``conf``; ``spark`` is unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # A builder can leave application-level configs here, which cannot be set on a session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in conf.items():
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` so it is planned by another session in the same application."""
    # A union uses the session of its left DataFrame; the optimizer then prunes that empty side.
    return create_local_dataframe(session, [], df.schema).union(df)


def run_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable, at_once: int
) -> list:
    """Apply ``func`` to each item, submitting Spark jobs from up to ``at_once`` threads.

    Jobs inherit the caller's job group. Pending items are cancelled once a failure is detected.
    """
    items = list(items)
    # One wrapper per item: threads that share a wrapper also share its mutable job properties.
    thread_targets = [inheritable_thread_target(spark)(func) for _ in items]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(call, thread_targets, items))
