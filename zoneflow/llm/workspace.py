"""Materialised intermediate tables for large multi-step jobs."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from zoneflow.scratch import new_scratch_path
from zoneflow.session import rebind_to_session, clone_session
from zoneflow.sources.storage import Storage, literal_path

_STEP_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class Workspace:
    """Writes each step of a job to a Parquet table in shared scratch storage and reads it back.

    Like a checkpoint, each table survives executor loss. Unlike one, it is compressed, supports
    column pruning, and gives the optimizer size statistics. Use as a context manager: on exit,
    tables written by :meth:`store` are deleted and those written by :meth:`keep` are retained.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._writer = clone_session(spark, _STEP_SPARK_CONF)
        self._folder = new_scratch_path(spark, label)
        self._numbers = count(1)
        self._cleanup = ExitStack()

    def __enter__(self) -> "Workspace":
        temp_folder = Storage(self._spark).draft_beside(f"{self._folder}/steps")
        self._steps_folder = self._cleanup.enter_context(temp_folder)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._cleanup.close()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a table that is deleted when the workspace exits."""
        return self._write(rows, self._steps_folder)[0]

    def store_and_measure(
        self, rows: DataFrame, *aggregates: str
    ) -> tuple[DataFrame, list]:
        """Like :meth:`store`, but also return SQL aggregates computed in the same pass."""
        return self._write(rows, self._steps_folder, aggregates)

    @contextmanager
    def stored_briefly(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialise ``rows`` for the duration of a nested ``with`` block."""
        with Storage(self._spark).draft_beside(f"{self._folder}/step") as folder:
            yield self._write(rows, folder)[0]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a table that is retained after the workspace exits."""
        return self._write(rows, self._folder)[0]

    def _write(
        self, rows: DataFrame, folder: str, aggregates: tuple[str, ...] = ()
    ) -> tuple[DataFrame, list]:
        path = f"{folder}/table-{next(self._numbers)}"
        metrics = {f"value_{i}": sql for i, sql in enumerate(aggregates)}
        output_df = rebind_to_session(rows, self._writer)
        observation = Observation()
        if metrics:
            output_df = output_df.observe(
                observation,
                *(expr(f"{sql} AS {name}") for name, sql in metrics.items()),
            )
        output_df.write.parquet(path)
        stored_df = self._spark.read.schema(rows.schema).parquet(literal_path(path))
        return stored_df, [observation.get[name] for name in metrics]
