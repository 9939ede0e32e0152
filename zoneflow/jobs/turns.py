"""Alternate loading and analysis in one application, so appends never overlap an analysis.

All scheduling state is persisted. After a restart, the application does not reload any file and
catches up on a missed analysis.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from zoneflow.jobs.analysis import AnalysisResult, AnalysisJob, Recipe
from zoneflow.jobs.loader import Loader
from zoneflow.operators.admission import Cadence
from zoneflow.sources.result_files import ResultFiles


class AnalysisRun(NamedTuple):
    """A completed analysis, its trigger reason (``batches`` or ``idle``) and new batch count."""

    reason: str
    batches: int
    analysis: AnalysisResult


def _sleep(seconds: float) -> bool:
    time.sleep(seconds)
    return False


def take_turns(
    loader: Loader,
    job: AnalysisJob,
    cadence: Cadence = Cadence(),
    wait: Callable[[float], bool] = _sleep,
) -> Iterator[AnalysisRun]:
    """Load batches continuously, run the analysis when triggered, and yield each run.

    When idle, ``wait`` is called with the poll interval in seconds. It stops the loop by returning
    True, as ``threading.Event.wait`` does once its event is set.
    """
    # The table has a single writer, so list its batches once and then track the count in memory.
    backlog, idle_seconds = job.backlog(), 0.0
    while True:
        if backlog >= cadence.batches:
            yield AnalysisRun("batches", backlog, job.run())
            backlog = 0
        elif loaded_batches := loader.load(max_batches=cadence.batches - backlog):
            backlog = backlog + len(loaded_batches)
            idle_seconds = 0.0
        elif backlog and idle_seconds >= cadence.idle_seconds:
            yield AnalysisRun("idle", backlog, job.run())
            backlog = 0
        elif wait(cadence.poll_seconds):
            return
        else:
            idle_seconds += cadence.poll_seconds


def work_off(
    loader: Loader, job: AnalysisJob, cadence: Cadence = Cadence()
) -> list[AnalysisRun]:
    """Drain the backlog, running a final analysis immediately after the last batch."""
    return list(
        take_turns(loader, job, replace(cadence, idle_seconds=0), lambda _seconds: True)
    )


def load_and_analyse(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    ledger_path: str,
    results_path: str,
    config: Recipe = Recipe(),
    cadence: Cadence = Cadence(),
    **loader_options: int,
) -> ResultFiles:
    """Load raw files, analyse them and publish the results.

    ``loader_options`` are passed to :class:`Loader`.
    """
    loader = Loader.for_folders(
        spark, raw_path, table_path, ledger_path, **loader_options
    )
    job = AnalysisJob(loader.table, results_path, config)
    if not work_off(loader, job, cadence):
        job.refresh()
    return job.files
