"""Analysis job that clusters the week into periods and ranks the zones in each period."""

import logging
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from zoneflow.jobs.profiles import ValidatedProfiles, validate_profiles
from zoneflow.jobs.summary import TripSummary
from zoneflow.operators.kmeans import DEFAULT_SEED
from zoneflow.operators.pagerank import DAMPING, Stop, pagerank
from zoneflow.operators.periods import (
    PERIOD_COUNT,
    PeriodModel,
    best_periods,
    repeatable_periods,
    fit_seeded_periods,
)
from zoneflow.operators.zones import CITY_ZONES, build_zone_graphs
from zoneflow.scratch import materialise
from zoneflow.sources.result_files import ResultFiles
from zoneflow.sources.storage import Storage
from zoneflow.sources.trip_table import CATALOG_NAME, TripTable

PERIOD_METHODS = ("best", "repeatable", "seeded")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """Configuration for period clustering and zone ranking.

    ``periods`` is the number of periods to fit using ``method``; ``seed`` applies to the ``seeded``
    method. All ``zones`` are ranked, even those without trips. ``weighted`` weights routes by trip
    count. ``damping``, ``stop`` and the ``ranking`` method are passed to ``pagerank``. If
    ``vectors`` is set (see ``validate_profiles``), each period is ranked once per profile.
    """

    method: str = "best"
    periods: int = PERIOD_COUNT
    seed: int = DEFAULT_SEED
    zones: range = CITY_ZONES
    weighted: bool = False
    damping: float = DAMPING
    stop: Stop = Stop()
    ranking: str | None = None
    vectors: DataFrame | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if self.method not in PERIOD_METHODS or not self.zones or self.periods < 1:
            raise ValueError(f"no analysis can follow {self}")

    def learn(self, trips: DataFrame) -> PeriodModel:
        if self.method == "seeded":
            return fit_seeded_periods(trips, self.periods, self.seed)
        return (best_periods if self.method == "best" else repeatable_periods)(
            trips, self.periods
        )

    def signature(self) -> str:
        """Return a fingerprint of the options that affect results, with a hash of any vectors."""
        options = repr(replace(self, ranking=None))
        if self.vectors is None:
            return options
        row_hash = xxhash64("profile_id", "kind", "zone_id", "weight").cast(
            "decimal(38, 0)"
        )
        return f"{options} with vectors {self.vectors.agg(F.sum(row_hash)).first()[0]}"


class AnalysisResult(NamedTuple):
    """The period model and the ranks (``cluster``, ``zone_id``, ``rank``) of periods with trips.

    With vectors, the ranks also have ``profile_id`` and ``iterations``, and ``profiles`` is set.
    """

    model: PeriodModel
    ranks: DataFrame
    profiles: ValidatedProfiles | None = None


def analyse(trips: DataFrame, recipe: Recipe = Recipe()) -> AnalysisResult:
    """Analyse cleaned trips in two scans: one to fit periods, one to aggregate all their routes."""
    model = recipe.learn(trips)
    graphs = build_zone_graphs(model.label(trips), ["cluster"], zones=recipe.zones)
    if not recipe.weighted:
        graphs = graphs.unweighted()
    columns = ["cluster", "id AS zone_id", "rank"]
    profiles = None
    if recipe.vectors is not None:
        profiles = validate_profiles(graphs, recipe.vectors)
        graphs = profiles.graphs
        columns = ["profile_id", *columns, "iterations"]
    ranks = pagerank(graphs, recipe.damping, recipe.stop, method=recipe.ranking)
    return AnalysisResult(model, ranks.selectExpr(*columns), profiles)


def publish(result: AnalysisResult, results_dir: str) -> AnalysisResult:
    """Publish an analysis result, replacing the current :class:`ResultFiles` in ``results_dir``."""
    model, ranks, profiles = result = result._replace(ranks=materialise(result.ranks))
    result_files = ResultFiles(ranks.sparkSession, results_dir)
    result_files.replace(model, ranks, profiles and profiles.refusals)
    if profiles:
        profiles.warn(result_files.refusals_path())
    return result


class AnalysisJob:
    """Keeps published results up to date with a growing table.

    New data is detected from the table's own batch list, which is always consistent with its
    contents. ``_status.json`` records whether the analysis is ``running`` or ``finished``, along
    with the batches and config of the last completed run. The analysis is rerun if it was
    interrupted or if the batches or config have changed.

    An ``incremental`` job maintains a :class:`TripSummary` in ``_summary`` and reads only new
    batches, producing the same results. Once files have been replaced in the table, the stored
    counts cannot be reused and the job falls back to a full table scan.
    """

    def __init__(
        self,
        table: TripTable,
        results_dir: str,
        recipe: Recipe = Recipe(),
        incremental: bool = False,
    ):
        self.files = ResultFiles(table.spark, results_dir)
        self._table = table
        self._folder = results_dir
        self._recipe = recipe
        self._storage = Storage(table.spark)
        self._status_path = f"{results_dir}/_status.json"
        self._summary = (
            TripSummary(table, f"{results_dir}/_summary") if incremental else None
        )

    def status(self) -> dict[str, Any]:
        """Return the job's ``state`` and the metadata of the last completed run.

        The metadata keys are ``batches``, ``last_batch_id``, ``input`` and ``finished_at``.
        """
        return self._storage.read_json(
            self._status_path, {"state": "new", "batches": 0}
        )

    def backlog(self) -> int:
        """Return the number of batches appended since the last completed analysis."""
        return max(len(self._table.batch_ids()) - self.status()["batches"], 0)

    def refresh(self) -> AnalysisResult | None:
        """Analyse and publish, unless the last run completed on the same data and config."""
        status = self.status()
        up_to_date = (
            status["state"] == "finished" and status.get("input") == self._input()
        )
        return None if up_to_date else self.run()

    def run(self) -> AnalysisResult:
        """Analyse the whole table and publish the results."""
        self._storage.write_json(
            self._status_path, {**self.status(), "state": "running"}
        )
        # Capture these before the read, so a concurrent append is at worst analysed twice.
        signatures = self._input()
        batch_ids = self._table.batch_ids()
        if self._summary and batch_ids and not self._table.has_replacements():
            trips = self._summary.covering(batch_ids)
        else:
            trips = self._table.trips()
        result = publish(analyse(trips, self._recipe), self._folder)
        finished_status = {
            "state": "finished",
            "batches": len(batch_ids),
            "last_batch_id": max(batch_ids, default=None),
            "input": signatures,
            "finished_at": datetime.now(UTC).isoformat(),
        }
        self._storage.write_json(self._status_path, finished_status)
        log.info("results in %s now cover %d batches", self._folder, len(batch_ids))
        return result

    def _input(self) -> dict[str, str]:
        return {"table": self._table.signature(), "recipe": self._recipe.signature()}


def analyse_table(
    spark: SparkSession, table: str, results: str, recipe: Recipe = Recipe()
) -> AnalysisResult:
    """Analyse the cleaned table at path ``table`` and publish to the ``results`` directory."""
    if not Storage(spark).exists(table):
        raise FileNotFoundError(f"no cleaned table at {table}")
    return AnalysisJob(TripTable(spark, table), results, recipe).run()


def analyse_catalog_table(
    spark: SparkSession,
    results: str,
    table_name: str = CATALOG_NAME,
    recipe: Recipe = Recipe(),
) -> AnalysisResult:
    """Analyse a cleaned table registered in the session catalog and publish to ``results``."""
    if not spark.catalog.tableExists(table_name):
        raise LookupError(f"the catalog has no table {table_name}")
    return AnalysisJob(TripTable.in_catalog(spark, table_name), results, recipe).run()
