"""Zone PageRank per period of the week: the end-to-end analysis and downstream queries.

*Repeatable* periods are k-means clusters of pickup times fitted from fixed initial centroids.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zoneflow.jobs.analysis import AnalysisJob, Recipe, analyse, analyse_table, publish
from zoneflow.operators.joins import Lookup
from zoneflow.operators.pagerank import Stop
from zoneflow.operators.periods import SPAN_COLUMNS
from zoneflow.operators.zones import rank_position
from zoneflow.scratch import new_scratch_path
from zoneflow.sources.dataset import Dataset
from zoneflow.sources.result_files import RANK_FILE, SPAN_FILE, ResultFiles
from zoneflow.sources.trip_table import TripTable

_REPEATABLE = Recipe("repeatable")


def cluster_and_rank_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips, fit seven optimal periods, rank zones and publish the results."""
    work_dir = new_scratch_path(spark, "analysis")
    table = TripTable(spark, f"{work_dir}/cleaned")
    table.append(1, Dataset(spark, data_dir).trips())
    model, ranks, _ = analyse_table(spark, table.folder, f"{work_dir}/results")
    return model.describe(ranks, "centre", *SPAN_COLUMNS).select(
        "cluster", "centre", *SPAN_COLUMNS, "zone_id", "rank"
    )


def refresh_analysis_on_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published ranks for files in the ledger (run 1), then for all files (run 2)."""
    return _run_initial_and_refresh(Dataset(spark, data_dir), incremental=False)


def refresh_analysis_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental version of :func:`refresh_analysis_on_signal`.

    Each run reads only its new trips and a persisted summary of earlier trips.
    """
    return _run_initial_and_refresh(Dataset(spark, data_dir), incremental=True)


def _run_initial_and_refresh(dataset: Dataset, incremental: bool) -> DataFrame:
    work_dir = new_scratch_path(dataset.spark, "analysis")
    table = TripTable(dataset.spark, f"{work_dir}/cleaned")
    job = AnalysisJob(table, f"{work_dir}/results", _REPEATABLE, incremental)
    run_ranks = []
    for run_no, batch in enumerate(dataset.split_by_ledger(dataset.trips()), start=1):
        table.append(run_no, batch)
        run_ranks.append(job.refresh().ranks.selectExpr(f"{run_no} AS run_no", "*"))
    return reduce(DataFrame.unionByName, run_ranks)


def zone_rank_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted zone PageRank per repeatable period, without publishing the results."""
    return analyse(Dataset(spark, data_dir).trips(), _REPEATABLE).ranks


def zone_rank_trip_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone PageRank per repeatable period, weighting edges by trip count."""
    config = Recipe("repeatable", weighted=True)
    return analyse(Dataset(spark, data_dir).trips(), config).ranks


def top_zones_per_period(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` zones by rank in each repeatable period, with its time span."""
    model, ranks, _ = analyse(Dataset(spark, data_dir).trips(), _REPEATABLE)
    top_zones = ranks.withColumn("place", rank_position("rank", ["cluster"])).filter(
        f"place <= {places}"
    )
    return model.describe(top_zones, *SPAN_COLUMNS).select(
        "cluster", "place", "zone_id", "rank", *SPAN_COLUMNS
    )


def trips_scored_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with the pickup and dropoff zone ranks for its repeatable period."""
    trips = Dataset(spark, data_dir).trips()
    model, ranks, _ = analyse(trips, _REPEATABLE)
    lookup = Lookup.materialised(ranks)
    scored = model.label(trips)
    for zone_col, rank_col in (
        ("pulocationid", "pickup_rank"),
        ("dolocationid", "dropoff_rank"),
    ):
        scored = lookup.renamed(zone_id=zone_col, rank=rank_col).join(
            scored, ["cluster", zone_col], "left"
        )
    return scored.select(
        "pulocationid",
        "dolocationid",
        "base_passenger_fare",
        "pickup_datetime",
        "cluster",
        "pickup_rank",
        "dropoff_rank",
    )


def rank_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spans and ranks, then validate the written files and summarise each period."""
    output_dir = new_scratch_path(spark, "results")
    publish(analyse(Dataset(spark, data_dir).trips(), _REPEATABLE), output_dir)
    return ResultFiles(spark, output_dir).audit()


def publish_named_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results and read back all data rows using the file names consumers expect."""
    output_dir = new_scratch_path(spark, "results")
    publish(analyse(Dataset(spark, data_dir).trips(), _REPEATABLE), output_dir)
    files = ResultFiles(spark, output_dir)
    spans = files.read_spans().selectExpr(
        f"'{SPAN_FILE}' AS file_name", "BIGINT(cluster) AS line_key", *SPAN_COLUMNS
    )
    file_name_expr = f"format_string('{RANK_FILE.format('%d')}', cluster) AS file_name"
    ranks = files.read_ranks().selectExpr(file_name_expr, "zone_id AS line_key", "rank")
    return spans.unionByName(ranks, allowMissingColumns=True)


def analysis_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis with each profile's vectors, zones 1 to 265 and a tighter tolerance."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_scratch_path(spark, "analysis")
    config = Recipe(
        "repeatable",
        zones=range(1, 265 + 1),
        damping=0.9,
        stop=Stop(tolerance=1e-8, max_steps=200),
        vectors=dataset.table("zone_weights"),
    )
    table = TripTable(spark, f"{work_dir}/cleaned")
    table.append(1, dataset.trips())
    return analyse_table(spark, table.folder, f"{work_dir}/results", config).ranks
