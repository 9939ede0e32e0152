"""Publish and read results: one CSV of period spans and one CSV of zone ranks per period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, regexp_extract

from zoneflow.operators.joins import Lookup
from zoneflow.operators.periods import PeriodModel
from zoneflow.sources.model_file import write_model
from zoneflow.sources.storage import Storage, literal_path

# Output names that downstream consumers depend on.
SPAN_FILE = "timespanRange.csv"
RANK_FILE = "pagerank_cluster_{}.csv"
PROFILE_FOLDER = "profile_{}"
MODEL_FILE = "periods.json"
REJECTED_PROFILES_TABLE = "refused_profiles"

_RESULT_SET_PREFIX = "set-"

# (column name, CSV header, data type), in output column order.
_SPAN_COLUMNS = (
    ("cluster", "Cluster", "int"),
    ("max_pickup_hour_of_week", "Max Pickup Hour of Week", "double"),
    ("min_pickup_hour_of_week", "Min Pickup Hour of Week", "double"),
)
_RANK_COLUMNS = (("zone_id", "Key", "bigint"), ("rank", "Value", "double"))

_CsvColumnSpecs = tuple[tuple[str, str, str], ...]


class ResultFilesError(ValueError):
    """Raised when the published files fail validation."""


def write_spans(spark: SparkSession, folder: str, model: PeriodModel) -> None:
    """Write the model's span CSV to ``folder``, with one row per period that has trips."""
    nonempty_periods = (period for period in model.periods if period.trips)
    rows = (
        [getattr(period, name) for name, _, _ in _SPAN_COLUMNS]
        for period in nonempty_periods
    )
    lines = [_header(_SPAN_COLUMNS), *(",".join(map(str, row)) for row in rows)]
    Storage(spark).write_text(f"{folder}/{SPAN_FILE}", "\n".join(lines) + "\n")


class ResultFiles:
    """Versioned result sets in a folder. Consumers read from the ``current`` subfolder.

    A result set contains the span file, one rank file per period and the model. When ranking by
    profile, each profile's rank files go in a ``profile_N`` subfolder, alongside the rejected
    profiles table.

    A new set is fully written to a hidden staging folder before it replaces the previous set,
    which is archived in ``earlier``. Sets are immutable, so two versions are never mixed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._current = f"{folder}/current"
        self._earlier = f"{folder}/earlier"

    def replace(
        self,
        model: PeriodModel,
        ranks_df: DataFrame,
        rejected_df: DataFrame | None = None,
    ) -> None:
        """Publish a model and ranks keyed by ``cluster``, ``zone_id`` and optional ``profile_id``."""
        with self._storage.new_folder(self._current) as staging_dir:
            write_spans(self._spark, staging_dir, model)
            self._write_ranks(ranks_df, staging_dir)
            write_model(self._spark, f"{staging_dir}/{MODEL_FILE}", model)
            if rejected_df is not None:
                rejected_df.write.parquet(f"{staging_dir}/{REJECTED_PROFILES_TABLE}")
            if self._storage.exists(self._current):
                self._storage.rename(self._current, self._earlier_set(ahead=1))

    def published_folder(self) -> str:
        """Return ``current``, or the latest archived set if a publish stopped between renames."""
        return (
            self._current
            if self._storage.exists(self._current)
            else self._earlier_set()
        )

    def refusals_path(self) -> str:
        return f"{self.published_folder()}/{REJECTED_PROFILES_TABLE}"

    def read_spans(self) -> DataFrame:
        """Read the published spans, mapping CSV headers to internal column names."""
        return self._read(self._span_paths(), _SPAN_COLUMNS).drop("file_path")

    def read_ranks(self, profile_id: int | None = None) -> DataFrame:
        """Read ``zone_id``, ``rank`` and ``cluster``. Pass ``profile_id`` if ranked by profile."""
        pattern = RANK_FILE.replace(".", r"\.").format("([0-9]+)") + r"\z"
        cluster = regexp_extract("file_path", pattern, 1).cast("int")
        ranks_df = self._read(self._rank_paths(profile_id), _RANK_COLUMNS)
        return ranks_df.withColumn("cluster", cluster).drop("file_path")

    def read_ranks_with_spans(self) -> DataFrame:
        """Join the published ranks to their spans on ``cluster``."""
        return Lookup.measured(self.read_spans()).join(self.read_ranks(), ["cluster"])

    def audit(self, profile_id: int | None = None) -> DataFrame:
        """Validate the published files and return summary statistics for each cluster.

        Raises :class:`ResultFilesError` on an invalid header, a duplicate zone or cluster, an empty
        field, or a cluster that is missing its span or ranks.
        """
        self._check_headers(self._span_paths(), _SPAN_COLUMNS)
        self._check_headers(self._rank_paths(profile_id), _RANK_COLUMNS)
        span_stats_df = (
            self.read_spans()
            .groupBy("cluster")
            .agg(
                expr("count(*) AS spans"),
                expr("min(min_pickup_hour_of_week) AS min_pickup_hour_of_week"),
                expr("max(max_pickup_hour_of_week) AS max_pickup_hour_of_week"),
            )
        )
        rank_stats_df = (
            self.read_ranks(profile_id)
            .groupBy("cluster")
            .agg(
                expr("count(*) AS zones"),
                expr("count(DISTINCT zone_id) AS distinct_zones"),
                expr("count(zone_id, rank) AS whole_rows"),
                expr("sum(rank) AS rank_sum"),
                expr("min(rank) AS min_rank"),
                expr("max(rank) AS max_rank"),
            )
        )
        summary_df = span_stats_df.join(rank_stats_df, "cluster", "full")
        error_expr = """CASE
            WHEN zones IS NULL THEN 'has no ranks'
            WHEN spans IS NULL THEN 'has no span'
            WHEN spans > 1 THEN 'has several spans'
            WHEN whole_rows < zones THEN 'has an empty field'
            WHEN distinct_zones < zones THEN 'has a repeated zone' END AS fault"""
        if (
            errors := summary_df.selectExpr("cluster", error_expr)
            .filter("fault IS NOT NULL")
            .collect()
        ):
            raise ResultFilesError(
                "; ".join(f"cluster {row[0]} {row[1]}" for row in errors)
            )
        return summary_df.drop("spans", "distinct_zones", "whole_rows")

    def _write_ranks(self, ranks_df: DataFrame, folder: str) -> None:
        """Write one CSV part file per ranking, then rename each to its published name."""
        keys = [name for name in ("profile_id", "cluster") if name in ranks_df.columns]
        select_exprs = (f"{name} AS `{header}`" for name, header, _ in _RANK_COLUMNS)
        sorted_df = ranks_df.repartition(*keys).sortWithinPartitions(*keys, "zone_id")
        with self._storage.draft_beside(f"{folder}/parts") as staging_dir:
            writer = sorted_df.selectExpr(*keys, *select_exprs).write.option(
                "maxRecordsPerFile", 0
            )
            writer.partitionBy(*keys).csv(staging_dir, header=True, compression="none")
            for part_file in self._storage.data_files(staging_dir):
                partition_dirs = part_file.path.split("/")[-len(keys) - 1 : -1]
                *profile, cluster = (name.partition("=")[2] for name in partition_dirs)
                path_segments = [
                    *map(PROFILE_FOLDER.format, profile),
                    RANK_FILE.format(cluster),
                ]
                self._storage.rename(part_file.path, "/".join([folder, *path_segments]))

    def _earlier_set(self, ahead: int = 0) -> str:
        version = (
            max(self._storage.numbers(self._earlier, _RESULT_SET_PREFIX), default=0)
            + ahead
        )
        return (
            f"{self._earlier}/{_RESULT_SET_PREFIX}{version}"
            if version
            else self._current
        )

    def _span_paths(self) -> list[str]:
        return [literal_path(f"{self.published_folder()}/{SPAN_FILE}")]

    def _rank_paths(self, profile_id: int | None) -> list[str]:
        folder = literal_path(self.published_folder())
        if profile_id is not None:
            folder = f"{folder}/{PROFILE_FOLDER.format(profile_id)}"
        files = self._storage.matching(f"{folder}/{RANK_FILE.format('*')}")
        return [literal_path(file.path) for file in files]

    def _read(self, paths: list[str], columns: _CsvColumnSpecs) -> DataFrame:
        schema = ", ".join(f"`{header}` {dtype}" for _, header, dtype in columns)
        df = self._spark.read.csv(
            paths, schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
        select_exprs = (f"`{header}` AS {name}" for name, header, _ in columns)
        return df.selectExpr(*select_exprs, "_metadata.file_path")

    def _check_headers(self, paths: list[str], columns: _CsvColumnSpecs) -> None:
        header = _header(columns)
        invalid_file = (
            self._spark.read.text(paths)
            .groupBy("_metadata.file_path")
            .agg(count_if(col("value") == header).alias("headers"))
            .filter("headers != 1")
            .first()
        )
        if invalid_file:
            raise ResultFilesError(
                f"{invalid_file.file_path} does not have the header {header!r}"
            )


def _header(columns: _CsvColumnSpecs) -> str:
    return ",".join(header for _, header, _ in columns)
