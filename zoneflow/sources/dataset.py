"""Readers for a dataset directory, which holds one ``<name>.parquet`` table per input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from zoneflow.operators.cleaning import clean, union_layouts
from zoneflow.operators.joins import Lookup
from zoneflow.schema import SERVICE_SCHEMAS, SERVICES
from zoneflow.sources.storage import literal_path

# Backfill-only layouts: a legacy taxi export with string columns, and for-hire vehicle (FHV) trips.
BACKFILL_LAYOUTS = ("legacy", "fhv")
ALL_LAYOUTS = (*SERVICES, *BACKFILL_LAYOUTS)

TABLE_SCHEMAS = {
    "raw_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "processed_files": (
        "file_path string, size_bytes bigint, batch_id bigint, processed_at timestamp_ntz"
    ),
    "download_runs": (
        "run_id bigint, req_year string, req_month string, started_at timestamp_ntz, "
        "staged array<struct<file_name: string, size_bytes: bigint>>"
    ),
    "raw_deliveries": "delivery_id bigint, round_no int, file_path string, content binary",
    "zone_weights": "profile_id bigint, kind string, zone_id bigint, weight double",
    "point_vertices": "point_id bigint, personalization double, nstart double, dangling double",
    "point_edges": "src bigint, dst bigint, weight bigint, time_cluster int",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a dataset directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from :data:`TABLE_SCHEMAS`."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def raw_rows(self, layout: str) -> DataFrame:
        """Read a layout's trip table with its original source schema."""
        return self.spark.read.parquet(self._path(f"{layout}_trips"))

    def deliveries(self) -> DataFrame:
        """Union all services' unfiltered rows: ``service``, ``file_path`` and required columns."""
        tables = {}
        for service, service_schema in SERVICE_SCHEMAS.items():
            schema = StructType(
                [StructField("file_path", StringType()), *service_schema]
            )
            tables[service] = self.spark.read.schema(schema).parquet(
                self._path(f"{service}_trips")
            )
        return union_layouts(tables, label="service", carry=["file_path"])

    def trips(self) -> DataFrame:
        """Return the complete rows of :meth:`deliveries` with hour-of-week columns added."""
        return clean(self.deliveries())

    def split_by_ledger(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``file_path`` is in ``processed_files`` and the rest."""
        ledger = Lookup.materialised(
            self.table("processed_files").select("file_path").distinct()
        )
        return (
            ledger.join(df, ["file_path"], "left_semi"),
            ledger.join(df, ["file_path"], "left_anti"),
        )

    def _path(self, name: str) -> str:
        return literal_path(f"{self.folder}/{name}.parquet")
