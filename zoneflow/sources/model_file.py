"""Read and write a period model as a small JSON document."""

from pyspark.sql import SparkSession

from zoneflow.operators.periods import Period, PeriodModel
from zoneflow.sources.storage import Storage


def write_model(spark: SparkSession, path: str, model: PeriodModel) -> None:
    """Write a model as JSON, overwriting any existing file."""
    Storage(spark).write_json(path, [period._asdict() for period in model.periods])


def read_model(spark: SparkSession, path: str) -> PeriodModel:
    """Read a model back exactly as it was stored."""
    document = Storage(spark).read_json(path)
    if document is None:
        raise FileNotFoundError(f"no period model at {path}")
    return PeriodModel(tuple(Period(**fields) for fields in document))
