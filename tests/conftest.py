"""Shared test fixtures: a Spark session and three datasets."""

import os
from pathlib import Path

import pytest

from tests.datasets import make_edge_case_tables, write_dataset
from zoneflow.session import build_session

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


def get_dataset_dir(name):
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST and dynamic partition overwrite (which keeps stale
            # partitions) to check that results do not depend on either setting.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Dataset of realistic sample tables."""
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case dataset in a directory whose name contains glob characters."""
    return write_dataset(
        tmp_path_factory.mktemp("data") / "awkward [1]", make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("data") / "empty", {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over all three datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
