"""Check that every query with reference SQL returns the same rows as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tests.datasets import MONDAY, make_trip, write_dataset
from zoneflow.catalogue import QUERIES
from zoneflow.operators.pagerank import METHOD_SETTING
from zoneflow.session import clone_session


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently and return their futures by query name.

    On tables this small, running one query at a time would leave cores idle.
    """
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_agrees_with_sql
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_agrees_with_sql(results, data_dir, name):
    assert_same_table(
        results[name].result(), run_sql(get_reference_sql(name), data_dir)
    )


@pytest.mark.parametrize(
    "ledger", [[], ["/a"], ["/a", "/b"]], ids=["none", "some", "all"]
)
@pytest.mark.parametrize("name", ["zone_edges_merge", "zone_rank_warm_start"])
def test_incremental_updates_agree_with_sql_for_any_ledger_state(
    spark, tmp_path, name, ledger
):
    tables = {
        "green_trips": [
            ("/a", *make_trip(1, 2, hour=5.0)),
            ("/b", *make_trip(3, 999, hour=30.0)),
        ],
        "processed_files": [(path, 1, 1, MONDAY) for path in ledger],
    }
    dataset_dir = write_dataset(tmp_path, tables)
    assert_same_table(
        QUERIES[name](spark, dataset_dir).toArrow(),
        run_sql(get_reference_sql(name), dataset_dir),
    )


def test_zone_rankings_agree_with_sql_using_join_based_pagerank(spark, sample_dir):
    names = [
        "zone_rank_by_weekday",
        "zone_rank_fare_weighted",
        "zone_rank_convergence_trace",
        "zone_rank_personalized",
        "zone_rank_by_period",
    ]
    joins_session = clone_session(spark, {METHOD_SETTING: "joins"})
    with ThreadPoolExecutor(len(names)) as pool:
        tables = pool.map(
            lambda name: QUERIES[name](joins_session, sample_dir).toArrow(), names
        )
    for name, table in zip(names, tables):
        assert_same_table(table, run_sql(get_reference_sql(name), sample_dir))
