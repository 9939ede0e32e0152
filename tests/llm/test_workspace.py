"""Test storage and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import collect_sorted_rows
from zoneflow.llm.workspace import Workspace
from zoneflow.scratch import get_checkpoint_dir


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_workspace_writes_to_checkpoint_dir_and_retains_only_results(spark):
    with Workspace(spark, "test") as workspace:
        intermediate_df, metrics = workspace.store_and_measure(
            spark.range(5), "count(*)", "max(id)"
        )
        result_df = workspace.keep(intermediate_df.filter("id < 2"))
        intermediate_files = get_input_files(intermediate_df)
    assert metrics == [5, 4]
    assert all(
        file.is_relative_to(get_checkpoint_dir(spark))
        for file in intermediate_files + get_input_files(result_df)
    )
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert (
        collect_sorted_rows(result_df) == [(0,), (1,)]
        and result_df.sparkSession is spark
    )


def test_intermediate_tables_are_deleted_on_failure(spark):
    with pytest.raises(OSError, match="crash"), Workspace(spark, "test") as workspace:
        intermediate_files = get_input_files(workspace.store(spark.range(5)))
        raise OSError("crash")
    assert not any(file.exists() for file in intermediate_files)


def test_temp_table_is_deleted_before_other_intermediate_tables(spark):
    with Workspace(spark, "test") as workspace:
        with workspace.stored_briefly(spark.range(5)) as temp_df:
            intermediate_df = workspace.store(temp_df.filter("id < 2"))
            temp_files = get_input_files(temp_df)
        assert temp_files and not any(file.exists() for file in temp_files)
        assert collect_sorted_rows(intermediate_df) == [(0,), (1,)]
