"""Test session cloning, concurrent jobs and checkpoint directory configuration."""

from threading import Barrier
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from zoneflow.scratch import materialise, get_checkpoint_dir
from zoneflow.session import rebind_to_session, clone_session, run_concurrently


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    SparkSession.builder.config("spark.task.maxFailures", 9).getOrCreate()
    spark.conf.set("zoneflow.test.setting", "inherited")
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("zoneflow.test.setting") == "inherited"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (spark, clone)] == [
        "8",
        "3",
    ]
    rebound_df = rebind_to_session(spark.range(5), clone)
    assert (rebound_df.sparkSession, rebound_df.count()) == (clone, 5)


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    context, barrier = spark.sparkContext, Barrier(2)
    context.setLocalProperty("zoneflow.test.property", "inherited")

    def override_property(value):
        inherited = context.getLocalProperty("zoneflow.test.property")
        context.setLocalProperty("zoneflow.test.property", value)
        barrier.wait(timeout=30)
        return inherited, context.getLocalProperty("zoneflow.test.property")

    assert run_concurrently(spark, override_property, "ab", at_once=2) == [
        ("inherited", "a"),
        ("inherited", "b"),
    ]


def test_checkpoints_use_configured_directory(spark):
    materialise(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    checkpoint_dir = get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dir.startswith(str(tmp_path))
    context.setCheckpointDir.assert_called_once_with(checkpoint_dir)
