"""Tests for the shared storage directory and Spark session settings."""

from types import SimpleNamespace

import pytest

from packcast.runtime import checkpointed, session_settings, get_shared_dir
from packcast.sources.runs import Run


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert Run.start(spark, "job").output_dir.startswith(checkpoint_dir)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_settings_are_restored_after_exception(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.pivotMaxValues")
    with pytest.raises(KeyError), session_settings(spark, dict.fromkeys(keys, "3")):
        raise KeyError
    assert [spark.conf.get(key, None) for key in keys] == ["8", None]
