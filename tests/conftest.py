"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests import awkward_tables
from tests.support import assert_scalable_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest input dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the edge-case input tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the small and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def checked_saves(monkeypatch):
    """Check the query plan of every DataFrame that the test writes or checkpoints.

    A saved result is read back with a plain scan, so its original plan cannot be checked later.
    """

    def with_plan_check(save_fn):
        def wrapper(df, *args, **kwargs):
            assert_scalable_plan(df)
            return save_fn(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
