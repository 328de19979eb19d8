"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from lapsewatch.operators.skew import MAX_BROADCAST_BYTES_CONF, MIN_SLICE_ROWS_CONF
from lapsewatch.session import create_spark_session
from tests import awkward_data
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark():
    return SparkSession.getActiveSession() or create_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


def _data_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), small_dir, rows=0)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force the large-table code paths on small data: slicing, salting and no broadcast joins."""
    cluster_conf = {
        MIN_SLICE_ROWS_CONF: "1",
        MAX_BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, cluster_conf):
        yield
