"""Shared fixtures: a Spark session, the sample tables and a small edge-case dataset."""

import os

import pytest
from pyspark.sql import SparkSession

from karmalens.session import SPARK_CONF, overridden
from tests.awkward_site import write_edge_case_site


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_site(data_dir)
    return str(data_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
