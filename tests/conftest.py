"""Shared Spark session and dataset fixtures."""

import os

import pytest
from skyhail.operators.joins import (
    BROADCAST_LIMIT_CONFIG_KEY,
    MIN_ROWS_PER_TASK_CONFIG_KEY,
)
from skyhail.session import build_session, session_settings
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests run many short queries, which finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("skyhail-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths: disable broadcasts and coalescing, and enable salting."""
    spark_conf = {
        BROADCAST_LIMIT_CONFIG_KEY: "0",
        MIN_ROWS_PER_TASK_CONFIG_KEY: "1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        yield


@pytest.fixture
def on_eight_tasks(spark, as_if_huge):
    """Like ``as_if_huge``, with enough shuffle partitions to detect skew."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_size(request):
    """Run a test twice: with the default settings and with the large-data code paths forced."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
