"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from coursemart.session import build_session
from coursemart.sources.warehouse import Warehouse
from tests import samples
from tests.support import NO_BROADCASTS, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry each failed task once, to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The JVM's optimising JIT compiler isn't worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source_dir(data_dir, tmp_path_factory):
    """Write the smallest generated dataset with the edge-case sample rows added."""
    return write_source(
        tmp_path_factory.mktemp("source"),
        samples.EDGE_CASE_TABLES,
        base=data_dir / "sf0.001",
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing so that Spark plans small inputs like large ones."""
    with settings(
        spark,
        {**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def with_skew_scaled_down(spark, as_if_large):
    """Lower the AQE thresholds so a partition of a few thousand rows is skewed, leaving other skew defaults as is."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
