"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordermill.session import build_session
from ordermill.sources.folders import FolderStore
from tests.awkward import TABLES
from tests.builders import deliver

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={tmp_dir}/derby.log"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": f"{tmp_dir}/shared",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        "spark.sql.shuffle.partitions": "4",
        # Expose time zone dependencies: this zone is far from UTC, has a half-hour offset and observes DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("ordermill tests", "local[*,2]", spark_conf)
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample folder {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a directory of input tables with a few thousand orders."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return a directory with ten times as many orders as ``sample``, enough to evaluate estimates and models."""
    return _get_sample_dir("sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the small edge-case input tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for spec, rows in TABLES:
        deliver(data_dir / f"{spec.name}.parquet", spec, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Write empty input tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for spec, _ in TABLES:
        deliver(data_dir / f"{spec.name}.parquet", spec, [])
    return str(data_dir)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
