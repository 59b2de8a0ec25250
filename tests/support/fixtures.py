"""Shared fixtures for the Spark session, an empty store and test snapshots."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerflow.plans.store import Store
from ledgerflow.session import build_session
from tests.support.snapshots import write_edge_case_snapshot, write_snapshot


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC Spark session to expose time zone bugs. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, so class loading and compilation dominate the runtime.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
        ),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty store in a folder whose name requires both glob and URI escaping."""
    return Store(spark, tmp_path / "store [1] 100%")


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    """Return the path to a realistic snapshot of roughly 10,000 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small snapshot of edge-case values and return its path."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of empty tables and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def snapshot(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty snapshots."""
    return request.getfixturevalue(f"{request.param}_snapshot")
