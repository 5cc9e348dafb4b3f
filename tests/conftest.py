"""Fixtures shared by all tests."""

import os
import sys
import uuid
from pathlib import Path

import pytest

from courtledger.session import build_session
from courtledger.warehouse.database import Warehouse
from tests import awkward_data
from tests.support import LARGE_TABLE_CONF, settings

# The tests run thousands of tiny jobs, which are too short to benefit from the C2 JIT compiler.
FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    # Without native libraries, Hadoop spawns a subprocess for every local file that it writes.
    FAST_STARTUP_JVM_OPTIONS.append("-Djdk.lang.Process.launchMechanism=VFORK")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to the sample dataset of about ten thousand matches."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir(data_root) -> str:
    """Return the path to a sample dataset ten times the size of ``sample_dir``."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset of empty tables and header-only season files and return its directory."""
    header = ",".join(awkward_data.HEADER)
    lines = [(f"tour_matches_{season}.csv", 1, header) for season in range(1991, 2024)]
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {"season_lines": lines})


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
