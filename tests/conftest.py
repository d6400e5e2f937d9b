"""Shared pytest fixtures: a local SparkSession and test data directories."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paireval.session import build_session
from tests.odd_tables import make_edge_case_tables, write_tables

# The tests run many tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local SparkSession set to UTC+05:30 to catch results that depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def mount(spark: SparkSession) -> Callable[[Path], str]:
    """Return a function that mounts a directory at a ViewFs URI, which only Hadoop can open."""

    def mount_directory(directory: Path) -> str:
        mount_table = f"t{uuid.uuid4().hex}"
        link_key = f"fs.viewfs.mounttable.{mount_table}.link./mounted"
        spark._jsc.hadoopConfiguration().set(link_key, directory.as_uri())
        return f"viewfs://{mount_table}/mounted"

    return mount_directory


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory (about 10,000 pairs, enough to train a model)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a few hundred edge-case rows per table and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path: Path) -> Path:
    """Return a temporary path for job output."""
    return tmp_path / "out"
