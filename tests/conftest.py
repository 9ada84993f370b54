"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from staplewatch.session import build_session
from staplewatch.sources import partitioning
from tests.odd_rows import write_edge_case_tables

# The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, which would hide partition boundary bugs on tiny inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def small_partitions(monkeypatch):
    """Lower the target partition size so that even tiny stored tables are partitioned."""
    monkeypatch.setattr(partitioning, "PARTITION_BYTES", 4000)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the generated sample data directory. TEST_SCALE selects it within TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001"))
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
