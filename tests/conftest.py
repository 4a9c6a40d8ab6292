"""Shared fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from shopmart.session import build_local_session
from shopmart.sources.schemas import SCHEMAS
from tests.extracts import generate_edge_case_extracts, write_extracts
from tests.inspecting import event_log_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        cores=8,
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.crossJoin.enabled": "false",
            **event_log_settings(tmp_path_factory.mktemp("task-log")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small inputs are distributed like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_extracts(seed=7)


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory, awkward_rows) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends extracts to a fresh source directory and returns its path."""
    return lambda **tables: write_extracts(tmp_path / "source", **tables)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
