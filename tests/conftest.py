"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from costloom.session import build_session
from tests.odd_data import write_edge_case_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a small local session in a time zone with daylight saving, to expose any time zone dependence."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("costloom tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path of the medium sample dataset (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest sample dataset with edge-case values and rows injected, and return its path."""
    return write_edge_case_folder(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable partition coalescing so that small inputs span several tasks, as large inputs would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
