"""Shared fixtures for the local Spark session, test data and temporary folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom import MergeTable, StoragePath, get_session
from tests.ticketing.odd_snapshot import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample snapshots ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(
    samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    """Return paths to the smallest sample snapshot, an edge-case snapshot and an empty one."""
    return {
        "sample": samples / "sf0.001",
        "odd": write_snapshot(tmp_path_factory.mktemp("odd"), size=400),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), size=0),
    }


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> StoragePath:
    """Return an empty temporary folder."""
    return StoragePath(spark, tmp_path)


@pytest.fixture
def table(folder: StoragePath) -> MergeTable:
    """Return a handle to a table that does not exist yet."""
    return MergeTable(folder / "table")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
