"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimcast import build_session
from claimcast.operators.joins import BROADCAST_ROWS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the supplied dataset at scale factor 0.01 (about 16,000 claim rows)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the supplied dataset at scale factor 0.1 (ten times the sample)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with many nulls, duplicates and edge cases, and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable broadcast joins so every join uses its code path for large lookup tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_ROWS_SETTING, -1)
