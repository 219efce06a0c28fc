"""Shared pytest fixtures: local Spark sessions, source table directories and an empty store."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pitchside.operators.skew import MAX_GROUP_ROWS_SETTING
from pitchside.session import build_session
from pitchside.sources.store import Store
from tests.awkward_world import generate_edge_case_tables
from tests.support import data_dir, write_sources


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a half-hour UTC offset, as results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a group size limit so low that small inputs trigger skew handling."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "6")
    return session


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the source table directories, keyed by dataset name."""
    return {
        "sample": data_dir("sf0.001"),
        "awkward": write_sources(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_sources(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    """Return a new store that has not been written to."""
    return Store(spark, str(tmp_path / "store"))
