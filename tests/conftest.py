"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import append_rows
from tidemark.session import build_session
from tidemark.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Disable isolation so the many short streaming queries can share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidemark-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    """Return rows for small synthetic tables with ties, nulls, duplicates and malformed values."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward_rows: dict) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_rows.items():
        append_rows(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins so small inputs run like large ones."""
    yield from _override_spark_conf(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@pytest.fixture
def new_york_session(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone in which 2026-03-08 02:30 falls in a DST gap."""
    yield from _override_spark_conf(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )


def _override_spark_conf(
    spark: SparkSession, overrides: dict[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
