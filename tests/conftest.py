"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session
from tests.awkward import write_edge_case_tables
from tests.builders import SourceTables, make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session, set far from UTC to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset large enough for statistical assertions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate small tables with many ties, nulls, duplicates and boundary values."""
    sources = SourceTables(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(sources)
    return sources.dir


@pytest.fixture
def frame(spark: SparkSession):
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""
    return lambda schema, *rows: make_frame(spark, schema, rows)


@pytest.fixture
def sources(spark: SparkSession, tmp_path: Path) -> SourceTables:
    """Create empty source tables for a test to populate."""
    return SourceTables(tmp_path / "source")


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    """Return a fresh directory path for derived tables."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(
    spark: SparkSession, sources: SourceTables, warehouse_dir: str
) -> Warehouse:
    """Create a warehouse that reads from ``sources`` and writes to ``warehouse_dir``."""
    return Warehouse(spark, sources.dir, warehouse_dir)
