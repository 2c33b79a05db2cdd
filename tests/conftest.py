"""Shared fixtures for the Spark session, input data directories and warehouse."""

import os
from uuid import uuid4

import pytest

from chalkline import Warehouse, build_session
from tests.support.odd_rows import build_edge_case_tables
from tests.support.tables import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session with a large UTC offset to catch results that depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return paths to three datasets: sample data, a smaller sample with edge-case rows, and empty tables."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        "sample": f"{root}/sf0.01",
        "odd": DataFolder(tmp_path_factory.mktemp("odd")).land(
            **build_edge_case_tables(f"{root}/sf0.001")
        ),
        "empty": DataFolder(tmp_path_factory.mktemp("empty")).path,
    }


@pytest.fixture
def data(tmp_path) -> DataFolder:
    """Create empty input tables for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that opens the test warehouse as after a restart: same files, no catalog entries."""
    return lambda: Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex[:8]}_"
    )


@pytest.fixture
def warehouse(open_warehouse) -> Warehouse:
    return open_warehouse()
