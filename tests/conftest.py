from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest

from tests import odd_tables
from tests.support import write_tables
from tillmart.operators import lookup
from tillmart.schema import OPERATIONAL_TABLES
from tillmart.session import build_session
from tillmart.sources.store import Store
from tillmart.sources.warehouse import Warehouse, open_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of small jobs, and their history would fill the heap.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    # Use four cores and retry failed tasks once to mimic a cluster.
    session = build_session("tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings, monkeypatch):
    """Simulate a large table on small inputs: use multiple partitions, force shuffle joins and salt repeated keys."""
    monkeypatch.setattr(lookup, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(lookup, "_MIN_SIGHTINGS", 2)
    settings(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of a new embedded, in-memory Derby database. Derby is bundled with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a sample dataset large enough to test models and estimates."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture
def odd_store(spark, odd_dir) -> Store:
    """Return a store of the edge-case operational tables that the test may modify."""
    return Store.branch(open_tables(spark, odd_dir), *OPERATIONAL_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
