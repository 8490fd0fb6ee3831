"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from carestrata.operators import ordered
from carestrata.session import build_session
from carestrata.sources.catalog import Catalog
from tests import odd_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset with daylight saving exposes any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.TableGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew threshold so that ordinary keys exercise the sliced-window code path."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 3)
