"""Shared pytest fixtures for the Spark session and test data directories."""

import logging
import os
import uuid
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables, write_datasets
from wardlake.operators.ordered import MIN_SLICE_ROWS_SETTING
from wardlake.session import build_session
from wardlake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler (C2).
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def slicing_spark(spark):
    """Return a session with a low slice threshold, so small groups are split like large ones."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "lake"), f"lake_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def logged(caplog):
    """Capture `wardlake` logs at INFO level and above during the test."""
    caplog.set_level(logging.INFO, logger="wardlake")
    return caplog


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})
