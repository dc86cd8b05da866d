from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, fractional-hour UTC offset to expose results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def recorded_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_recorded_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_streams(spark, tmp_path_factory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), {"corpus_lines": [(1, "never drawn")]}
    )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
