"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from holdfast.runtime import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # The same plans run on several datasets, so keep their generated code cached.
        "spark.sql.codegen.cache.maxEntries": "3000",
        # A time zone with DST exposes arithmetic that treats store-local times as timezone-aware.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("holdfast tests", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables covering about 2,000 members."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.01", returncode=4)
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with nulls, ties, duplicates, unusual text and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of tables that are all empty except for ``starting_centres``."""
    tables = {name: [] for name in made_up.generate_messy_tables()}
    tables["starting_centres"] = made_up.generate_messy_tables()["starting_centres"]
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and messy datasets."""
    return request.getfixturevalue(request.param)
