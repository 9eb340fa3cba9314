"""Shared fixtures for the Spark session and season datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridlake.session import build_session
from tests import odd_season, small_season
from tests.builders import write_files, write_season

# The tests run many tiny plans once each, so optimized code and large buffers would be wasted.
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample seasons ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample seasons",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_season(tmp_path_factory.mktemp("odd"), **odd_season.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_season(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_season(tmp_path_factory.mktemp("small"), **small_season.tables())


@pytest.fixture(scope="session")
def small_files(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small season as raw source files and return their directory."""
    return write_files(tmp_path_factory.mktemp("files"), small_season.SOURCE_FILES)


@pytest.fixture
def season_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a season to a new directory; omitted tables are empty."""
    return lambda **tables: write_season(tmp_path_factory.mktemp("season"), **tables)
