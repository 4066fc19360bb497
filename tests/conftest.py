import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bassin.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # On tables this small, the JVM's optimising compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample table directory. TEST_DATA_DIR is the directory containing sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small tables of malformed and edge-case data and return their directory."""
    return write_edge_case_tables(InputTables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return InputTables(tmp_path_factory.mktemp("empty")).dir


@pytest.fixture
def inputs(tmp_path) -> InputTables:
    """Return empty input tables for a test to populate."""
    return InputTables(tmp_path / "tables")


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
