import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scoremill.plans.live_runs import STATE_PARTITIONS
from tests.builders import TopicFixture
from tests.odd_capture import generate_edge_case_tables, write_capture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a fractional UTC offset to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(STATE_PARTITIONS, "2")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample captures sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_capture(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory) -> str:
    return write_capture(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory) -> str:
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(tmp_path) -> str:
    return str(tmp_path / "dataset")


@pytest.fixture
def feed(spark, tmp_path) -> TopicFixture:
    return TopicFixture(spark, tmp_path / "feed")


@pytest.fixture
def database(spark):
    spark.sql("CREATE DATABASE league")
    yield "league"
    spark.sql("DROP DATABASE league CASCADE")
