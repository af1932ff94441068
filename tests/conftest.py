import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadpulse.operators.joins import MAX_BROADCAST_ROWS
from roadpulse.operators.series import MIN_SLICE_ROWS
from tests import odd_fleet


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small data, in a DST time zone."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, "3")
    session.conf.set(MAX_BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_fleet.write(
        tmp_path_factory.mktemp("awkward"), odd_fleet.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_fleet(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_fleet.write(
        tmp_path_factory.mktemp("empty"), odd_fleet.generate_model_tables()
    )


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
