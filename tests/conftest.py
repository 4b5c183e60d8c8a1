from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazemill.session import temporary_conf, session_builder
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_CONF, get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "large"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test with the default config, then again with the large-input code paths forced."""
    with temporary_conf(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
