import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketfeed.session import build_session
from tests.odd_market import write_edge_case_dataset
from tests.support import SMALL_BLOCK_CONF, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a fractional-hour UTC offset, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Path to the sample dataset: 10,000 stored trades and related tables, covering four days and five venues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    """Path to a dataset ten times the sample size, large enough to distinguish model performance from chance."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd-market"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-market"))


@pytest.fixture(scope="module", params=["sample_market", "odd_market"])
def market(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    with settings(spark, SMALL_BLOCK_CONF):
        yield
