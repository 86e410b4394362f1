import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beaconlake.session import build_session
from beaconlake.sources.warehouse import Warehouse
from tests import made_up
from tests.support import STRESS_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    with configured(spark, STRESS_CONF):
        yield spark


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), catalog_prefix=f"{tmp_path.name}_"
    )


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_fleet()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
