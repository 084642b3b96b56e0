import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from annals.session import build_session
from annals.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, NON_UTC_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Pin the core count, since hot key detection depends on it.
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(odd_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def foreign_zone(spark):
    with configured(spark, NON_UTC_CONF):
        yield
