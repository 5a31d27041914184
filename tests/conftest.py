"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests.made_up import make_edge_case_tables, write_tables
from tests.support import data_dir, large_table_settings
from trackcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        # On tables this small, the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_data():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    with large_table_settings(spark):
        yield
