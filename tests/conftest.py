"""Shared fixtures for the Spark session and test data folders."""

import os
import time
from pathlib import Path

import pytest

from feederlake.session import build_session
from feederlake.sources.lake import Lake
from tests.awkward import write_edge_case_dataset

# Tests run many short jobs, for which the JVM's optimising JIT compiler costs more than it saves.
_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which queries are compared with their SQL",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session to expose time zone dependence. Timestamps are collected in UTC."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _QUICK_START_JVM,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root, request):
    return str(data_root / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_dataset(path, seed=1)
    return path


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
