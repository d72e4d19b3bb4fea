"""Shared fixtures for the Spark session and the sample data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotewell.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = SparkSession.getActiveSession() or _new_session(
        tmp_path_factory.mktemp("spark")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.ROWS)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark session config values for the duration of one test."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


def _new_session(tmp_dir: Path) -> SparkSession:
    java_options = (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1"
    )
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so the tests run in one with a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session
