"""Shared fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from sectorloom.session import get_session
from sectorloom.sources import buckets
from tests import awkward


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override a session setting for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value: object) -> None:
            if (previous_value := spark.conf.get(key, None)) is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def small_buckets(setting: Callable[[str, object], None]) -> None:
    """Lower the bucket size to a few kilobytes so small keyed tables behave like large ones."""
    setting(buckets.MIN_BYTES_KEY, 4_000)
