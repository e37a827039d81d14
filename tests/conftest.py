"""Shared fixtures: one local Spark session, and the folders of the test tables."""

from __future__ import annotations

import tempfile

import pytest

from sample_tables import data_dir
from tidelog.session import build_session

@pytest.fixture(scope="session")
def spark():
    spark = build_session(
        "tidelog-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "4g"},
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidelog-tests-"))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")
