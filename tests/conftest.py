"""Shared fixtures for Spark sessions and sample tables."""

import os
from pathlib import Path

import pytest

from tests import samples
from yieldloom.operators.joins import BROADCAST_BYTES_SETTING
from yieldloom.operators.partitioning import SMALL_TABLE_SETTING
from yieldloom.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session with broadcast joins and small-table optimizations disabled, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    for setting in (
        BROADCAST_BYTES_SETTING,
        SMALL_TABLE_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(setting, "-1")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_sources(
        tmp_path_factory.mktemp("awkward"), **samples.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return samples.write_sources(
        tmp_path_factory.mktemp("learnable"), **samples.make_learnable_tables()
    )
