"""Shared fixtures for Spark sessions, warehouses and sample tables."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from loadstone import RunContext, Warehouse, build_session
from loadstone.operators.running import HOT_KEY_SETTING
from tests.sample_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
    }
    # Allow one retry per task, so that tests can verify that retries are safe.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """A session with hot-key splitting and non-default settings that must not affect results."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_SETTING, "1")
    return session


@pytest.fixture(params=["spark", "awkward_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def harsh_tables(small_tables, tmp_path_factory) -> str:
    return write_dirty_copy(small_tables, tmp_path_factory.mktemp("harsh"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run() -> RunContext:
    return RunContext("2024-01-02", datetime(2024, 1, 3, 2))
