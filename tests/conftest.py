"""Shared fixtures: one Spark session for all tests, and a fresh lake and raw directory per test."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.builders import Shop
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Tests run thousands of tiny plans once each, so the optimising JIT compiler isn't worth its overhead.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = build_session(
        "tillhouse-tests", "local[*]", SESSION_SETTINGS | catalog_settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path / "raw")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_raw_tables(tmp_path_factory.mktemp("awkward"), seed=1)
