from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.store import TableStore
from tests.builders import NON_UTC_TIMEZONE_CONF, NO_BROADCAST_CONF, settings

# Thousands of tiny jobs do not benefit from the C2 JIT compiler or a large young generation.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def foreign_zone(spark):
    with settings(spark, NON_UTC_TIMEZONE_CONF):
        yield
