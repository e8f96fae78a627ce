import os
from pathlib import Path

import pytest

from tastevin.runtime import build_session
from tests.support import settings

# The tests run thousands of tiny jobs, so startup overhead dominates their runtime.
TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scattered(spark, monkeypatch):
    """Force even tiny shuffles to use many partitions, as they would at scale."""
    monkeypatch.setattr("tastevin.operators.ordering.RUN_ROWS", 4)
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "13",
    }
    with settings(spark, overrides):
        yield
