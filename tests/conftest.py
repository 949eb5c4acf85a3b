from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickgauge.operators.skew import SAMPLE_FRACTION_SETTING
from clickgauge.session import build_session, overridden
from clickgauge.sources.store import Store
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a non-UTC session time zone to verify that no result depends on it.
    session = build_session(
        "clickgauge tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests read stage metrics, and Spark evicts skipped stages first regardless of age.
            "spark.ui.retainedStages": "100000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    """Return the path of a dataset large enough to evaluate estimates and models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def exact_hot_keys(spark):
    """Detect hot keys without sampling, so that small tables also exercise skew handling."""
    with overridden(spark, {SAMPLE_FRACTION_SETTING: "1"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
