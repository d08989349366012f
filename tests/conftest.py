"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from countwise.operators.lookup import BROADCAST_BUDGET_SETTING
from countwise.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Tests run thousands of tiny queries, too short to benefit from the JVM's optimising JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with about 2,000 training lines."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Sample tables with about 20,000 training lines, enough to measure accuracy."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case tables with nulls, duplicates, ties, ragged rows and unusual text."""
    return made_up.write_tables(
        made_up.generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def limit_broadcasts(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Override the broadcast budget for one test so small models use the large-model code path."""
    yield lambda n_bytes: spark.conf.set(BROADCAST_BUDGET_SETTING, n_bytes)
    spark.conf.unset(BROADCAST_BUDGET_SETTING)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
