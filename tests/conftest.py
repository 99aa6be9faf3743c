"""Shared test fixtures. TEST_DATA_DIR points to the directory containing the sample extracts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from starkeep.operators.sizing import SMALL_BYTES_SETTING
from starkeep.session import build_session
from starkeep.sources.warehouse import Warehouse
from tests import extracts

pytest.register_assert_rewrite("tests.comparing")

settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
settings.load_profile("spark")

# Force every operator onto its code path for data too large to broadcast.
LARGE_TABLE_SETTINGS = {
    SMALL_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a daylight saving time zone. Results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    for name, value in LARGE_TABLE_SETTINGS.items():
        configure(name, value)


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _sample_extract(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the extract {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def usual_extract() -> str:
    return _sample_extract("sf0.001")


@pytest.fixture(scope="session")
def larger_extract() -> str:
    """Return the path of an extract with enough trips to train models."""
    return _sample_extract("sf0.01")


@pytest.fixture(scope="session")
def odd_extract(usual_extract, tmp_path_factory) -> str:
    return extracts.make_edge_case_extract(
        usual_extract, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_extract(usual_extract, tmp_path_factory) -> str:
    return extracts.make_empty_extract(usual_extract, tmp_path_factory.mktemp("empty"))
