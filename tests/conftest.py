"""Fixtures for the shared local SparkSession and the input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spanloom.session import build_session, setting
from spanloom.sources.scratch import scratch_scope
from tests.support import awkward_tables, parallel


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not parallel.is_parallel_case(pyfuncitem):
        return None
    parallel.await_case(pyfuncitem)
    return True


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark = build_session(
        "spanloom-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny queries, for which the optimizing JIT only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared SparkSession and clean up the test's staged data on teardown."""
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark settings for the duration of one test."""
    with ExitStack() as stack:

        def apply_settings(settings: dict[str, str]) -> None:
            for key, value in settings.items():
                stack.enter_context(setting(spark, key, value))

        yield apply_settings


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins so that joins run as they would at cluster scale."""
    configure(parallel.NO_BROADCASTS)


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor, such as ``sf0.01``, to its sample directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with ties, duplicates, cycles, boundary values and malformed rows."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))
