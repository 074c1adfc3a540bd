"""Run a module's Spark tests concurrently.

Queries on tiny tables are dominated by single-threaded query planning. Tests in a module that are
marked ``in_parallel`` and use ``spark`` therefore run in a thread pool, each with its own session,
and are reported separately. Any other fixtures they use must be module-scoped or wider, or be
provided by :func:`_run`.
"""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spanloom.sources.scratch import scratch_scope

_FUTURE_KEY = pytest.StashKey[Future]()
_PER_CASE_FIXTURES = {"tmp_path", "configure", "as_if_large"}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def is_parallel_case(case: pytest.Function) -> bool:
    return bool(case.get_closest_marker("in_parallel")) and "spark" in case.fixturenames


def await_case(case: pytest.Function) -> None:
    """Wait for a case and re-raise any failure. A module's first case runs all selected cases."""
    if _FUTURE_KEY not in case.stash:
        with ThreadPoolExecutor(min(os.cpu_count() or 1, 6)) as pool:
            for item in case.session.items:
                if item.module is case.module and is_parallel_case(item):
                    values = _resolve_arguments(item, case.funcargs["request"])
                    item.stash[_FUTURE_KEY] = pool.submit(_run, item.function, values)
    case.stash[_FUTURE_KEY].result()


def _resolve_arguments(case: pytest.Function, request: pytest.FixtureRequest) -> dict:
    values = dict(case.callspec.params) if hasattr(case, "callspec") else {}
    shared = (
        inspect.signature(case.function).parameters.keys()
        - values.keys()
        - _PER_CASE_FIXTURES
    )
    values |= {name: request.getfixturevalue(name) for name in shared}
    return {
        **values,
        "tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("case"),
    }


def _run(test, values: dict) -> None:
    spark = values["spark"].newSession()
    param_names = inspect.signature(test).parameters

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)

    if "as_if_large" in param_names:
        configure(NO_BROADCASTS)
    values = {**values, "spark": spark, "configure": configure, "as_if_large": None}
    with scratch_scope(spark):
        test(**{name: values[name] for name in param_names})
