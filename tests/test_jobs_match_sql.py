"""Tests that every job with reference SQL returns exactly the same result as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from spanloom.plans.catalog import JOBS
from tests.support import rows
from tests.support.compare import assert_same_table, connect


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def assert_matches_sql(spark, name: str, data_dir: str) -> int:
    result = JOBS[name](spark, data_dir).toArrow()
    assert_same_table(
        result, connect(data_dir).sql(get_reference_sql(name)).to_arrow_table()
    )
    return len(result)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return rows.write_tables(
        tmp_path_factory.mktemp("empty"), topology=[rows.node("a", 1)]
    )


@pytest.mark.in_parallel
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert assert_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.in_parallel
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables_without_auto_broadcast(spark, sample_dir, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(spark, name, sample_dir("sf0.001"))


@pytest.mark.in_parallel
@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    if get_reference_sql(name):
        assert_matches_sql(spark, name, empty_dir)
    else:
        assert not any(any(row) for row in JOBS[name](spark, empty_dir).collect())
