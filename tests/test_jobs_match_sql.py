"""Tests that every job with a reference SQL query returns the same result as that query."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from holdfast.catalog import JOBS
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)


def _collect_sql_test_cases() -> list:
    cases = []
    for name, job in JOBS.items():
        module = f"{job.__module__}_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            cases.append(pytest.param(job, sql, id=name))
    return cases


pytestmark = pytest.mark.parametrize(("job", "sql"), _collect_sql_test_cases())


def test_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


def test_matches_sql_on_messy_tables_with_many_partitions(spark, messy_dir, job, sql):
    with settings(spark, CLUSTER_LIKE_CONF):
        result = job(spark, messy_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, sql, messy_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
