"""Each job with a reference SQL file gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from careflow import jobs
from careflow.plans.reference_sql import load_reference_sql
from tests.compare import assert_same

SQL = load_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, SQL[name])
