"""Each model equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_over, duckdb_rows, spark_rows
from tillwright import jobs
from tillwright.operators.sql import reference_sql

SQL = reference_sql()


def job(name):
    return getattr(jobs, name)


def test_every_reference_has_a_job():
    missing = [n for n in SQL if not callable(getattr(jobs, n, None))]
    assert not missing


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duckdb_over(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duckdb_over(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_small_tables(spark, small_dir, small_con, name):
    cols, expected = duckdb_rows(small_con, SQL[name])
    df = job(name)(spark, small_dir)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(expected, got)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_on_odd_rows(spark, odd_dir, odd_con, name):
    cols, expected = duckdb_rows(odd_con, SQL[name])
    got = spark_rows(job(name)(spark, odd_dir))
    assert got == expected, diff(expected, got)
