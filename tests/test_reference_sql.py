"""Jobs agree with their reference SQL (DuckDB) on the smallest scale and on the odd tables."""

import pytest

from ledgerlake import jobs, reference_sql

from .helpers import assert_same_rows, duck_views

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, name):
    _compare(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    _compare(spark, odd_dir, name)


def _compare(spark, data_dir, name):
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    want = duck_views(data_dir).execute(reference_sql.statement(name)).df()
    cols = list(got.columns)
    assert sorted(want.columns) == sorted(cols)
    assert_same_rows(got, want, cols)
