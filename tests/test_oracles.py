"""Every job that has a DuckDB statement of its result must agree with it, on the
regular sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

import pytest

from clickrank.plans import catalogue
from tests.oracle import assert_same, data_dir

JOBS = {name: (fn, sql) for name, (fn, sql) in sorted(catalogue().items()) if sql}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    fn, sql = JOBS[name]
    assert_same(fn(spark, data_dir(folder)), sql, data_dir(folder))
