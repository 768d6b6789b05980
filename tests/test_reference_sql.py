"""Every job with a reference statement returns exactly that statement's rows at sf0.01."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from peerscope.plans import analysis, audit, jobs, reference_sql, reporting, warehouse

MODULES = (jobs, audit, reporting, warehouse, analysis)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference(spark, sf001, con, name):
    sql = reference_sql.statement(name)
    columns = con.sql(sql).columns
    got = rows_of_spark(job(name)(spark, sf001), columns)
    want = rows_of_duck(con, sql, columns)
    only_spark, only_duck, n_spark, n_duck = diff(got, want)
    assert (n_spark, n_duck) == (0, 0), (only_spark, only_duck)
