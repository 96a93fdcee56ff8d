"""Each job with reference SQL returns the same rows as DuckDB over the tables."""

import pytest

from claimflow.catalog import JOBS
from claimflow.plans.sql import reference_sql, reference_sql_names
from tests.oracle import assert_same

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_mid(spark, tables_mid, name):
    assert_same(JOBS[name](spark, tables_mid), tables_mid, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, tables_odd, name):
    assert_same(JOBS[name](spark, tables_odd), tables_odd, reference_sql(name))
