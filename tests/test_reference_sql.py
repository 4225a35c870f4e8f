"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from erpfabric import jobs
from erpfabric.plans.sql import ORACLE_SQL
from frames import diff, duck, rows_of_duck, rows_of_spark

NAMES = sorted(ORACLE_SQL)


def _check(spark, root, name):
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    _, exp = rows_of_duck(duck(root), ORACLE_SQL[name])
    problems = diff(got, exp)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_sample(spark, small, name):
    _check(spark, small, name)


# The odd sample holds SAP prices that fail the load's not-null rule, so these two loads
# must raise there (see test_jobs).
GATED = {"procurement_mart_sap", "procurement_mart_all_sources"}


@pytest.mark.parametrize("name", sorted(set(NAMES) - GATED))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def test_every_job_with_sql_exists():
    for name in NAMES:
        assert callable(getattr(jobs, name))
