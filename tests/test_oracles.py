"""Each job that has a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from reportcut import jobs
from reportcut.plans.oracles import oracle_statements
from tests.compare import diff, rows_of_duck, rows_of_spark

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf001, name):
    job = getattr(jobs, name)
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_duck(sf001, STATEMENTS[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_dirty_tables(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = str(data_root / "odd")
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(folder, STATEMENTS[name])
    assert got == want, diff(got, want)
