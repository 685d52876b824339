"""Physical plan checks: parsing stays in the JVM, typed tables do not
shuffle, and predicates and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from reportcut import jobs
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def stored_reports(spark, sf001, tmp_path_factory):
    """The report table stored as several files, as a large source would be."""
    folder = str(tmp_path_factory.mktemp("stored") / "credit_reports")
    jobs.reports(spark, sf001).repartition(8).write.parquet(folder)
    return SR.read_reports(spark, folder)


@pytest.mark.parametrize("name", ["trade_check", "employment", "foreign_bureau", "bureau_score"])
def test_typed_table_is_one_stage_without_python(stored_reports, name):
    screened = SR.full_reports(SR.scan_month(stored_reports, 2024, 2))
    plan = _plan(TB.typed_table(screened, name))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_gets_month_bounds_screening_and_pruning(stored_reports):
    screened = SR.full_reports(SR.scan_month(stored_reports, 2024, 2))
    plan = _plan(TB.header_typed(screened))
    assert "GreaterThanOrEqual(file_date,2024-02-01)" in plan
    assert "LessThanOrEqual(file_date,2024-02-29)" in plan
    assert "StringContains(file_raw_content,FULL)" in plan
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    ["trade_check_raw", "header_raw", "segment_quality_by_month", "score_change_between_pulls", "unknown_member_numbers"],
)
def test_no_python_evaluation_anywhere(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
