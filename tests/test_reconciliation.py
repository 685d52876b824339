"""The audit finds single rows that were changed, lost or doubled in stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reportcut import jobs
from reportcut.plans import loads as LD
from reportcut.plans import reconciliation
from reportcut.plans.reconciliation import load_reconciliation


@pytest.fixture(scope="module")
def loaded(spark, sf0001, tmp_path_factory):
    reports = jobs.reports(spark, sf0001).where("file_date between '2024-01-01' and '2024-04-30'")
    folder = str(tmp_path_factory.mktemp("loaded"))
    LD.load_typed(reports, folder, (2024, 1), (2024, 4))
    return reports, folder


def rewritten(spark, folder, change):
    """The month of March of the trade lines with a change to its first line."""
    path = f"{folder}/trade_check"
    rows = spark.read.parquet(path).where("file_month = 202403").drop("file_month", "load_batch").collect()
    schema = spark.read.parquet(path).drop("file_month", "load_batch").schema
    spark.createDataFrame(change(rows), schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/file_month=202403/load_batch=full")
    return rows


def test_a_full_load_has_no_differences(loaded):
    assert load_reconciliation(*loaded).collect() == []


@pytest.mark.parametrize("fault, missing, surplus", [("changed", 1, 1), ("lost", 1, 0), ("doubled", 0, 1)])
def test_one_faulty_row_is_found_in_its_month(spark, loaded, fault, missing, surplus):
    reports, folder = loaded

    def change(rows):
        first = rows[0].asDict() | {"past_due": rows[0].balance, "balance": rows[0].past_due, "terms": -1}
        return {"changed": [tuple(first.values()), *rows[1:]], "lost": rows[1:], "doubled": [rows[0], *rows]}[fault]

    before = rewritten(spark, folder, change)
    found = load_reconciliation(reports, folder).collect()
    rewritten(spark, folder, lambda _: before)
    n = len(before)
    assert [tuple(r) for r in found] == [("trade_check", "202403", n + surplus - missing, n, missing, surplus)]


def test_missing_tables_and_reports(spark, loaded, scratch):
    reports, folder = loaded
    none_stored = load_reconciliation(reports, scratch)
    assert none_stored.count() > 4 and none_stored.where("stored_rows > 0 or surplus_rows > 0").isEmpty()
    gone = load_reconciliation(reports.where(F.lit(False)), folder)
    assert gone.count() == none_stored.count() and gone.where("missing_rows > 0").isEmpty()


def test_only_months_that_differ_are_kept(loaded, monkeypatch):
    kept = []
    monkeypatch.setattr(reconciliation, "reliable_checkpoint", lambda rows: kept.append(rows.count()) or rows)
    reports, folder = loaded
    load_reconciliation(reports.where("file_date >= '2024-04-01' or file_date < '2024-03-01'"), folder)
    assert len(kept) == 19 and set(kept) <= {0, 1} and sum(kept)
