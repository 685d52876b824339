"""Stored tables without rows, blank creditor text, and gaps in the ledger."""

from pyspark.sql import functions as F

from reportcut import jobs
from reportcut import layouts as L
from reportcut.plans import analytics, loads, tables
from reportcut.sources import reports as SR
from reportcut.streaming import reports as ST
from tests.compare import rows_of_spark


def secured_loan(creditor: str) -> str:
    """A made-up report whose only segment is a secured loan."""
    segment = "FM ".ljust(80) + creditor
    return "FULL".ljust(320) + segment


def test_blank_creditor_text_is_kept_and_a_missing_one_not(spark):
    rows = [("1", secured_loan(" " * 60)), ("2", secured_loan("")), ("3", secured_loan("12 A ST")), ("4", secured_loan("A ST"))]
    reports = spark.createDataFrame(rows, "id string, mfile string").withColumn("file_date", F.lit("2024-02-01").cast("date"))
    kept = tables.typed_table(reports, "secured_loan").select("bus_ptnr").collect()
    assert {r.bus_ptnr for r in kept} == {"1", "3"}


def test_month_without_reports_leaves_a_readable_header(spark, sf0001, scratch):
    loads.load_typed(jobs.reports(spark, sf0001), scratch, (2001, 1), tables=["address"])
    assert spark.read.parquet(f"{scratch}/{L.HEADER}").count() == 0


def test_streamed_month_with_empty_tables(spark, sf0001, scratch):
    month = SR.scan_month(jobs.reports(spark, sf0001), 2024, 2)
    month.write.parquet(f"{scratch}/landed")
    stream = spark.readStream.schema(SR.REPORT_SCHEMA).parquet(f"{scratch}/landed")
    found = ST.run_load_reports(stream, f"{scratch}/out", f"{scratch}/progress")
    header = {r.rows_written for r in found.where(F.col("target_table") == L.HEADER).collect()}
    assert header == {SR.full_reports(month).count()}


def test_reloaded_month_replaces_what_was_streamed(spark, sf0001, scratch):
    reports = jobs.reports(spark, sf0001)
    reports.write.parquet(f"{scratch}/landed")
    stream = spark.readStream.schema(SR.REPORT_SCHEMA).parquet(f"{scratch}/landed")
    ST.run_load_reports(stream, f"{scratch}/out", f"{scratch}/progress")
    loads.load_typed(reports, f"{scratch}/out", (2024, 2))
    screened = SR.full_reports(reports)
    for target in ("inquries", "trade_check"):
        stored = loads.stored_table(spark, f"{scratch}/out", target).drop("file_month")
        assert rows_of_spark(stored) == rows_of_spark(tables.typed_table(screened, target))


def test_ledger_gaps(spark):
    rows = [("typed", "header", "202101", "done"), ("typed", "address", "202101", "failed"), ("typed", "name", "202101", "started")]
    ledger = spark.createDataFrame(rows, "profile string, target_table string, file_month string, status string")
    found = {(r.profile, r.target_table): r.state for r in analytics.load_ledger_gaps(ledger, (2021, 1), (2021, 1)).collect()}
    assert len(found) == 42 and ("typed", "header") not in found
    assert (found["typed", "address"], found["typed", "name"], found["raw", "header"]) == ("failed", "started", "absent")
    assert analytics.load_ledger_gaps(ledger.limit(0), (2021, 1), (2021, 2)).count() == 86
