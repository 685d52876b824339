"""Loads: stored tables equal the monthly queries, reruns replace, resumed
loads equal clean ones, dry runs write nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reportcut import jobs
from reportcut import layouts as L
from reportcut.plans import loads as LD
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR
from tests.compare import rows_of_spark
from tests.reports_fixture import block, frame, golden_report, report_row


def _stored(spark, dest, target, month):
    df = spark.read.parquet(f"{dest}/{target}")
    return df.where(F.col("file_month").cast("string") == month).drop("file_month", "load_batch")


def test_monthly_typed_load_equals_queries_and_reruns_replace(spark, sf001, scratch):
    result = {(r[0], r[1]): r[2] for r in jobs.monthly_load_typed(spark, sf001, destination=scratch).collect()}
    assert ("header", "202402") in result
    for name in ["address", "trade_check", "bureau_score"]:
        want = rows_of_spark(jobs.typed_month_table(spark, sf001, name, 2024, 2))
        assert rows_of_spark(_stored(spark, scratch, name, "202402")) == want
        assert result[(name, "202402")] == sum(want.values())
    # Empty segment tables are not reported as written.
    assert all(n > 0 for (t, _), n in result.items() if t != "header")
    again = {(r[0], r[1]): r[2] for r in jobs.monthly_load_typed(spark, sf001, destination=scratch).collect()}
    assert again == result
    assert _stored(spark, scratch, "trade_check", "202402").count() == result[("trade_check", "202402")]
    ledger = LD.read_written_ledger(spark, scratch)
    statuses = {r["status"] for r in ledger.collect()}
    assert statuses == {"started", "done", "skipped_empty"}


def test_rerun_clears_a_month_that_became_empty(spark, scratch):
    with_trade = [report_row("R1", golden_report())]
    LD.load_typed(frame(spark, with_trade), scratch, (2024, 2), tables=["trade_check"], header=False)
    assert _stored(spark, scratch, "trade_check", "202402").count() == 1
    # The same month now carries no trade line: its partition must be emptied.
    no_trade = [report_row("R1", block(320, {0: "FULL"}))]
    out = LD.load_typed(frame(spark, no_trade), scratch, (2024, 2), tables=["trade_check"], header=False)
    assert out.count() == 0
    assert _stored(spark, scratch, "trade_check", "202402").count() == 0


def test_backfill_months_equal_single_month_loads(spark, sf001, scratch):
    result = jobs.backfill_typed(spark, sf001, (2024, 1), (2024, 3), destination=scratch)
    months = {r["file_month"] for r in result.where("target_table = 'header'").collect()}
    assert months == {"202401", "202402", "202403"}
    for month in (1, 2, 3):
        want = rows_of_spark(jobs.typed_month_table(spark, sf001, "inquries", 2024, month))
        assert rows_of_spark(_stored(spark, scratch, "inquries", f"2024{month:02d}")) == want


def test_monthly_raw_load_header_last_and_tables_equal(spark, sf001, scratch):
    result = jobs.monthly_load_raw(spark, sf001, destination=scratch, tables=["address", "bureau_score"])
    targets = [r["target_table"] for r in result.collect()]
    assert targets[-1] == "header"
    want = rows_of_spark(jobs.address_raw(spark, sf001))
    assert rows_of_spark(_stored(spark, scratch, "address", "202402")) == want
    head = _stored(spark, scratch, "header", "202402")
    assert {"address_nrecords", "address_flag", "bureau_score_flag"} <= set(head.columns)
    assert "name_flag" not in head.columns


def test_resume_loads_only_unfinished_and_then_nothing(spark, sf001, scratch):
    history = jobs.load_ledger(spark, sf001)
    reports = jobs.reports(spark, sf001)
    first = LD.resume_load(reports, [history], scratch, L.TYPED, 2024, 8)
    loaded = {r["target_table"] for r in first.collect()}
    finished = LD.finished_targets(history, L.TYPED, "202408")
    assert loaded == set(L.target_names(L.TYPED)) - finished
    assert LD.resume_load(reports, [history], scratch, L.TYPED, 2024, 8).count() == 0


def test_resumed_load_equals_clean_load(spark, sf001, scratch):
    reports = jobs.reports(spark, sf001)
    clean = f"{scratch}/clean"
    written = {r["target_table"] for r in LD.load_typed(reports, clean, (2024, 2)).collect()}
    broken = f"{scratch}/broken"
    # A load that stopped after its first three tables.
    LD.load_typed(reports, broken, (2024, 2), tables=["address", "name", "death"], header=False)
    LD.resume_load(reports, [], broken, L.TYPED, 2024, 2)
    for target in written:
        got = rows_of_spark(_stored(spark, broken, target, "202402"))
        assert got == rows_of_spark(_stored(spark, clean, target, "202402")), target


def test_dry_run_counts_match_tables_of_the_sample(spark, sf001):
    counts = {r["table_name"]: r["rows"] for r in jobs.dry_run_sample(spark, sf001, n=20).collect()}
    assert set(counts) == set(L.target_names(L.TYPED))
    sample = SR.full_reports(SR.sample_reports(SR.scan_month(jobs.reports(spark, sf001), 2024, 2), 20))
    assert counts["header"] == sample.count()
    assert counts["trade_check"] == TB.typed_table(sample, "trade_check").count()
    raw = {r["table_name"]: r["rows"] for r in jobs.dry_run_sample(spark, sf001, n=20, profile=L.RAW).collect()}
    assert set(raw) == set(L.target_names(L.RAW))


def test_resumed_raw_header_carries_every_table(spark, sf001, scratch):
    reports = jobs.reports(spark, sf001)
    # Every raw segment table is already done; only the header is left.
    LD.load_raw(reports, scratch, (2024, 2), header=False)
    out = LD.resume_load(reports, [], scratch, L.RAW, 2024, 2)
    assert [r["target_table"] for r in out.collect()] == ["header"]
    head = _stored(spark, scratch, "header", "202402")
    want = jobs.header_raw(spark, sf001)
    assert head.columns == want.columns
    assert rows_of_spark(head) == rows_of_spark(want)


def test_raw_range_equals_its_single_months(spark, sf001, scratch):
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    tables = ["address", "trade_check"]
    result = jobs.backfill_raw(spark, sf001, (2023, 12), (2024, 2), whole, tables)
    assert {r["file_month"] for r in result.where("target_table = 'header'").collect()} == {"202312", "202401", "202402"}
    for year, month in ((2023, 12), (2024, 1), (2024, 2), (2024, 1)):
        jobs.monthly_load_raw(spark, sf001, year, month, parts, tables)
    for target in [*tables, "header"]:
        want = rows_of_spark(spark.read.parquet(f"{parts}/{target}"))
        assert want and rows_of_spark(spark.read.parquet(f"{whole}/{target}")) == want
    assert jobs.backfill_raw(spark, sf001, (2024, 2), (2024, 1), f"{scratch}/none").count() == 0


def test_appends_add_only_what_landed_since(spark, scratch, monkeypatch):
    old = [report_row("R1", golden_report()), report_row("R2", golden_report(), dt.date(2024, 3, 1))]
    LD.load_typed(frame(spark, old), scratch, (2024, 2))
    now = dt.datetime.now(dt.timezone.utc)
    landed = frame(spark, [*old, report_row("R3", golden_report(), loaded_at=now), report_row("R4", None, loaded_at=now)])
    result = {(r[0], r[1]): r[2] for r in LD.append_new_reports(landed, [], scratch).collect()}
    assert result["header", "202402"] == result["trade_check", "202402"] == 1
    # No load had March yet, so all of it is new.
    assert result["header", "202403"] == 1
    full = f"{scratch}/full"
    LD.load_typed(landed, full, (2024, 2), (2024, 3))
    for target in ("header", "trade_check", "employment"):
        want = rows_of_spark(LD.stored_table(spark, full, target))
        assert rows_of_spark(LD.stored_table(spark, scratch, target)) == want
    assert LD.append_new_reports(landed, [], scratch).count() == 0
    assert LD.stored_table(spark, scratch, "header").count() == 3

    # Runs that stopped before they were logged write the same batch again.
    again = f"{scratch}/again"
    monkeypatch.setattr(LD, "read_written_ledger", lambda *_: None)
    for _ in range(2):
        LD.append_new_reports(landed, [], again)
    assert rows_of_spark(LD.stored_table(spark, again, "header")) == rows_of_spark(LD.stored_table(spark, full, "header"))


def test_failed_load_is_logged(spark, scratch):
    broken = frame(spark, [report_row("R1", golden_report())]).withColumn("file_name", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        LD.load_typed(broken, scratch, (2024, 2), tables=[])
    events = LD.read_written_ledger(spark, scratch).collect()
    assert {(r["target_table"], r["status"]) for r in events} == {("header", "started"), ("header", "failed")}


def test_screened_out_reports_of_a_month_take_one_file(spark, scratch):
    rows = [report_row(f"R{i}", "no marker of a body", file_date=dt.date(2024, 2 + i % 2, 5)) for i in range(40)]
    LD.load_typed(frame(spark, rows).repartition(8), scratch, (2024, 2), (2024, 3))
    stored = LD.stored_table(spark, scratch, LD.SCREENED_OUT)
    assert stored.count() == 40 and len(stored.inputFiles()) == 2
