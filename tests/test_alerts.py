"""Arrears alerts against a loop over all monitored reports in the order they landed."""

import pytest
from pyspark.sql import functions as F

from reportcut import jobs
from reportcut import layouts as L
from reportcut.functions import rules as R
from reportcut.plans import histories as H
from reportcut.streaming import alerts as AL
from reportcut.streaming import reports as ST


def plain_alerts(reports):
    lines = H.typed_rows(H.report_bodies(reports).where("subjects_sin is not null"), L.TRADE_CHECK)
    rows = lines.select("loaded_at", "id", "file_date", "subjects_sin", R.strip(F.col("member_number")), R.strip(F.col("account_number")), "day_counter_90")
    counters = {}
    for loaded_at, report, file_date, *account, counter in rows.collect():
        if account[1] and account[2] and counter is not None:
            key = (loaded_at, report, *account)
            counters[key] = file_date, max(counter, counters.get(key, (None, 0))[1])
    highest, alerts = {}, set()
    for (loaded_at, report, *account), (file_date, counter) in sorted(counters.items()):
        before = highest.get(tuple(account))
        if before is not None and counter > before:
            alerts.add((*account, report, file_date, loaded_at, before, counter))
        highest[tuple(account)] = max(counter, before or 0)
    return alerts


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_equals_a_loop_over_all_reports(spark, data_root, sf):
    want = plain_alerts(jobs.monitored_reports(spark, f"{data_root}/{sf}"))
    got = [tuple(r) for r in jobs.stream_arrears_alerts(spark, f"{data_root}/{sf}").collect()]
    assert len(got) == len(want) and set(got) == want


def test_batches_restarts_and_copies_change_nothing(spark, sf001, scratch):
    reports = jobs.monitored_reports(spark, sf001).where(F.col("file_date") < "2022-07-01")
    cuts = ["2000-01-01", "2021-06-01", "2021-09-15", "2022-02-01", "2100-01-01"]
    found = None
    for first, last in zip(cuts, cuts[1:]):
        landed = reports.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < last))
        # Every delivery also repeats some earlier reports.
        again = reports.where((F.col("loaded_at") < first) & (F.crc32("id") % 5 == 0))
        landed.unionByName(again).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        found = AL.run_arrears_alerts(ST.read_report_stream(spark, f"{scratch}/landed"), f"{scratch}/alerts", f"{scratch}/progress")
    got = [tuple(r) for r in found.collect()]
    want = plain_alerts(reports)
    assert want and len(got) == len(want) and set(got) == want
