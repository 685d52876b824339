"""Appends search no more reports than they need."""

import datetime as dt

from reportcut import jobs
from reportcut import layouts as L
from reportcut.operators import segments as S
from reportcut.plans import loads as LD
from reportcut.sources import reports as SR


def test_only_reports_that_a_table_lacks_are_searched(spark, sf0001, scratch, monkeypatch):
    """January was loaded halfway, February never."""
    reports = jobs.reports(spark, sf0001).where("file_date between '2024-01-01' and '2024-02-29'")
    times = sorted(r.loaded_at for r in reports.where("file_date < '2024-02-01'").collect())
    since = times[len(times) // 2]
    loads = [(1, "typed", target, "202401", "done", 1, since, since) for target in L.target_names(L.TYPED)]
    searched = []
    search = S.find_segments

    def watched(rows, *args):
        searched.extend(rows.select("file_date", "loaded_at").collect())
        return search(rows, *args)

    monkeypatch.setattr(S, "find_segments", watched)
    LD.append_new_reports(reports, [spark.createDataFrame(loads, SR.LEDGER_SCHEMA)], scratch)
    new = [r for r in SR.full_reports(reports, keep_loaded_at=True).collect() if r.file_date >= dt.date(2024, 2, 1) or r.loaded_at > since]
    assert len(searched) == len(new) > 0
    assert LD.stored_table(spark, scratch, L.HEADER).count() == len(new)
