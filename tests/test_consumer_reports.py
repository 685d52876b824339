"""Inquiry bursts, shared residences and the portfolio summary against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reportcut import jobs
from reportcut.plans import analytics as A
from reportcut.plans import histories as H
from reportcut.plans import residences as RD
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR


def doubled(df):
    return df.unionByName(df.where("crc32(id) % 4 = 0"))


@pytest.mark.parametrize("gap", [0, 14, 60])
def test_bursts_equal_a_loop_with_a_much_asked_consumer(spark, sf0001, monkeypatch, gap):
    asked = H.consumer_inquiries(H.report_bodies(jobs.all_reports(spark, sf0001)))
    # A third of all inquiries are about one consumer, who is made up.
    busy = F.when(F.crc32("subjects_sin") % 3 == 0, F.lit("000000001")).otherwise(F.col("subjects_sin"))
    asked = asked.withColumn("subjects_sin", busy).distinct()
    monkeypatch.setattr(H, "consumer_inquiries", lambda bodies: asked)
    days = defaultdict(list)
    for sin, date, member in asked.collect():
        days[sin].append((date, member))
    want = set()
    for sin, own in days.items():
        bursts = []
        for date, member in sorted(own):
            if not bursts or (date - bursts[-1][-1][0]).days > gap:
                bursts.append([])
            bursts[-1].append((date, member))
        want |= {(sin, b[0][0], b[-1][0], len(b), len({m for _, m in b})) for b in bursts}
    got = [tuple(r) for r in H.inquiry_bursts(jobs.all_reports(spark, sf0001), gap).collect()]
    assert len(got) == len(want) and set(got) == want


def test_repeated_reports_change_no_burst(spark, sf0001):
    reports = jobs.all_reports(spark, sf0001)
    assert set(H.inquiry_bursts(doubled(reports)).collect()) == set(H.inquiry_bursts(reports).collect())


def test_residences_equal_a_double_loop_with_one_busy_address(spark, monkeypatch):
    first = dt.date(2010, 1, 1)
    rows = []
    for i in range(240):
        begin = first + dt.timedelta(days=i * 7919 % 4000)
        street = "1" if i % 3 == 0 else str(i % 20)
        rows.append((f"{i:09d}", street, "ELM", "TOR", "ON", "A1A1A1", begin, begin + dt.timedelta(days=i * 31 % 900)))
    rows.append(("900000000", "1", "ELM", "TOR", "ON", "A1A1A1", first, first))
    rows.append(("900000001", "1", "ELM", "TOR", "ON", "A1A1A1", first, first))
    schema = "subjects_sin string, " + ", ".join(f"{c} string" for c in H.ADDRESS) + ", begin date, end date"
    monkeypatch.setattr(RD, "stays", lambda reports, most: spark.createDataFrame(rows, schema))
    want = set()
    for a, b in combinations(rows, 2):
        start, end = max(a[6], b[6]), min(a[7], b[7])
        if a[1:6] == b[1:6] and start <= end:
            want.add((*a[1:6], min(a[0], b[0]), max(a[0], b[0]), start, end))
    got = [tuple(r) for r in RD.shared_residences(None).collect()]
    assert len(got) == len(want) and set(got) == want


def test_stays_begin_with_the_month_they_name(spark, sf001):
    reports = jobs.all_reports(spark, sf001)
    want = {}
    for r in H.consumer_addresses(reports, 4, ["residence_since"]).where("segment_code = 'CA'").collect():
        since, days = r.residence_since, [r.file_date]
        if since and len(since) == 6 and since.isascii() and since.isdigit() and since[:4] > "0000" and "01" <= since[4:] <= "12":
            month = dt.date(int(since[:4]), int(since[4:]), 1)
            days += [month] * (month <= r.file_date)
        key = (r.subjects_sin, *[r[c] for c in H.ADDRESS])
        begin, end = want.get(key, (dt.date.max, dt.date.min))
        want[key] = min(begin, *days), max(end, r.file_date)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in RD.stays(doubled(reports)).collect()} == want


def test_every_level_of_the_portfolio_counts_each_consumer_once(spark, sf0001):
    reports, partners = jobs.reports(spark, sf0001), jobs.partners(spark, sf0001)
    screened = SR.full_reports(reports)
    places = {r.business_partner_id: (r.industry, r.province) for r in partners.collect()}
    late = {(r.bus_ptnr, r.file_date) for r in TB.typed_table(screened, "trade_check").where("day_counter_90 >= 1").collect()}
    groups = defaultdict(lambda: (set(), set(), set()))
    for r in TB.header_typed(screened).withColumn("sin", A.consumer_sin(F.col("subjects_sin"))).collect():
        place = (f"{r.file_date:%Y%m}", *places.get(r.business_partner_id, ("UNKNOWN", "UNKNOWN")))
        for mask in range(8):
            ids, people, behind = groups[tuple(p if mask >> i & 1 else None for i, p in enumerate(place))]
            ids.add(r.id)
            people |= {r.sin} - {None}
            behind |= {r.sin} - {None} if (r.id, r.file_date) in late else set()
    want = {(*key, *map(len, sets)) for key, sets in groups.items()}
    got = [tuple(r) for r in jobs.PF.portfolio_summary(SR.full_reports(doubled(reports)), partners).collect()]
    assert len(got) == len(want) and set(got) == want
    assert jobs.PF.portfolio_summary(screened.where("false"), partners).collect() == []
