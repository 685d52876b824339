"""Arrears risk: the right moves, a useful ranking, and no look ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reportcut import jobs
from reportcut.plans import histories as H
from reportcut.plans import risk as RK

CUTOFF = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def reports(spark, sf001):
    return jobs.monitored_reports(spark, sf001)


@pytest.fixture(scope="module")
def rated(reports):
    return {tuple(r)[:4]: r for r in RK.account_arrears_risk(reports.unionByName(reports.where("crc32(id) % 3 = 0")), CUTOFF).collect()}


def test_moves_are_those_of_a_loop(reports, rated):
    pulls = {}
    for r in H.account_lines(reports, ["day_counter_30"]).orderBy(F.desc("order_in_segment")).collect():
        pulls.setdefault((r.subjects_sin, r.member_number, r.account_number), {})[r.file_date, r.id] = r.day_counter_30
    want = {}
    for account, own in pulls.items():
        steps = sorted(own.items())
        for ((_, report), before), ((date, _), after) in zip(steps, steps[1:]):
            if date >= CUTOFF and None not in (before, after):
                want[*account, report] = int(after > before)
    assert want and {key: r.fell_behind for key, r in rated.items()} == want


def test_accounts_that_fall_behind_rank_higher(rated):
    behind, others = ([r.risk for r in rated.values() if r.fell_behind == x] for x in (1, 0))
    right = sum((a > b) + (a == b) / 2 for a in behind for b in others)
    assert right >= 0.75 * len(behind) * len(others)
    assert all(0 <= r.risk <= 1 for r in rated.values())


def test_later_reports_change_no_earlier_risk(reports, rated):
    shown = F.when(F.col("file_date") >= "2024-05-01", F.regexp_replace("file_raw_content", "TC ", "T_ ")).otherwise(F.col("file_raw_content"))
    changed = RK.account_arrears_risk(reports.withColumn("file_raw_content", shown), CUTOFF).collect()
    assert changed
    for r in changed:
        assert r.risk == pytest.approx(rated[tuple(r)[:4]].risk, abs=1e-6)


def test_nothing_to_learn_from(reports):
    assert {r.risk for r in RK.account_arrears_risk(reports, dt.date(2000, 1, 1)).collect()} == {0.5}
    assert RK.account_arrears_risk(reports.where("false"), CUTOFF).collect() == []
