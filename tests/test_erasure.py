"""Erasing persons from stored tables: whole reports go, all else stays."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from reportcut import layouts as L
from reportcut.plans import erasure as ER
from reportcut.plans import loads as LD
from tests.compare import rows_of_spark
from tests.reports_fixture import frame, golden_report, report_row

SIN = "123456782"


def with_sin(sin: str) -> str:
    """The golden report with an identity number made up for the test."""
    at = next(f for f in L.HEADER_FIELDS if f.name == "subjects_sin").start + len("XX01 ")
    text = golden_report()
    return text[:at] + sin + text[at + len(sin) :]


@pytest.fixture()
def stored(spark, scratch):
    """R1 shows the person in one of its two months only; R2 and R3 are about others."""
    march = dt.date(2024, 3, 5)
    rows = [
        report_row("R1", with_sin(SIN)),
        report_row("R1", with_sin("999999998"), file_date=march),
        report_row("R2", with_sin("111111118")),
        report_row("R2", with_sin("111111118")),
        report_row("R3", golden_report(), file_date=dt.date(2024, 4, 1)),
    ]
    LD.load_typed(frame(spark, rows), f"{scratch}/out", (2024, 2), (2024, 4))
    return f"{scratch}/out"


def tables(spark, destination):
    found = {t: LD.stored_table(spark, destination, t) for t in L.target_names(L.TYPED)}
    return {t: rows_of_spark(df) for t, df in found.items() if df is not None}


def files(spark, destination, month):
    return {name for name in LD.stored_table(spark, destination, L.HEADER).inputFiles() if f"file_month={month}" in name}


def without(rows, report):
    return {t: {r: n for r, n in counted.items() if r[0] != report} for t, counted in rows.items()}


def test_all_rows_of_a_persons_reports_go(spark, stored):
    before, april = tables(spark, stored), files(spark, stored, "202404")
    listed = spark.createDataFrame([(SIN,), (SIN,), (None,)], "subjects_sin string")
    lost = {(r["target_table"], r["file_month"]): (r["rows_removed"], r["rows_left"]) for r in ER.erase_consumers(listed, stored).collect()}
    assert lost[L.HEADER, "202402"] == (1, 2) and lost[L.HEADER, "202403"] == (1, 0)
    assert lost["trade_check", "202402"] == (1, 2) and not any(month == "202404" for _, month in lost)
    assert {t: dict(c) for t, c in tables(spark, stored).items()} == without(before, "R1")
    assert april and files(spark, stored, "202404") == april
    assert ER.erase_consumers(listed, stored).count() == 0


def test_an_interrupted_erasure_is_completed(spark, stored, monkeypatch):
    before, write = tables(spark, stored), LD.write_batches

    def stop_at_trades(df, destination, target, months):
        if target == "trade_check":
            raise RuntimeError("stopped")
        return write(df, destination, target, months)

    listed = spark.createDataFrame([(SIN,)], "subjects_sin string")
    monkeypatch.setattr(LD, "write_batches", stop_at_trades)
    with pytest.raises(RuntimeError):
        ER.erase_consumers(listed, stored)
    monkeypatch.setattr(LD, "write_batches", write)
    again = ER.erase_consumers(listed, stored)
    assert {t: dict(c) for t, c in tables(spark, stored).items()} == without(before, "R1")
    assert {(r["target_table"], r["file_month"]) for r in again.collect()} >= {(L.HEADER, "202402"), ("trade_check", "202403")}


def test_several_tables_are_replaced_at_a_time(spark, stored, monkeypatch):
    begun, two, write = [], threading.Event(), LD.write_batches

    def write_with_another(df, destination, target, months):
        begun.append(target)
        if len(begun) > 1:
            two.set()
        assert two.wait(60), "no second table was begun"
        return write(df, destination, target, months)

    monkeypatch.setattr(LD, "write_batches", write_with_another)
    listed = spark.createDataFrame([(SIN,)], "subjects_sin string")
    assert ER.erase_consumers(listed, stored).count() > 2
