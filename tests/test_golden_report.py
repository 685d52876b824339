"""A hand-built report with known outputs, and structural edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reportcut.plans import batch as B
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR
from tests.reports_fixture import block, frame, golden_report, report_row


def _screened(spark, rows, **keep):
    return SR.full_reports(frame(spark, rows), **keep)


def test_golden_header(spark):
    h = TB.header_typed(_screened(spark, [report_row("R1", golden_report())])).collect()
    assert len(h) == 1
    row = h[0]
    assert row["mfile"].startswith("FULL")
    assert row["last_name"] == "JAMES".ljust(25)
    assert row["this_report_date"] == dt.date(2024, 2, 15)
    assert row["subjects_birth_age_date"] == dt.date(1980, 7, 4)
    assert row["file_since_date"] is None and row["last_activity_date"] is None


def test_golden_candidates(spark):
    cands = B.segment_candidates(_screened(spark, [report_row("R1", golden_report())]))
    counts = {r["segment_code"]: r["n"] for r in cands.groupBy("segment_code").agg(F.count("*").alias("n")).collect()}
    assert counts == {"CA": 1, "ES": 2, "TC": 1, "BS": 1}
    first_es = cands.where("segment_code = 'ES' AND order_in_segment = 1").collect()[0]
    body = golden_report()[5:]
    assert body[83:85] == "ES"
    assert first_es["segment_text"] == body[83 : 83 + 126]


def test_golden_typed_tables(spark):
    scr = _screened(spark, [report_row("R1", golden_report())])
    addr = TB.typed_table(scr, "address").collect()
    assert [r["residence_since"] for r in addr] == ["201903"]
    emp = TB.typed_table(scr, "employment").collect()
    assert [(r["order_in_segment"], r["monthly_salary"], r["monthly_salary_indicator"]) for r in emp] == [(2, 4500, "NV")]
    tc = TB.typed_table(scr, "trade_check").collect()[0]
    assert (tc["high_credit"], tc["balance"], tc["past_due"], tc["day_counter_30"], tc["date_reported"]) == (
        12000,
        850,
        None,
        1,
        "202401",
    )
    bs = TB.typed_table(scr, "bureau_score").collect()
    assert [r["product_score"] for r in bs] == [712]


def test_golden_raw_tables_and_header(spark):
    scr = _screened(spark, [report_row("R1", golden_report())], keep_content=True, keep_loaded_at=True)
    addr = TB.raw_table(scr, "address").collect()
    assert [r["residence_since"] for r in addr] == ["03/2019"]
    assert [r["match_flag"] for r in addr] == ["CAR1202402150000000000"]
    emp = TB.raw_table(scr, "employment").collect()
    assert [(r["order_in_segment"], r["match_flag"]) for r in emp] == [(2, "ESR1202402150000000001")]
    head = TB.header_raw(scr).collect()[0]
    assert head["employment_nrecords"] == 2
    assert head["employment_flag"] == "ESR1202402150000000000, ESR1202402150000000001"
    assert head["death_nrecords"] == 0 and head["death_flag"] == ""
    assert head["file_raw_content"] == golden_report()


def test_screening_and_bounds(spark):
    body = block(320, {0: "FULL"})
    rows = [
        report_row("N1", None),
        report_row("N2", "ERROR Full reply"),  # made-up error reply
        report_row("D1", "pre FULL" + body[4:] + "FULL again", file_date=dt.date(2024, 2, 1)),
        report_row("D2", body, file_date=dt.date(2024, 2, 29)),
        report_row("D3", body, file_date=dt.date(2024, 3, 1)),
    ]
    reports = frame(spark, rows)
    month = SR.scan_month(reports, 2024, 2)
    assert sorted(r["id"] for r in month.collect()) == ["D1", "D2", "N1", "N2"]
    scr = SR.full_reports(month).collect()
    assert sorted(r["id"] for r in scr) == ["D1", "D2"]
    d1 = next(r for r in scr if r["id"] == "D1")
    assert d1["mfile"].startswith("FULL") and d1["mfile"].endswith("FULL again")
    out = {r["id"]: r["reason"] for r in SR.screened_out_reports(month).collect()}
    assert out == {"N1": "null_content", "N2": "no_full"}
    rng = SR.scan_month_range(reports, (2024, 2), (2024, 3))
    assert rng.count() == 5
    assert SR.scan_month_range(reports, (2024, 3), (2024, 2)).count() == 0


def test_marker_edges(spark):
    header = block(320, {0: "FULL"})
    rows = [
        report_row("M1", header + "xx CA CA " + block(119, {})),
        report_row("M2", header + "x\nCA " + block(119, {})),
        # A made-up address whose city is longer than four characters.
        report_row("M3", header + block(160, {0: "CA", 80: "TORONTO", 101: "ON", 104: "A1A1A1"})),
        # A report that ends right after the score marker.
        report_row("M4", header + " BS "),
        report_row("M5", header + block(80, {0: "LO", 3: "01/2024", 50: "123AB45678"})),
    ]
    scr = _screened(spark, rows, keep_content=True, keep_loaded_at=True)
    cands = B.segment_candidates(scr).collect()
    per = {}
    for r in cands:
        per.setdefault((r["bus_ptnr"], r["segment_code"]), []).append(r)
    assert len(per[("M1", "CA")]) == 1
    assert ("M2", "CA") not in per
    assert TB.typed_table(scr, "address").where("bus_ptnr = 'M3'").count() == 0
    assert TB.typed_table(scr, "bureau_score").where("bus_ptnr = 'M4'").count() == 0
    assert TB.raw_table(scr, "bureau_score").where("bus_ptnr = 'M4'").count() == 0
    lo = TB.typed_table(scr, "locate_special_service").collect()
    assert [r["date_reported"] for r in lo] == ["202401"]


def test_accented_letters_do_not_move_offsets(spark):
    header = block(320, {0: "FULL", 80: "DESROSIERS-VALLÉE", 106: "NOÉMIE", 162: "123456789"})
    scr = _screened(spark, [report_row("A1", header)])
    row = TB.header_typed(scr).collect()[0]
    assert row["first_name"].strip() == "NOÉMIE"
    assert row["subjects_sin"] == "123456789"


def test_typed_rule_rejects_empty_tested_slice(spark):
    # The trade line is cut before its last tested month field.
    header = block(320, {0: "FULL"})
    cut = block(120, {0: "TC", 5: "I*", 58: "01/2024", 66: "06/2018"})
    scr = _screened(spark, [report_row("E1", header + cut)])
    assert TB.typed_table(scr, "trade_check").count() == 0
    rejected = B.rejected_segments(scr).collect()
    assert [(r["target_table"], r["segment_code"]) for r in rejected] == [("trade_check", "TC")]
