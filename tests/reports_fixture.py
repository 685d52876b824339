"""Builders for small report tables used by the tests.  All report content is
made up for the tests."""

from __future__ import annotations

import datetime as dt

from reportcut.sources.reports import REPORT_SCHEMA


def block(length: int, placed: dict[int, str]) -> str:
    """A block of ``length`` spaces with text placed at 0-based offsets."""
    chars = [" "] * length
    for offset, text in placed.items():
        for i, ch in enumerate(text):
            chars[offset + i] = ch
    return "".join(chars)


def golden_report() -> str:
    """One made-up report: a preamble, a header and four segments.  The
    surname ends in ES, which is a false employment hit."""
    header = block(320, {0: "FULL", 65: "02/15/2024", 80: "JAMES", 106: "ROBIN", 172: "07/04/1980"})
    address = block(160, {0: "CA", 3: "12", 14: "ELM ST", 80: "TOR", 101: "ON", 104: "A1A1A1", 111: "03/2019"})
    employment = block(
        160, {0: "ES", 3: "CLERK", 38: "ACME", 80: "TORONTO", 89: "ON", 92: "05/2020", 111: "$4500NV"}
    )
    trade = block(
        240,
        {
            0: "TC",
            5: "I*",
            8: "FIRST BANK",
            47: "123AB45678",
            58: "01/2024",
            66: "06/2018",
            76: "12K",
            87: "850",
            97: "R1",
            100: "01",
        },
    )
    score = block(80, {0: "BS", 3: "00712"})
    return "XX01 " + header + address + employment + trade + score


LOADED = dt.datetime(2024, 2, 15, 6, 0, 0)


def report_row(
    rid: str,
    content: str | None,
    file_date: dt.date = dt.date(2024, 2, 15),
    partner: str = "B1",
    loaded_at: dt.datetime = LOADED,
    file_name: str | None = "rpt_20240215_001.dat",
):
    return (rid, file_name, file_date, partner, content, loaded_at)


def frame(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)
