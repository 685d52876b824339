"""Batch-wide match keys against a brute-force numbering in Python.

The raw name table keeps every candidate, so its keys show the numbering
directly.  The batch mixes partners, dates, repeated ids, exact duplicate
rows and reports without hits; the result must not depend on how many
partitions the numbering uses."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from reportcut.plans import tables as TB
from reportcut.sources import reports as SR
from tests.reports_fixture import block, frame

CODES = [("AK", " AK "), ("FN", "FN ")]


def _make_rows(seed: int = 7, n: int = 60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        parts = [block(320, {0: "FULL"})]
        for _ in range(rnd.randint(0, 4)):
            code = rnd.choice(["AK", "FN", "CA"])
            parts.append(block(100, {0: code, 3: rnd.choice(["SMITH", "ADAMS", "NGUYEN"])}))
        content = rnd.choice(["", "PRE "]) + "".join(parts)
        partner = rnd.choice(["BP000001", "BP000002", "bp000001", "BP000001 "])
        day = dt.date(2024, 2, rnd.choice([1, 15, 29]))
        rid = f"{rnd.randint(1, 25):015d}"
        loaded = dt.datetime(2024, 3, 1) + dt.timedelta(hours=rnd.randint(0, 5))
        row = (rid, "f.dat", day, partner, content, loaded)
        rows.append(row)
        if rnd.random() < 0.2:
            rows.append(row)  # an exact double load
    return rows


def _expected(rows):
    """Brute force: number every hit in batch order, copies one after another."""
    ordered = sorted(rows, key=lambda r: (r[3].encode(), r[2], r[0].encode(), r[5], r[4]))
    counter = 0
    out = []
    for rid, _, day, _, content, _ in ordered:
        if content is None or "FULL" not in content:
            continue
        body = content[content.index("FULL") :]
        for code, marker in CODES:
            lead = 1 if marker.startswith(" ") else 0
            for k, m in enumerate(re.finditer(re.escape(marker), body), start=1):
                out.append((f"{code}{rid}{day:%Y%m%d}{counter:010d}", rid, k, body[m.start() + lead + 3 : m.start() + lead + 28]))
                counter += 1
    return sorted(out)


@pytest.mark.parametrize("partitions", ["1", "3", "11"])
def test_match_keys_match_brute_force(spark, partitions):
    rows = _make_rows()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        scr = SR.full_reports(frame(spark, rows), keep_loaded_at=True)
        got = sorted(
            (r["match_flag"], r["bus_ptnr"], r["order_in_segment"], r["last_name"])
            for r in TB.raw_table(scr, "name").collect()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == _expected(rows)


def test_header_key_lists_cover_table_keys(spark):
    rows = _make_rows(seed=11)
    scr = SR.full_reports(frame(spark, rows), keep_content=True, keep_loaded_at=True)
    table_keys = sorted(r["match_flag"] for r in TB.raw_table(scr, "name").collect())
    head = TB.header_raw(scr, ["name"]).collect()
    listed = sorted(k for r in head if r["name_flag"] for k in r["name_flag"].split(", "))
    assert listed == table_keys
    assert sum(r["name_nrecords"] for r in head) == len(table_keys)
