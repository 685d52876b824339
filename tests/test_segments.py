"""The search for segment markers against a plain search for each of them."""

import random

import pytest
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.operators import segments as S
from reportcut.plans.tables import raw_table
from reportcut.session import small_methods
from reportcut.sources.reports import full_reports
from tests.reports_fixture import frame, golden_report, report_row


def plain_search(body, code):
    marker = f"{' ' if code.space_led else ''}{code.code} "
    at, found = body.find(marker), []
    while at >= 0:
        start = at + len(marker) - 3
        found.append(body[start : start + code.window])
        at = body.find(marker, at + len(marker))
    return found


@pytest.mark.parametrize("profile", L.PROFILES)
def test_one_pass_finds_what_a_search_per_marker_finds(spark, profile):
    tables = L.tables_for(profile)
    codes = [c.code for t in tables for c in t.codes_for(profile)]
    rng = random.Random(7)
    # Made-up bodies of few codes, so that markers repeat, touch and share spaces.
    bodies = [" CA CA CA FA FA TC TCTC  ES ES CA \n CA ", "CA CA É CA \U0001F600 FN FN ", "", None]
    for _ in range(200):
        few = rng.sample(codes, rng.choice([1, 3, 8]))
        bodies.append("".join(rng.choice([*few, " ", "x"]) + rng.choice([" ", " ", "", "  "]) for _ in range(40)))
    hits = S.find_segments(spark.createDataFrame(list(enumerate(bodies)), "id long, mfile string"), tables, profile, ["id"])
    want = set()
    for i, body in enumerate(bodies):
        for t in tables:
            index = 0
            for c in t.codes_for(profile):
                for n, text in enumerate(plain_search(body or "", c), 1):
                    want.add((i, t.output_name(profile), c.code, c.description, n, index, text))
                    index += 1
    got = [tuple(r) for r in hits.collect()]
    assert len(got) == len(want) and set(got) == want


def test_text_is_searched_once_for_all_markers(spark):
    reports = spark.createDataFrame([("1", " CA ")], "id string, mfile string")
    plan = S.find_segments(reports, L.TYPED_TABLES, L.TYPED, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1


def test_raw_keep_rule_is_tried_once(spark):
    screened = full_reports(frame(spark, [report_row("1", golden_report())]), keep_loaded_at=True)
    plan = raw_table(screened, "trade_check")._jdf.queryExecution().optimizedPlan().toString()
    numbered, searched = plan.split("Window", 1)
    assert "Filter" not in numbered and "Filter" in searched


def test_fields_are_cut_by_characters_whatever_the_text(spark):
    table = L.table("trade_check", L.RAW)
    # Made-up segments: ASCII, longer characters before and inside fields, and short ones.
    texts = ["TC " + "0123456789" * 20, "TC É\U0001F600" + "abcdéfghij" * 20, "TC 1", "TC É", ""]
    hits = spark.createDataFrame(list(enumerate(texts)), f"id long, {S.SEGMENT_TEXT} string").withColumn("segment_code", F.lit("TC"))
    cut = hits.select("id", *S.output_fields(table, L.RAW)).collect()
    fields = table.fields_for(L.RAW)
    assert {r["id"]: tuple(r)[1:] for r in cut} == {i: tuple(t[f.start : f.end] for f in fields) for i, t in enumerate(texts)}


def test_long_rules_are_compiled_into_small_methods(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name, None)
    with small_methods(spark):
        assert spark.conf.get(name) == "8000"
    assert spark.conf.get(name, None) == before
