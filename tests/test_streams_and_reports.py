"""Streaming jobs against their batch equivalents (including a stop and
restart), identity clusters against a brute-force union-find, approximate
reports against exact values, and the candidate / kept / rejected law."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from reportcut import jobs
from reportcut import layouts as L
from reportcut.plans import analytics as A
from reportcut.plans import batch as B
from reportcut.plans import consumers as CN
from reportcut.plans import loads as LD
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR
from reportcut.streaming import reports as ST
from tests.compare import rows_of_spark


def _split_source(spark, sf_dir: str, folder: str, parts: int = 3) -> None:
    """Land the report table as several files, as a stream would see them."""
    reports = jobs.reports(spark, sf_dir)
    reports.repartition(parts, "id").write.mode("overwrite").parquet(folder)


def test_stream_counts_equal_batch_counts_across_restart(spark, sf0001, scratch):
    src = f"{scratch}/src"
    _split_source(spark, sf0001, src, parts=4)
    sink, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    # First run sees one file per batch and stops after the first trigger.
    first = ST.read_report_stream(spark, src, max_files_per_trigger=1)
    query = (
        ST.monthly_report_counts(first)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", ckpt)
        .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(sink))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = rows_of_spark(ST.run_monthly_report_counts(ST.read_report_stream(spark, src), sink, ckpt))
    reports = jobs.reports(spark, sf0001)
    ok = ST.on_time(F.col("file_date"), F.col("loaded_at"))
    want = rows_of_spark(
        reports.groupBy(SR.file_month(F.col("file_date")).alias("file_month")).agg(
            F.count(F.when(ok, 1)).alias("on_time_rows"), F.count(F.when(~ok, 1)).alias("late_rows")
        )
    )
    assert got == want


def test_on_time_boundary(spark):
    rows = [
        (dt.date(2024, 1, 31), dt.datetime(2024, 2, 7, 23, 59, 59)),
        (dt.date(2024, 1, 31), dt.datetime(2024, 2, 8, 0, 0, 0)),
        (dt.date(2024, 2, 1), dt.datetime(2024, 3, 7, 12, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "file_date date, loaded_at timestamp")
    got = [r[0] for r in df.select(ST.on_time(F.col("file_date"), F.col("loaded_at"))).collect()]
    assert got == [True, False, True]


def test_stream_dedupe_equals_distinct_rows(spark, sf0001, scratch):
    src = f"{scratch}/src"
    _split_source(spark, sf0001, src, parts=3)
    got = ST.run_dedupe_reports(ST.read_report_stream(spark, src, 1), f"{scratch}/out", f"{scratch}/ckpt")
    want = jobs.reports(spark, sf0001).dropDuplicates(["id", "loaded_at"])
    assert rows_of_spark(got) == rows_of_spark(want)
    # A second run over the same checkpoint adds nothing.
    again = ST.run_dedupe_reports(ST.read_report_stream(spark, src), f"{scratch}/out", f"{scratch}/ckpt")
    assert again.count() == want.count()


def test_stream_load_equals_backfill(spark, sf0001, scratch):
    src = f"{scratch}/src"
    _split_source(spark, sf0001, src, parts=2)
    dest = f"{scratch}/tables"
    result = ST.run_load_reports(ST.read_report_stream(spark, src, 1), dest, f"{scratch}/ckpt")
    counts = {(r[0], r[1]): r[2] for r in result.collect()}
    screened = SR.full_reports(jobs.reports(spark, sf0001))
    for name in ["trade_check", "bureau_score"]:
        want = rows_of_spark(TB.typed_table(screened, name))
        got = rows_of_spark(LD.stored_table(spark, dest, name).drop("file_month"))
        assert got == want
    header_rows = screened.groupBy(SR.file_month(F.col("file_date")).alias("m")).count().collect()
    for r in header_rows:
        assert counts[("header", r["m"])] == r["count"]


def _union_find(pairs_by_key: dict, ids: set) -> dict:
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_key.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_identity_clusters_match_union_find(spark, sf001):
    screened = SR.full_reports(jobs.reports(spark, sf001))
    headers = TB.header_typed(screened).select(
        "id", "last_name", "first_name", "subjects_birth_age_date", A.consumer_sin(F.col("subjects_sin")).alias("sin")
    ).collect()
    groups: dict = {}
    ids = set()
    for r in headers:
        ids.add(r["id"])
        if r["sin"]:
            groups.setdefault(("S", r["sin"]), set()).add(r["id"])
        last, first = r["last_name"].strip().upper(), r["first_name"].strip().upper()
        if last and first and r["subjects_birth_age_date"] is not None:
            groups.setdefault(("N", last, first, r["subjects_birth_age_date"]), set()).add(r["id"])
    roots = _union_find(groups, ids)
    sizes = Counter(roots.values())
    want = Counter((i, roots[i], sizes[roots[i]]) for i in ids)
    got = rows_of_spark(CN.consumer_identity_clusters(screened))
    assert got == want


def test_approximate_reports_are_within_bounds(spark, sf001):
    screened = SR.full_reports(jobs.reports(spark, sf001))
    approx = {r["file_month"]: r for r in A.approx_distinct_consumers_by_month(screened).collect()}
    headers = TB.header_typed(screened).select(
        SR.file_month(F.col("file_date")).alias("m"), A.consumer_sin(F.col("subjects_sin")).alias("sin")
    )
    exact = {r["m"]: r for r in headers.groupBy("m").agg(F.countDistinct("sin").alias("d"), F.count("*").alias("n")).collect()}
    assert set(approx) == set(exact)
    for m, r in exact.items():
        assert abs(approx[m]["approx_consumers"] - r["d"]) <= 0.05 * r["d"]
        assert approx[m]["exact_rows"] == r["n"]
    scores = TB.typed_table(screened, "bureau_score").where("product_score IS NOT NULL")
    by_month: dict = {}
    for r in scores.select(SR.file_month(F.col("file_date")).alias("m"), "product_score").collect():
        by_month.setdefault(r["m"], []).append(r["product_score"])
    for r in A.approx_score_quantiles_by_month(screened).collect():
        values = sorted(by_month[r["file_month"]])
        n = len(values)
        assert r["scores"] == n
        for q, col in ((Fraction(1, 10), "p10"), (Fraction(1, 2), "p50"), (Fraction(9, 10), "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= Fraction(n, 100)


def test_kept_plus_rejected_equals_candidates(spark, sf001):
    screened = jobs.screened_month(spark, sf001, 2024, 2)
    flagged = B.typed_hits_with_keep_flag(screened)
    rejected = B.rejected_segments(screened)
    for t in L.TYPED_TABLES:
        name = t.output_name(L.TYPED)
        cands = flagged.where(F.col("target_table") == name).count()
        kept = TB.typed_table(screened, name).count()
        rej = rejected.where(F.col("target_table") == name).count()
        assert kept + rej == cands, name
    assert rejected.where("target_table = 'foreign_bureau'").count() == 0
    quality = {(r["file_month"], r["target_table"]): r for r in A.segment_quality_by_month(screened).collect()}
    assert len(quality) == len(L.TYPED_TABLES)
    assert quality[("202402", "trade_check")]["kept"] == TB.typed_table(screened, "trade_check").count()


def test_load_results_written_rows_are_stored_rows(spark, sf0001, scratch):
    out = LD.load_typed(jobs.reports(spark, sf0001), scratch, (2024, 2))
    for r in out.collect():
        stored = spark.read.parquet(f"{scratch}/{r['target_table']}").where(
            F.col("file_month").cast("string") == r["file_month"]
        )
        assert stored.count() == r["rows_written"]
