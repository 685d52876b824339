"""Streams, appends and full loads that share a destination, and what loads reject."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reportcut import jobs
from reportcut import layouts as L
from reportcut.plans import batch as B
from reportcut.plans import loads as LD
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR
from reportcut.streaming import reports as ST
from tests.compare import rows_of_spark
from tests.reports_fixture import frame, golden_report, report_row

TARGETS = ("header", "trade_check", "address", LD.REJECTED, LD.SCREENED_OUT)


def stored(spark, destination, target):
    return rows_of_spark(LD.stored_table(spark, destination, target).drop("file_month"))


def test_streams_appends_and_another_stream_store_every_report_once(spark, sf0001, scratch):
    reports = jobs.reports(spark, sf0001).where("file_date >= '2024-01-01'")
    cuts = ["2000-01-01", "2024-03-10", "2024-06-01", "2100-01-01"]
    dest, landing = f"{scratch}/tables", f"{scratch}/landed"

    def land(part: int) -> None:
        new = (F.col("loaded_at") >= cuts[part]) & (F.col("loaded_at") < cuts[part + 1])
        reports.where(new).coalesce(1).write.mode("append").parquet(landing)

    def stream(checkpoint: str) -> None:
        ST.run_load_reports(ST.read_report_stream(spark, landing), dest, f"{scratch}/{checkpoint}")

    land(0)
    stream("first")
    landed = SR.read_reports(spark, landing)
    assert LD.append_new_reports(landed, [], dest).count() == 0
    land(1)
    assert LD.append_new_reports(SR.read_reports(spark, landing), [], dest).count() > 0
    land(2)
    stream("second")
    stream("first")
    LD.load_typed(reports, f"{scratch}/full", (2024, 1), (2024, 9))
    for target in TARGETS:
        assert stored(spark, dest, target) == stored(spark, f"{scratch}/full", target), target


def test_repeated_batch_gives_way_to_an_append(spark, scratch):
    stream_id = "0b1b7f6e-1c55-4a41-8f52-0d5f7c2d9a10"
    reports = frame(spark, [report_row("R1", golden_report())])
    LD.load_stream_batch(reports, f"{scratch}/a", stream_id, 0, repeats=True)
    LD.load_stream_batch(reports, f"{scratch}/a", stream_id, 0, repeats=True)
    assert LD.stored_table(spark, f"{scratch}/a", "header").count() == 1
    # The batch stopped before it was logged, and an append stored its report meanwhile.
    LD.write_batches(
        LD._with_month(TB.header_typed(SR.full_reports(reports))).withColumn(LD.BATCH, F.lit(f"stream-{stream_id}-0")), f"{scratch}/b", "header", ["202402"]
    )
    LD.append_new_reports(reports, [], f"{scratch}/b")
    LD.load_stream_batch(reports, f"{scratch}/b", stream_id, 0, repeats=True)
    assert LD.stored_table(spark, f"{scratch}/b", "header").count() == 1


def test_kept_and_rejected_rows_are_all_candidates(spark, sf0001, scratch):
    reports = jobs.reports(spark, sf0001)
    LD.load_typed(reports, scratch, (2024, 1), (2024, 3))
    month = SR.scan_month_range(reports, (2024, 1), (2024, 3))
    screened = SR.full_reports(month)
    found = {r[0]: r[1] for r in B.typed_hits_with_keep_flag(screened).groupBy("target_table").count().collect()}
    rejected = LD.stored_table(spark, scratch, LD.REJECTED)
    lost = {r[0]: r[1] for r in rejected.groupBy("target_table").count().collect()}
    for table in L.TYPED_TABLES:
        name = table.output_name(L.TYPED)
        kept = LD.stored_table(spark, scratch, name)
        assert (kept.count() if kept else 0) + lost.get(name, 0) == found.get(name, 0), name
    assert stored(spark, scratch, LD.REJECTED) == rows_of_spark(B.rejected_segments(screened))
    assert stored(spark, scratch, LD.SCREENED_OUT) == rows_of_spark(SR.screened_out_reports(month))


def test_staging_is_removed_and_reports_are_searched_once(spark, scratch, monkeypatch):
    searched = []
    find = LD.S.find_segments
    monkeypatch.setattr(LD.S, "find_segments", lambda *a, **k: searched.append(1) or find(*a, **k))
    before = set(_staging(spark))
    LD.load_typed(frame(spark, [report_row("R1", golden_report())]), scratch, (2024, 2))
    assert searched == [1] and set(_staging(spark)) == before


def _staging(spark):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getPath().getName() for f in files if "staging" in f.getPath().getName()]


def test_tables_in_another_format(spark, scratch):
    dest = LD.Destination(scratch, "orc", {"compression": "zlib"})
    reports = frame(spark, [report_row("R1", golden_report())])
    LD.load_typed(reports, dest, (2024, 2))
    later = dt.datetime.now(dt.timezone.utc)
    more = reports.unionByName(frame(spark, [report_row("R2", golden_report(), loaded_at=later)]))
    LD.append_new_reports(more, [], dest)
    assert {r.bus_ptnr for r in LD.stored_table(spark, dest, "trade_check").collect()} == {"R1", "R2"}
    assert spark.read.orc(f"{scratch}/header").count() == 2


@pytest.mark.parametrize("target", L.target_names(L.TYPED))
def test_tables_have_their_declared_columns(spark, target):
    screened = SR.full_reports(spark.createDataFrame([], SR.REPORT_SCHEMA))
    table = TB.header_typed(screened) if target == L.HEADER else TB.typed_table(screened, target)
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in TB.stored_schema(target)]
    with pytest.raises(TypeError, match=target):
        TB.as_declared(table.withColumn("file_date", F.col("file_date").cast("string")), target)
