"""Structured Streaming jobs over landed report rows.

The source is the report table read as a file stream with its declared
schema, so new files landing in the source folder are picked up as they
arrive.  Every job keeps its progress (and state) in a checkpoint folder, so a
stopped query restarts where it left off, and writes through sinks that are
idempotent per micro-batch, so replaying a batch after a failure does not
duplicate output.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.plans import loads as LD
from reportcut.sources import reports as SR

MONTH = LD.MONTH


def read_report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report table as a stream.  ``path`` is a folder (or glob) of files."""
    reader = spark.readStream.schema(SR.REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run_to_end(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# ---------------------------------------------------------------------------
# Monthly counts with a lateness allowance
# ---------------------------------------------------------------------------

# Days after a month's end during which its rows still count as on time.
LATENESS_DAYS = 7


def on_time(file_date: Column, loaded_at: Column, lateness_days: int = LATENESS_DAYS) -> Column:
    """A row is on time when it lands before 00:00 UTC of the first day of the
    month after its file date plus the allowance."""
    deadline = F.date_add(F.add_months(F.trunc(file_date, "month"), 1), lateness_days)
    cutoff = F.make_timestamp(
        F.year(deadline), F.month(deadline), F.dayofmonth(deadline), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    return loaded_at < cutoff


def monthly_report_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per file month, rows landed on time and late."""
    flagged = stream.select(
        SR.file_month(F.col("file_date")).alias(MONTH), on_time(F.col("file_date"), F.col("loaded_at")).alias("_ok")
    )
    return flagged.groupBy(MONTH).agg(
        F.count(F.when(F.col("_ok"), 1)).alias("on_time_rows"),
        F.count(F.when(~F.col("_ok"), 1)).alias("late_rows"),
    )


def run_monthly_report_counts(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run the count stream until the source is drained; the running totals
    live in the checkpointed state store and each micro-batch rewrites the
    (small, one row per month) result table, so a replay is harmless."""
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (
        monthly_report_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .start()
    )
    _run_to_end(query)
    return spark.read.parquet(sink).select(MONTH, "on_time_rows", "late_rows")


# ---------------------------------------------------------------------------
# De-duplication
# ---------------------------------------------------------------------------


def dedupe_reports(stream: DataFrame) -> DataFrame:
    """Pass each distinct report row once: rows equal in id and load time are
    copies.  The set of seen keys is kept in the state store without expiry,
    since a copy may arrive at any time."""
    return stream.dropDuplicates(["id", "loaded_at"])


def run_dedupe_reports(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run the de-duplication into a Parquet file sink (exactly once through
    its commit log) and return the sink's rows."""
    spark = stream.sparkSession
    query = (
        dedupe_reports(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
    _run_to_end(query)
    return spark.read.schema(SR.REPORT_SCHEMA).parquet(sink)


# ---------------------------------------------------------------------------
# Streaming load into the typed tables
# ---------------------------------------------------------------------------


def run_load_reports(stream: DataFrame, destination: str | LD.Destination, checkpoint: str) -> DataFrame:
    """Run the streaming load until the source is drained and return stored
    rows per (target, month), segment tables with no rows omitted.

    Streams, appends and full loads may share a destination: each leaves out what the
    others have stored, as the load ledger tells. Files must arrive in the order of
    ``loaded_at`` for that."""
    spark = stream.sparkSession
    first = True

    def load(batch: DataFrame, batch_id: int) -> None:
        nonlocal first
        # The checkpoint keeps the stream's id, which no other stream has.
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        LD.load_stream_batch(batch, destination, stream_id, batch_id, repeats=first)
        first = False

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).start()
    _run_to_end(query)
    counts = None
    for target in [t.output_name(L.TYPED) for t in L.TYPED_TABLES] + [L.HEADER]:
        table = LD.stored_table(spark, destination, target)
        if table is None:
            continue
        per_month = table.groupBy(F.col(MONTH).cast("string").alias(MONTH)).agg(
            F.count(F.lit(1)).alias("rows_written")
        )
        per_month = per_month.select(F.lit(target).alias("target_table"), MONTH, "rows_written")
        counts = per_month if counts is None else counts.unionByName(per_month)
    if counts is None:
        return spark.createDataFrame([], LD.RESULT_SCHEMA)
    return counts

