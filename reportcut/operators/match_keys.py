"""Batch-wide match keys for the raw profile.

A raw segment row carries ``match_flag`` = code + report id + ``yyyyMMdd`` of
the file date + a 10-digit counter.  A batch is a month of reports: the counter
runs from 0 per table and month over every candidate, kept or not, in batch order: by partner, file
date, id, load time, then code order and position inside the report.

A global running number must not be computed with an unpartitioned window
(that would put the whole batch in one task).  Instead:

1. Count hits per (table, month, report key) with a map-side combined aggregation;
   only keys and two integers are shuffled, never report text.
2. Range-partition those counts by (table, month, key) and checkpoint them, so the
   partition a key lands in is fixed even if executors are lost and the
   stage recomputes.
3. Sum each partition (one tiny row per partition, table and month), turn the sums
   into per-partition starting offsets, and join them back by partition id
   (a broadcast bounded by the partitions, tables and months, not the data).
4. A window partitioned by (partition, table, month) adds the running count inside
   each partition.

Copies of one report row (equal in id and load time, hence in everything)
share a key.  The ``c`` copies of a key with ``n`` hits take consecutive
blocks of ``n`` numbers; copy ``j`` of hit ``k`` gets ``base + j*n + k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportcut.operators.segments import HIT_INDEX, TARGET
from reportcut.session import reliable_checkpoint, shuffle_partitions
from reportcut.sources.reports import BATCH_ORDER, file_month

KEY = list(BATCH_ORDER)
_BATCH = [TARGET, "_month"]


def hit_offsets(hits: DataFrame) -> DataFrame:
    """Per (table, report key): ``hits_per_copy`` and ``base``, the counter
    of the key's first hit.  ``hits`` needs the key columns, ``target_table``
    and ``hit_index``."""
    spark = hits.sparkSession
    totals = hits.groupBy(TARGET, file_month(F.col("file_date")).alias("_month"), *KEY).agg(
        F.count(F.lit(1)).alias("_total"),
        (F.max(HIT_INDEX) + 1).alias("hits_per_copy"),
    )
    ranged = totals.repartitionByRange(shuffle_partitions(spark), *[F.col(k) for k in [*_BATCH, *KEY]])
    ranged = reliable_checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))

    per_part = ranged.groupBy("_pid", *_BATCH).agg(F.sum("_total").alias("_part_total"))
    # One row per partition and the few batches in it.
    starts = per_part.withColumn(
        "_part_start",
        F.coalesce(
            F.sum("_part_total").over(
                Window.partitionBy(*_BATCH).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", *_BATCH, "_part_start")

    inside = Window.partitionBy("_pid", *_BATCH).orderBy(*KEY).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_before", F.coalesce(F.sum("_total").over(inside), F.lit(0)))
        .join(F.broadcast(starts), ["_pid", *_BATCH])
        .select(TARGET, *KEY, "hits_per_copy", (F.col("_part_start") + F.col("_before")).alias("base"))
    )


def match_flag(code: Column, report_id: Column, file_date: Column, counter: Column) -> Column:
    return F.concat(code, report_id, F.date_format(file_date, "yyyyMMdd"), F.format_string("%010d", counter))


def attach_counters(hits: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Add ``match_counter`` (the batch-wide counter) to every hit.
    ``offsets`` may be given when already computed by :func:`hit_offsets`."""
    if offsets is None:
        offsets = hit_offsets(hits)
    joined = hits.join(offsets, [TARGET, *KEY])
    # Copies of a report row produce identical hits; number them apart.  The
    # join output is already clustered by (table, key), so this window adds
    # no shuffle, and each window group holds only one hit's copies.
    copy = Window.partitionBy(TARGET, *KEY, HIT_INDEX).orderBy("segment_code")
    return joined.withColumn(
        "match_counter",
        F.col("base")
        + (F.row_number().over(copy) - 1) * F.col("hits_per_copy")
        + F.col(HIT_INDEX),
    ).drop("base", "hits_per_copy")
