"""Audit of stored typed tables against the reports that they come from.

Rows are compared by digests of all their columns, with how often each occurs, so that
neither side is sorted and no text is moved. Reports are searched once for all tables.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.operators import segments as S
from reportcut.plans import loads as LD
from reportcut.plans import tables as TB
from reportcut.session import reliable_checkpoint
from reportcut.sources import reports as SR


def _digests(rows: DataFrame, target: str, stored: bool) -> DataFrame:
    """A digest of 128 bits for each row, in which nulls have their place, and its side."""
    names = TB.stored_schema(target).names
    columns = [F.col(c) for c in names] + [F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in names])]
    sides = [F.lit(int(own)).cast("long").alias(side) for side, own in (("stored", stored), ("expected", not stored))]
    return rows.select(LD.MONTH, F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"), *sides)


def _differences(expected: DataFrame, stored: DataFrame | None, target: str) -> DataFrame:
    """The months in which one stored table differs from its expected rows."""
    both = _digests(expected, target, stored=False)
    if stored is not None:
        both = both.unionByName(_digests(stored, target, stored=True))
    rows = both.groupBy(LD.MONTH, "a", "b").agg(F.sum("stored").alias("stored"), F.sum("expected").alias("expected"))
    more = F.col("stored") - F.col("expected")
    months = rows.groupBy(F.lit(target).alias("target_table"), LD.MONTH).agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("expected").alias("expected_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("surplus_rows"),
    )
    return months.where("missing_rows > 0 or surplus_rows > 0")


def load_reconciliation(reports: DataFrame, destination: str | LD.Destination) -> DataFrame:
    """Per target and month where the stored tables differ from a full load of ``reports``:
    rows that are stored and expected, missing, and stored too often.

    An altered row is missing once and too many once. Nothing stored is changed; a table
    that isn't there has no rows. Each table is compared by a job of its own, of which only
    the months that differ are kept."""
    spark = reports.sparkSession
    screened = SR.full_reports(reports)
    hits = S.find_segments(screened.withColumnRenamed("id", "bus_ptnr"), L.TYPED_TABLES, L.TYPED, ["bus_ptnr", "file_date"])
    with LD.staged(hits) as found, ThreadPoolExecutor(LD.TABLES_AT_ONCE) as pool:

        def compare(target: str) -> DataFrame:
            if target == L.HEADER:
                expected = TB.header_typed(screened).withColumn(LD.MONTH, SR.file_month(F.col("file_date")))
            else:
                table = L.table(target, L.TYPED)
                own = found.where((F.col(S.TARGET) == target) & S.keep_condition(table, L.TYPED))
                expected = S.cut_fields(own, table, L.TYPED, [LD.MONTH])
            return reliable_checkpoint(_differences(expected, LD.stored_table(spark, destination, target), target))

        return functools.reduce(DataFrame.unionAll, list(pool.map(compare, L.target_names(L.TYPED))))
