"""Reading and screening the raw report table.

The source holds one pulled report per row.  A monthly batch is selected by
``file_date`` with literal date bounds, so the predicate reaches the Parquet
scan (row-group statistics, and partition pruning when the source is
partitioned by date).  Only the named columns are read.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("business_partner_id", T.StringType()),
        T.StructField("file_raw_content", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PARTNER_SCHEMA = T.StructType(
    [
        T.StructField("business_partner_id", T.StringType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("member_number", T.StringType()),
        T.StructField("onboarded_on", T.DateType()),
        T.StructField("offboarded_on", T.DateType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("file_month", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

# The order in which a batch's reports are numbered and sampled.
BATCH_ORDER = ("business_partner_id", "file_date", "id", "loaded_at")


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The report table at ``path`` with its declared schema."""
    return spark.read.format(fmt).schema(REPORT_SCHEMA).options(**options).load(path)


def read_partners(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(PARTNER_SCHEMA).load(path)


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(LEDGER_SCHEMA).load(path)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a calendar month."""
    return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])


def month_range_bounds(
    begin: tuple[int, int], end: tuple[int, int] | None = None
) -> tuple[dt.date, dt.date]:
    """First day of the begin month to the last day of the end month."""
    first, last = month_bounds(*begin)
    if end is not None:
        if len(end) != 2 or any(part is None for part in end):
            raise ValueError("give both end year and end month, or neither")
        last = month_bounds(*end)[1]
    return first, last


def scan_month(reports: DataFrame, year: int, month: int) -> DataFrame:
    """Report rows whose ``file_date`` falls in one calendar month."""
    first, last = month_bounds(year, month)
    return reports.where(F.col("file_date").between(F.lit(first), F.lit(last)))


def scan_month_range(
    reports: DataFrame, begin: tuple[int, int], end: tuple[int, int] | None = None
) -> DataFrame:
    """Report rows from the first day of ``begin`` to the last day of ``end``
    (or of ``begin`` when no end is given).  An end before the begin gives no
    rows."""
    first, last = month_range_bounds(begin, end)
    return reports.where(F.col("file_date").between(F.lit(first), F.lit(last)))


def has_full(content: Column) -> Column:
    """Content is present and contains ``FULL`` (case-sensitive)."""
    return content.isNotNull() & content.contains("FULL")


def report_body(content: Column) -> Column:
    """The report body: content from its first ``FULL`` to the end."""
    return content.substr(F.instr(content, "FULL"), F.length(content))


def full_reports(reports: DataFrame, keep_content: bool = False, keep_loaded_at: bool = False) -> DataFrame:
    """Screen report rows: drop null content and content without ``FULL`` and
    cut the body ``mfile`` from the first ``FULL``.  Repeated rows stay."""
    content = F.col("file_raw_content")
    cols = [F.col("id"), F.col("file_name"), F.col("file_date"), F.col("business_partner_id")]
    if keep_content:
        cols.append(content)
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    cols.append(report_body(content).alias("mfile"))
    return reports.where(has_full(content)).select(*cols)


def screened_out_reports(reports: DataFrame) -> DataFrame:
    """Rows the load drops before parsing, with the reason: ``null_content``
    or ``no_full``, and the content length in characters."""
    content = F.col("file_raw_content")
    return reports.where(~has_full(content) | content.isNull()).select(
        "id",
        "file_date",
        "business_partner_id",
        "loaded_at",
        F.when(content.isNull(), F.lit("null_content")).otherwise(F.lit("no_full")).alias("reason"),
        F.length(content).cast("long").alias("content_length"),
    )


def sample_reports(reports: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in batch order, before any screening.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``n`` rows, so no full sort or shuffle of the batch."""
    order = [F.col(c).asc() for c in BATCH_ORDER] + [F.col("file_raw_content").asc_nulls_last()]
    return reports.orderBy(*order).limit(n)


def file_month(date_col: Column) -> Column:
    """``YYYYMM`` of a date."""
    return F.date_format(date_col, "yyyyMM")
