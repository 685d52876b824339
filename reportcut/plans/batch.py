"""Month-level jobs over the report table: scans, screening, the header and
segment tables, their joins and per-report summaries.

Every function here takes a :class:`~pyspark.sql.DataFrame` of report rows
(see :func:`reportcut.sources.reports.read_reports`) and returns a lazy
``DataFrame``; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.operators import segments as S
from reportcut.plans import tables as TB


def segment_candidates(screened: DataFrame) -> DataFrame:
    """Every marker hit of all 29 codes, before any keep rule, with the raw
    segment window."""
    base = screened.select(F.col("id").alias("bus_ptnr"), "file_date", "mfile")
    hits = S.find_segments(base, L.RAW_TABLES, L.RAW, keep=["bus_ptnr", "file_date"])
    return hits.select("bus_ptnr", "file_date", "segment_code", "order_in_segment", S.SEGMENT_TEXT)


def typed_hits_with_keep_flag(screened: DataFrame, tables: Sequence[L.SegmentTable] = L.TYPED_TABLES) -> DataFrame:
    """Typed hits of the given tables with a ``kept`` flag from each table's
    keep rule."""
    return S.with_keep_flag(TB.typed_hits(screened, tables), tables, L.TYPED)


def rejected_segments(screened: DataFrame) -> DataFrame:
    """Typed candidates that their table's keep rule rejects (quarantine)."""
    return rejected_columns(typed_hits_with_keep_flag(screened).where(~F.col("kept")))


def rejected_columns(hits: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return hits.select(S.TARGET, "bus_ptnr", "file_date", "segment_code", "order_in_segment", S.SEGMENT_TEXT, *also)


def _header_left_join(header: DataFrame, segment: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    seg = segment.select(F.col("bus_ptnr"), F.col("file_date").alias("_seg_file_date"), *segment_cols)
    joined = header.select("id", "file_date", "file_name").join(
        seg, (F.col("id") == F.col("bus_ptnr")) & (F.col("file_date") == F.col("_seg_file_date")), "left"
    )
    return joined.select("id", "file_date", "file_name", "bus_ptnr", *segment_cols)


def header_join(header: DataFrame, segment: DataFrame, key: str = "id") -> DataFrame:
    """Every report with its rows of any one segment table: joined where the
    header's ``key`` is the table's ``bus_ptnr`` on the same file date."""
    columns = [c for c in segment.columns if c != "file_date"]
    rows = segment.withColumnRenamed("file_date", "_segment_date")
    heads = header.select("id", "file_date", "file_name", F.col(key).alias("_key"))
    joined = heads.join(rows, (F.col("_key") == F.col("bus_ptnr")) & (F.col("file_date") == F.col("_segment_date")), "left")
    return joined.select("id", "file_date", "file_name", *columns).orderBy("id", "file_date")


def report_with_score(screened: DataFrame) -> DataFrame:
    """Header left-joined to the typed score table on report id and file date."""
    score_cols = [
        "product_score",
        "first_reason_code",
        "second_reason_code",
        "third_reason_code",
        "fourth_reason_code",
        "reject_message_code",
        "reserved",
        "product_identifier",
        "order_in_segment",
    ]
    return _header_left_join(TB.header_typed(screened), TB.typed_table(screened, "bureau_score"), score_cols)


def report_with_trades(screened: DataFrame) -> DataFrame:
    """Header left-joined to the typed trade table on report id and file date."""
    trade_cols = [
        "member_number",
        "date_reported",
        "high_credit",
        "balance",
        "past_due",
        "day_counter_90",
        "order_in_segment",
    ]
    return _header_left_join(TB.header_typed(screened), TB.typed_table(screened, "trade_check"), trade_cols)


def report_trade_summary(screened: DataFrame) -> DataFrame:
    """Per report (id, file date) with kept trade lines: count, totals and the
    worst 90-day counter.  Aggregated map-side before the shuffle."""
    trades = TB.typed_table(screened, "trade_check")
    return trades.groupBy("bus_ptnr", "file_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("high_credit").alias("total_high_credit"),
        F.sum("balance").alias("total_balance"),
        F.sum("past_due").alias("total_past_due"),
        F.max("day_counter_90").alias("max_day_counter_90"),
    )


DEROGATORY = (
    ("bankruptcy", "bankruptcies"),
    ("collection", "collections"),
    ("legal_item", "legal_items"),
    ("garnishment", "garnishments"),
)


def derogatory_summary_per_report(screened: DataFrame) -> DataFrame:
    """Per distinct screened report (id, file date): kept bankruptcy,
    collection, legal item and garnishment rows (0 when none).  The four
    tables share one hit-finding pass; their counts are pre-aggregated per
    report before joining the report list."""
    tables = [L.table(name, L.TYPED) for name, _ in DEROGATORY]
    hits = typed_hits_with_keep_flag(screened, tables).where("kept")
    counts = hits.groupBy("bus_ptnr", "file_date").agg(
        *[F.count(F.when(F.col(S.TARGET) == name, 1)).alias(alias) for name, alias in DEROGATORY]
    )
    reports = screened.select("id", "file_date").distinct()
    joined = reports.join(
        counts, (F.col("id") == F.col("bus_ptnr")) & (reports["file_date"] == counts["file_date"]), "left"
    )
    return joined.select(
        "id",
        reports["file_date"],
        *[F.coalesce(F.col(alias), F.lit(0)).cast("long").alias(alias) for _, alias in DEROGATORY],
    )
