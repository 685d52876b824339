"""Cross-month reports over the report table, the partner directory and the
load ledger.

Aggregations are written so Spark combines map-side before shuffling (plain
``groupBy().agg()``; distinct counts as two-level aggregations), which keeps a
hot key such as a dominant partner to one partial row per task.  Joins to the
partner directory are left to adaptive execution, which broadcasts it only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.functions import rules as R
from reportcut.operators.ordered import with_previous
from reportcut.plans import batch as B
from reportcut.plans import tables as TB
from reportcut.sources import reports as SR

MONTH = "file_month"


def _month(col: str = "file_date") -> Column:
    return SR.file_month(F.col(col)).alias(MONTH)


def consumer_sin(sin: Column) -> Column:
    """The consumer key: the identity number stripped of spaces when it is
    exactly nine ASCII digits, else null."""
    t = F.trim(sin)
    return F.when(t.rlike(r"^[0-9]{9}\z"), t)


def partner_month_volume(reports: DataFrame, partners: DataFrame) -> DataFrame:
    """Monthly pulls per partner id as stored: rows, distinct ids, screened
    rows, with the directory's name and industry on an exact id match."""
    per_id = reports.groupBy("business_partner_id", _month(), "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(SR.has_full(F.col("file_raw_content")).cast("long")).alias("_screened"),
    )
    volume = per_id.groupBy("business_partner_id", MONTH).agg(
        F.sum("_rows").alias("reports"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("_screened").alias("screened"),
    )
    directory = partners.select("business_partner_id", "partner_name", "industry")
    return volume.join(directory, "business_partner_id", "left").select(
        "business_partner_id", MONTH, "reports", "distinct_ids", "screened", "partner_name", "industry"
    )


def top_partners_by_month(reports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` partners with the most rows per month (ties by id).  The
    ranking window sees one row per partner and month, not report rows."""
    counts = reports.groupBy(_month(), "business_partner_id").agg(F.count(F.lit(1)).alias("reports"))
    rank = F.row_number().over(Window.partitionBy(MONTH).orderBy(F.desc("reports"), F.asc("business_partner_id")))
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(MONTH, F.col("rank").cast("int"), "business_partner_id", "reports")
    )


def duplicate_report_ids(reports: DataFrame) -> DataFrame:
    """Ids landed more than once: copies, versions (distinct load times), first
    and last load, and distinct contents (null counts as one value).

    Contents are compared by SHA-256 digest so the second aggregation shuffles
    32 bytes per version instead of whole reports."""
    digest = F.coalesce(F.sha2(F.col("file_raw_content"), 256), F.lit("null"))
    versions = reports.groupBy("id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.first(digest).alias("_digest")
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.countDistinct("_digest").alias("contents"),
        )
        .where(F.col("copies") >= 2)
    )


def pulls_outside_subscription(reports: DataFrame, partners: DataFrame) -> DataFrame:
    """Pulls by a known partner dated before onboarding or after offboarding."""
    sub = partners.select("business_partner_id", "onboarded_on", "offboarded_on")
    joined = reports.select("id", "business_partner_id", "file_date", "loaded_at").join(sub, "business_partner_id")
    outside = (F.col("file_date") < F.col("onboarded_on")) | (
        F.col("offboarded_on").isNotNull() & (F.col("file_date") > F.col("offboarded_on"))
    )
    return joined.where(outside).select(
        "id", "business_partner_id", "file_date", "loaded_at", "onboarded_on", "offboarded_on"
    )


def delinquency_by_month(screened: DataFrame) -> DataFrame:
    """Per month: kept trade lines, those with a 90-day delinquency, their
    share, and the total past-due amount."""
    trades = TB.typed_table(screened, "trade_check")
    return (
        trades.groupBy(_month())
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("day_counter_90") >= 1, 1)).alias("trades_90"),
            F.sum("past_due").alias("past_due_total"),
        )
        .select(
            MONTH,
            "trades",
            "trades_90",
            (F.col("trades_90") / F.col("trades")).cast("double").alias("share_90"),
            "past_due_total",
        )
    )


def inquiries_by_partner_industry(screened: DataFrame, partners: DataFrame) -> DataFrame:
    """Monthly inquiries by the industry of the inquiring member (matched on
    the stripped member number); unmatched inquiries count under null.

    Inquiries are first counted per (month, member number), so the join sees
    one row per distinct member number and month."""
    inquiries = TB.typed_table(screened, "inquries")
    per_member = inquiries.groupBy(_month(), R.strip(F.col("member_number")).alias("_member")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    industries = partners.select(F.col("member_number").alias("_member"), "industry").distinct()
    joined = per_member.join(industries, "_member", "left")
    return joined.groupBy(MONTH, "industry").agg(F.sum("_n").alias("inquiries"))


REASON_COLUMNS = ("first_reason_code", "second_reason_code", "third_reason_code", "fourth_reason_code")


def reason_code_frequency(screened: DataFrame) -> DataFrame:
    """Occurrences of each stripped, non-blank score reason code by position."""
    scores = TB.typed_table(screened, "bureau_score")
    stacked = scores.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.trim(F.col(c)).alias("reason_code"), F.lit(i + 1).alias("position"))
                    for i, c in enumerate(REASON_COLUMNS)
                ]
            )
        )
    )
    return (
        stacked.where(F.length("reason_code") > 0)
        .groupBy("reason_code", "position")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("reason_code", F.col("position").cast("int"), "rows")
    )


def unknown_member_numbers(screened: DataFrame, partners: DataFrame) -> DataFrame:
    """Stripped, non-blank member numbers quoted in trade lines, inquiries and
    collections that no directory entry carries, with occurrence counts."""
    names = ("trade_check", "inquries", "collection")
    tables = [L.table(n, L.TYPED) for n in names]
    hits = B.typed_hits_with_keep_flag(screened, tables).where("kept")
    member = None
    for t in tables:
        f = next(f for f in t.fields_for(L.TYPED) if f.name == "member_number")
        value = F.substring(F.col("segment_text"), f.start + 1, f.width)
        test = F.col("target_table") == t.name
        member = F.when(test, value) if member is None else member.when(test, value)
    quoted = (
        hits.select("target_table", R.strip(member).alias("member_number"))
        .where(F.length("member_number") > 0)
        .groupBy("target_table", "member_number")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = partners.select("member_number").distinct()
    return quoted.join(known, "member_number", "left_anti").select("target_table", "member_number", "rows")


def _consumer_headers(screened: DataFrame) -> DataFrame:
    return TB.header_typed(screened).select(
        "id", "file_date", "business_partner_id", consumer_sin(F.col("subjects_sin")).alias("subjects_sin")
    )


def repeat_pulls_per_consumer(screened: DataFrame) -> DataFrame:
    """Consumers with two or more distinct report ids: reports, partners and
    the first and last pull date."""
    pulls = _consumer_headers(screened).where(F.col("subjects_sin").isNotNull())
    return (
        pulls.groupBy("subjects_sin")
        .agg(
            F.countDistinct("id").alias("reports"),
            F.countDistinct("business_partner_id").alias("partners"),
            F.min("file_date").alias("first_pull"),
            F.max("file_date").alias("last_pull"),
        )
        .where(F.col("reports") >= 2)
    )


def report_scores(screened: DataFrame) -> DataFrame:
    """Per report id: the non-null score of its first score row."""
    scores = TB.typed_table(screened, "bureau_score").where(F.col("product_score").isNotNull())
    first = scores.groupBy(F.col("bus_ptnr").alias("id")).agg(
        F.min(F.struct("order_in_segment", "product_score")).alias("_first")
    )
    return first.select("id", F.col("_first.product_score").alias("score"))


def score_change_between_pulls(screened: DataFrame) -> DataFrame:
    """For each consumer's scored reports in (file date, id) order, the
    previous report's score and the change since.

    The predecessor is found by range partitioning on (consumer, date, id)
    rather than a window per consumer, so one consumer key with a large share
    of the rows still spreads over many tasks."""
    pulls = _consumer_headers(screened).where(F.col("subjects_sin").isNotNull())
    pulls = pulls.select("subjects_sin", "id", "file_date").distinct()
    scored = pulls.join(report_scores(screened), "id")
    prev = with_previous(scored, ["subjects_sin"], ["file_date", "id"], ["id", "score"])
    return prev.where(F.col("previous_id").isNotNull()).select(
        "subjects_sin",
        "id",
        "file_date",
        "score",
        "previous_id",
        "previous_score",
        (F.col("score") - F.col("previous_score")).alias("score_change"),
    )


def approx_distinct_consumers_by_month(screened: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct consumers per month, with the exact
    header row count.

    A 0.5% standard error means 2^16 registers (48 KB of state per month
    group, whatever the data volume).  Small months are counted almost
    exactly, because register collisions are rare, and large months stay well
    inside a 5% relative error.
    """
    headers = _consumer_headers(screened)
    return headers.groupBy(_month()).agg(
        F.approx_count_distinct("subjects_sin", relative_error).alias("approx_consumers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_score_quantiles_by_month(screened: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile scores per month; the rank
    error is at most ``n / accuracy``."""
    scores = TB.typed_table(screened, "bureau_score").where(F.col("product_score").isNotNull())
    q = F.percentile_approx("product_score", [0.1, 0.5, 0.9], accuracy)
    return (
        scores.groupBy(_month())
        .agg(F.count(F.lit(1)).alias("scores"), q.alias("_q"))
        .select(
            MONTH,
            "scores",
            F.col("_q")[0].cast("long").alias("p10"),
            F.col("_q")[1].cast("long").alias("p50"),
            F.col("_q")[2].cast("long").alias("p90"),
        )
    )


def segment_quality_by_month(screened: DataFrame) -> DataFrame:
    """Per month with a screened report and per typed table: hits found, kept
    and rejected, zero counts included."""
    hits = B.typed_hits_with_keep_flag(screened)
    counts = hits.groupBy(_month(), "target_table").agg(
        F.count(F.lit(1)).alias("candidates"), F.count(F.when(F.col("kept"), 1)).alias("kept")
    )
    names = F.array(*[F.lit(t.output_name(L.TYPED)) for t in L.TYPED_TABLES])
    grid = screened.select(_month()).distinct().select(MONTH, F.explode(names).alias("target_table"))
    return grid.join(counts, [MONTH, "target_table"], "left").select(
        MONTH,
        "target_table",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        (F.coalesce("candidates", F.lit(0)) - F.coalesce("kept", F.lit(0))).cast("long").alias("rejected"),
    )


def ledger_load_status(ledger: DataFrame) -> DataFrame:
    """Current state per (profile, table, month) of the load ledger."""
    status = F.col("status")
    agg = ledger.groupBy("profile", "target_table", MONTH).agg(
        F.max(status.isin("done", "skipped_empty").cast("int")).alias("_done"),
        F.max((status == "failed").cast("int")).alias("_failed"),
        F.countDistinct("run_id").alias("attempts"),
        F.max("finished_at").alias("last_finished_at"),
        F.max(F.when(status == "done", F.col("rows_written"))).alias("rows_written"),
    )
    state = F.when(F.col("_done") == 1, "done").when(F.col("_failed") == 1, "failed").otherwise("started")
    return agg.select(
        "profile", "target_table", MONTH, state.alias("state"), "attempts", "last_finished_at", "rows_written"
    )


def reload_late_months(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """Months whose typed header load is older than some of their rows'
    landing, or that were never loaded."""
    loaded = (
        ledger.where((F.col("profile") == "typed") & (F.col("target_table") == "header") & (F.col("status") == "done"))
        .groupBy(MONTH)
        .agg(F.max("finished_at").alias("last_loaded_at"))
    )
    months = reports.select(_month(), "loaded_at").groupBy(MONTH, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    joined = months.join(loaded, MONTH, "left")
    late = F.col("last_loaded_at").isNull() | (F.col("loaded_at") > F.col("last_loaded_at"))
    return (
        joined.groupBy(MONTH, "last_loaded_at")
        .agg(F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_rows"), F.sum("_n").alias("month_rows"))
        .where(F.col("last_loaded_at").isNull() | (F.col("late_rows") > 0))
        .select(MONTH, "last_loaded_at", F.col("late_rows").cast("long"), F.col("month_rows").cast("long"))
    )


def load_ledger_gaps(ledger: DataFrame, begin: tuple[int, int], end: tuple[int, int]) -> DataFrame:
    """Targets of each profile and month that no run has finished, with the state they
    are in: ``failed``, ``started``, or ``absent`` from the ledger."""
    spark = ledger.sparkSession
    targets = [(profile, name) for profile in (L.TYPED, L.RAW) for name in L.target_names(profile)]
    first, last = SR.month_range_bounds(begin, end)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )
    expected = months.select(
        F.date_format("month", "yyyyMM").alias("file_month"),
        F.inline(F.array(*[F.struct(F.lit(p).alias("profile"), F.lit(t).alias("target_table")) for p, t in targets])),
    )
    has = lambda *status: F.max(F.col("status").isin(*status))
    states = ledger.groupBy("profile", "target_table", "file_month").agg(
        has("done", "skipped_empty").alias("finished"), has("failed").alias("failed")
    )
    state = F.when(F.col("failed").isNull(), "absent").when(F.col("failed"), "failed").otherwise("started")
    return (
        expected.join(states, ["profile", "target_table", "file_month"], "left")
        .where(~F.coalesce("finished", F.lit(False)))
        .select("profile", "target_table", "file_month", state.alias("state"))
    )
