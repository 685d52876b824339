"""Consumers and their accounts across all of their reports.

A report id may have landed in several versions; the one loaded last counts. Reports
are parsed where they are read. Only the parsed rows are shuffled, without copies, and
then matched with each id's latest load time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.functions import rules as R
from reportcut.operators import segments as S
from reportcut.operators.ordered import with_previous
from reportcut.plans.analytics import consumer_sin
from reportcut.sources import reports as SR

REPORT = ("id", "file_date", "loaded_at", "subjects_sin")
ACCOUNT = ("subjects_sin", "member_number", "account_number")


def report_bodies(reports: DataFrame) -> DataFrame:
    """Screened reports with their consumer, null where the identity number isn't one."""
    screened = SR.full_reports(reports, keep_loaded_at=True)
    headers = screened.select("id", "file_date", "loaded_at", "mfile", *S.header_fields(F.col("mfile"), L.TYPED))
    return headers.withColumn("subjects_sin", consumer_sin(F.col("subjects_sin"))).select(*REPORT, "mfile")


def typed_rows(bodies: DataFrame, table: L.SegmentTable) -> DataFrame:
    """Kept rows of one typed table, each with the columns of its report."""
    hits = S.find_segments(bodies, [table], L.TYPED, keep=REPORT)
    return hits.where(S.keep_condition(table, L.TYPED)).select(
        *REPORT, "segment_code", "order_in_segment", *S.output_fields(table, L.TYPED)
    )


def current_only(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Those ``rows``, once each, that come from the latest version of their report id."""
    latest = reports.groupBy("id").agg(F.max("loaded_at").alias("loaded_at"))
    return rows.distinct().join(latest, ["id", "loaded_at"], "left_semi")


def account_lines(reports: DataFrame, values: Sequence[str]) -> DataFrame:
    """Trade lines of current reports that name a consumer, a lender and an account."""
    trades = typed_rows(report_bodies(reports).where(F.col("subjects_sin").isNotNull()), L.TRADE_CHECK)
    lines = trades.withColumns({c: R.strip(F.col(c)) for c in ACCOUNT[1:]}).where(
        (F.length("member_number") > 0) & (F.length("account_number") > 0)
    )
    return current_only(lines.select(*ACCOUNT, "file_date", "id", "loaded_at", "order_in_segment", *values), reports)


def trade_line_history(reports: DataFrame) -> DataFrame:
    """Balance and arrears of every account, with the pulls that show it numbered from 1.

    Two lines of an account in one report share a number. The numbering reads an
    account's lines in order and holds none of them back."""
    values = ["balance", "past_due", "day_counter_90"]
    pulls = Window.partitionBy(*ACCOUNT).orderBy("file_date", "id")
    return account_lines(reports, values).select(
        *ACCOUNT,
        F.dense_rank().over(pulls).cast("long").alias("pull_number"),
        "file_date",
        "id",
        "order_in_segment",
        *values,
    )


def rating_roll_rates(reports: DataFrame) -> DataFrame:
    """Moves of accounts between payment ratings from one pull to the next, and their
    share among all moves from the same rating. Staying at a rating is a move too.

    If a report lists an account twice, its first line counts."""
    ratings = (
        account_lines(reports, ["rate_code"])
        .groupBy(*ACCOUNT, "file_date", "id")
        .agg(F.min_by("rate_code", "order_in_segment").alias("rate"))
    )
    moves = (
        with_previous(ratings, ACCOUNT, ["file_date", "id"], ["id", "rate"])
        .where(F.col("previous_id").isNotNull())
        .groupBy(F.col("previous_rate").alias("from_rate"), F.col("rate").alias("to_rate"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_rate")))


#: What tells addresses apart, in upper case and without white space around.
ADDRESS = ("street_number", "street_name_direction_apartment", "city", "province", "postal_code")


def consumer_addresses(reports: DataFrame, max_city_len: int, also: Sequence[str] = ()) -> DataFrame:
    """Address rows of current reports that name a consumer, with the columns ``also``."""
    known = typed_rows(report_bodies(reports).where(F.col("subjects_sin").isNotNull()), L.address_table(max_city_len))
    address = [F.upper(R.strip(F.col(c))).alias(c) for c in ADDRESS]
    return current_only(known.select("subjects_sin", *address, "id", "loaded_at", "file_date", "segment_code", *also), reports)


def consumer_address_history(reports: DataFrame, max_city_len: int = 4) -> DataFrame:
    """Every address of a consumer: first and last reported, last reported as current,
    and in how many reports. Case and surrounding white space don't matter."""
    per_report = (
        consumer_addresses(reports, max_city_len)
        .groupBy("subjects_sin", *ADDRESS, "id")
        .agg(
            F.min("file_date").alias("first"),
            F.max("file_date").alias("last"),
            F.max(F.when(F.col("segment_code") == "CA", F.col("file_date"))).alias("current"),
        )
    )
    return per_report.groupBy("subjects_sin", *ADDRESS).agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.max("current").alias("last_current"),
        F.count(F.lit(1)).alias("reports"),
    )


def consumer_pulls(bodies: DataFrame) -> DataFrame:
    """Which reports have been pulled about each consumer, and when."""
    return bodies.where(F.col("subjects_sin").isNotNull()).select("subjects_sin", "id", "file_date").distinct()


def consumer_inquiries(bodies: DataFrame) -> DataFrame:
    """Every inquiry about a consumer once, however many reports show it: ``subjects_sin``,
    ``date_inquiry`` and the lender's ``member``, which may be blank."""
    seen = typed_rows(bodies, L.table("inquries", L.TYPED)).where(F.col("date_inquiry").isNotNull())
    shown = seen.select("id", "file_date", "date_inquiry", R.strip(F.col("member_number")).alias("member")).distinct()
    return shown.join(consumer_pulls(bodies), ["id", "file_date"]).select("subjects_sin", "date_inquiry", "member").distinct()


def inquiry_bursts(reports: DataFrame, gap_days: int = 14) -> DataFrame:
    """Runs of a consumer's inquiries, each dated at most ``gap_days`` after the one before:
    first and last date, inquiries, and distinct lenders, all blank ones as one.

    Bursts are found among a consumer's days. There are no more of these than the
    calendar has, even if a third of all inquiries are about one consumer."""
    inquiries = consumer_inquiries(report_bodies(reports))
    in_order = Window.partitionBy("subjects_sin").orderBy("date_inquiry")
    gap = F.date_diff("date_inquiry", F.lag("date_inquiry").over(in_order))
    days = inquiries.select("subjects_sin", "date_inquiry").distinct().withColumn("_gap", gap)
    begins = F.when(F.col("_gap").isNull() | (F.col("_gap") > gap_days), F.col("date_inquiry"))
    bursts = days.select("subjects_sin", "date_inquiry", F.last(begins, ignorenulls=True).over(in_order).alias("first_inquiry"))
    return (
        inquiries.join(bursts, ["subjects_sin", "date_inquiry"])
        .groupBy("subjects_sin", "first_inquiry")
        .agg(
            F.max("date_inquiry").alias("last_inquiry"),
            F.count(F.lit(1)).alias("inquiries"),
            F.countDistinct("member").alias("members"),
        )
    )


def inquiry_velocity(reports: DataFrame) -> DataFrame:
    """Per consumer and report, the consumer's inquiries 1 to 30 and 1 to 90 days before.

    An inquiry is a consumer, day and lender, whichever reports show it. Days are
    summed in blocks of 90: a pull looks back into its own block and the one before,
    so even a consumer with very many rows spreads over tasks."""
    bodies = report_bodies(reports)
    pulls, inquiries = consumer_pulls(bodies), consumer_inquiries(bodies)

    def day(date: str) -> Column:
        return F.unix_date(F.col(date))

    block = F.floor(F.col("day") / 90)
    per_day = inquiries.groupBy("subjects_sin", day("date_inquiry").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    counted = per_day.select("subjects_sin", "day", "n", F.explode(F.array(block, block + 1)).alias("block"))
    asked = pulls.withColumn("day", day("file_date")).withColumn("block", block)
    before = Window.partitionBy("subjects_sin", "block").orderBy("day")

    def within(days: int) -> Column:
        return F.coalesce(F.sum("n").over(before.rangeBetween(-days, -1)), F.lit(0)).alias(f"inquiries_{days}")

    return (
        asked.unionByName(counted, allowMissingColumns=True)
        .select("subjects_sin", "id", "file_date", within(30), within(90))
        .where(F.col("id").isNotNull())
    )


DEROGATORY = ("bankruptcy", "collection", "legal_item", "garnishment")


def credit_attributes(reports: DataFrame) -> DataFrame:
    """One row per report id: score, debts, worst arrears, credit age in months, recent
    inquiries and derogatory items of its latest version.

    All tables are parsed in one pass. Counts are 0 and other values null where a
    report has nothing to take them from."""
    tables = [L.table(name, L.TYPED) for name in ("bureau_score", "trade_check", "inquries", *DEROGATORY)]
    bodies = report_bodies(reports)
    hits = S.with_keep_flag(S.find_segments(bodies, tables, L.TYPED, keep=REPORT), tables, L.TYPED).where("kept")

    def value(table: L.SegmentTable, name: str) -> Column:
        fields = F.struct(*S.output_fields(table, L.TYPED))
        return F.when(F.col(S.TARGET) == table.output_name(L.TYPED), fields[name]).alias(name)

    score, trade, inquiry = tables[:3]
    columns = [value(score, "product_score"), value(inquiry, "date_inquiry")]
    columns += [value(trade, c) for c in ("balance", "high_credit", "day_counter_90", "date_opened")]
    rows = hits.select("id", "loaded_at", "file_date", S.TARGET, "segment_code", "order_in_segment", *columns)

    def months(year: Column, month: Column) -> Column:
        return year.cast("long") * 12 + month.cast("long")

    opened = F.when(
        F.col("date_opened").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"),
        months(F.substring("date_opened", 1, 4), F.substring("date_opened", 5, 2)),
    )
    pulled = months(F.year("file_date"), F.month("file_date"))
    limited = F.col("balance").isNotNull() & (F.col("high_credit") > 0)
    scored = F.when(F.col("product_score").isNotNull(), F.struct("order_in_segment", "product_score"))
    is_table = F.col(S.TARGET)
    per_report = (
        current_only(rows, reports)
        .groupBy("id")
        .agg(
            F.min(scored)["product_score"].alias("score"),
            F.count(F.when(is_table == trade.output_name(L.TYPED), 1)).alias("trades"),
            F.sum("balance").alias("total_balance"),
            (F.sum(F.when(limited, F.col("balance"))) / F.sum(F.when(limited, F.col("high_credit")))).alias("utilization"),
            F.max("day_counter_90").alias("worst_90"),
            F.max(F.when(opened <= pulled, pulled - opened)).alias("credit_age_months"),
            F.count(F.when(F.date_diff("file_date", "date_inquiry").between(0, 365), 1)).alias("inquiries_365"),
            F.count(F.when(is_table.isin(*DEROGATORY), 1)).alias("derogatories"),
        )
    )
    every = current_only(bodies.select("id", "file_date", "loaded_at"), reports).select("id", "file_date")
    return every.join(per_report, "id", "left").fillna(0, ["trades", "inquiries_365", "derogatories"])
