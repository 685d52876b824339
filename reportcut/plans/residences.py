"""Consumers who lived at the same address at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.plans.histories import ADDRESS, consumer_addresses
from reportcut.session import reliable_checkpoint

#: Days of a time block. Stays at one address only meet where one of them begins.
BLOCK_DAYS = 365


def stays(reports: DataFrame, max_city_len: int = 4) -> DataFrame:
    """When each consumer lived at an address that a report gives as current: from the
    first report of it, or the month since which one says so, to the last."""
    rows = consumer_addresses(reports, max_city_len, ["residence_since"]).where(F.col("segment_code") == "CA")
    since = F.col("residence_since")
    month = F.when(since.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z") & ~since.startswith("0000"), F.to_date(since, "yyyyMM"))
    begin = F.when(month <= F.col("file_date"), month)
    return rows.groupBy("subjects_sin", *ADDRESS).agg(
        F.least(F.min("file_date"), F.min(begin)).alias("begin"), F.max("file_date").alias("end")
    )


def shared_residences(reports: DataFrame, max_city_len: int = 4) -> DataFrame:
    """One row per address and two consumers whose stays have a day in common, with the
    first and last such day.

    The first common day is the day on which the later of the two moves in. So each stay is
    compared, in the block of time in which it begins, with those that cover this block.
    A much-used address spreads over its blocks, and adaptive execution splits the
    largest ones further."""
    found = reliable_checkpoint(stays(reports, max_city_len))

    def block(day: str) -> F.Column:
        return F.floor(F.unix_date(F.col(day)) / BLOCK_DAYS)

    moved_in = found.withColumn("block", block("begin"))
    there = found.select(
        *ADDRESS,
        F.col("subjects_sin").alias("other"),
        F.col("begin").alias("other_begin"),
        F.col("end").alias("other_end"),
        F.explode(F.sequence(block("begin"), block("end"))).alias("block"),
    )
    earlier = F.struct("other_begin", "other") < F.struct(F.col("begin").alias("other_begin"), F.col("subjects_sin").alias("other"))
    together = moved_in.join(there, [*ADDRESS, "block"]).where(earlier & (F.col("other_end") >= F.col("begin")))
    return together.select(
        *ADDRESS,
        F.least("subjects_sin", "other").alias("subjects_sin"),
        F.greatest("subjects_sin", "other").alias("other_sin"),
        F.col("begin").alias("together_from"),
        F.least("end", "other_end").alias("together_to"),
    )
