"""How accounts opened in the same year fall behind as they age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportcut.plans.histories import ACCOUNT, account_lines


def month_number(year: Column, month: Column) -> Column:
    return year.cast("long") * 12 + month.cast("long")


def vintage_curves(reports: DataFrame) -> DataFrame:
    """Per opening year and age in months: the accounts under watch at that age, and those
    of them that have been 90 days late by then.

    An account is under watch from its first pull to its last, also between pulls. It opens
    in the earliest month that any of its lines gives, unless that is after the line's own
    report. Accounts without one are left out, and so are pulls before it.

    Accounts aren't listed for each age. They count where they enter and leave, and the
    running sums over a vintage's ages are as short as the calendar."""
    opened = F.when(
        F.col("date_opened").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"),
        month_number(F.substring("date_opened", 1, 4), F.substring("date_opened", 5, 2)),
    )
    pulled = month_number(F.year("file_date"), F.month("file_date"))
    lines = account_lines(reports, ["date_opened", "day_counter_90"])
    months = lines.groupBy(*ACCOUNT, pulled.alias("pulled")).agg(
        F.min(F.when(opened <= pulled, opened)).alias("opened"),
        F.max(F.coalesce(F.col("day_counter_90") >= 1, F.lit(False))).alias("late"),
    )
    months = months.withColumn("opened", F.min("opened").over(Window.partitionBy(*ACCOUNT)))
    age = F.col("pulled") - F.col("opened")
    accounts = months.where(age >= 0).groupBy(*ACCOUNT, "opened").agg(
        F.min(age).alias("first"), F.max(age).alias("last"), F.min(F.when(F.col("late"), age)).alias("turned")
    )

    def step(at: Column, accounts: int, late: Column) -> Column:
        return F.struct(at.alias("age"), F.lit(accounts).alias("accounts"), late.alias("accounts_90"))

    turns = F.col("turned").isNotNull().cast("int")
    steps = F.array(
        step(F.col("first"), 1, F.lit(0)),
        step(F.coalesce("turned", "first"), 0, turns),
        step(F.col("last") + 1, -1, -turns),
    )
    year = F.lpad(F.floor((F.col("opened") - 1) / 12).cast("string"), 4, "0")
    changes = accounts.select(year.alias("vintage"), F.inline(steps)).groupBy("vintage", "age").agg(
        F.sum("accounts").alias("accounts"), F.sum("accounts_90").alias("accounts_90")
    )
    by_age = Window.partitionBy("vintage").orderBy("age")
    levels = changes.select(
        "vintage",
        "age",
        F.lead("age").over(by_age).alias("next"),
        *[F.sum(c).over(by_age).alias(c) for c in ("accounts", "accounts_90")],
    ).where("accounts > 0")
    return levels.select(
        "vintage",
        F.explode(F.sequence(F.col("age"), F.col("next") - 1)).alias("age_months"),
        "accounts",
        "accounts_90",
        (F.col("accounts_90") / F.col("accounts")).alias("share_90"),
    )
