"""The risk that an account falls further behind by its consumer's next report.

A move leads from one pull that shows an account to the next. What is known at its first
pull, from that report and the one before, are the features of a logistic regression. It
learns from the moves that ended before a cutoff and rates all others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportcut.operators.ordered import with_previous
from reportcut.plans.histories import ACCOUNT, account_lines
from reportcut.session import reliable_checkpoint

PULL = ("file_date", "id")
#: Payment ratings from prompt payment to bad debt.
RATINGS = "123459"
_SHOWN = ("day_counter_30", "day_counter_60", "day_counter_90", "past_due", "balance", "high_credit", "rate_code")


def _features() -> list[Column]:
    """What a pull and the one before tell about an account; never null."""

    def known(name: str) -> Column:
        return F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))

    change = F.col("day_counter_30") - F.col("previous_day_counter_30")
    limit = F.greatest(known("high_credit"), F.lit(1.0))
    return [
        *[F.log1p(known(name)) for name in ("day_counter_30", "day_counter_60", "day_counter_90", "past_due")],
        (known("past_due") > 0).cast("double"),
        F.least(known("past_due") / limit, F.lit(2.0)),
        F.least(known("balance") / limit, F.lit(2.0)),
        *[F.coalesce((F.col("rate_code") == rating).cast("double"), F.lit(0.0)) for rating in RATINGS],
        F.coalesce((change > 0).cast("double"), F.lit(0.0)),
        F.coalesce((change <= 0).cast("double"), F.lit(0.0)),
        F.coalesce((F.col("previous_past_due") > 0).cast("double"), F.lit(0.0)),
    ]


def account_moves(reports: DataFrame) -> DataFrame:
    """Every move of an account between pulls that both show its 30-day counter: the account,
    ``id``, ``file_date`` and ``features`` of its first pull, ``next_date`` and ``fell_behind``.

    If a report lists an account twice, its first line counts. An account's pulls spread
    over tasks, however many it has."""
    first_line = F.min_by(F.struct(*_SHOWN), "order_in_segment").alias("line")
    pulls = account_lines(reports, _SHOWN).groupBy(*ACCOUNT, *PULL).agg(first_line).select(*ACCOUNT, *PULL, "line.*")
    seen = with_previous(pulls, ACCOUNT, PULL, ["day_counter_30", "past_due"])
    known = seen.select(*ACCOUNT, *PULL, "day_counter_30", F.array(*_features()).alias("features"))
    moves = with_previous(known, ACCOUNT, PULL, [*PULL, "day_counter_30", "features"])
    fell_behind = F.col("day_counter_30") > F.col("previous_day_counter_30")
    return moves.where(F.col("previous_id").isNotNull() & fell_behind.isNotNull()).select(
        *ACCOUNT,
        F.col("previous_id").alias("id"),
        F.col("previous_file_date").alias("file_date"),
        F.col("previous_features").alias("features"),
        F.col("file_date").alias("next_date"),
        fell_behind.cast("int").alias("fell_behind"),
    )


def account_arrears_risk(reports: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rate the moves that end on ``cutoff`` or later by what those before it teach.

    Later reports change neither the model nor an earlier move's ``risk``. With nothing to
    learn from, every risk is 0.5."""
    moves = reliable_checkpoint(account_moves(reports).withColumn("features", array_to_vector("features")))
    earlier, later = (moves.where(test) for test in (F.col("next_date") < F.lit(cutoff), F.col("next_date") >= F.lit(cutoff)))
    columns = [*ACCOUNT, "id", "file_date", "fell_behind"]
    if earlier.isEmpty():
        return later.select(*columns, F.lit(0.5).alias("risk"))
    model = LogisticRegression(labelCol="fell_behind", regParam=1e-3, maxIter=50).fit(earlier)
    return model.transform(later).select(*columns, vector_to_array("probability")[1].alias("risk"))
