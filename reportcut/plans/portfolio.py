"""Reports and consumers by month, industry and province, with subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.plans import tables as TB
from reportcut.plans.analytics import MONTH, consumer_sin
from reportcut.sources import reports as SR

PARTS = (MONTH, "industry", "province")
UNKNOWN = "UNKNOWN"
_COUNTED = ("reports", "consumers", "consumers_90")


def portfolio_summary(screened: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct reports, consumers, and consumers with a trade line 90 days late, for every
    month, industry and province of the pulling partner, and for each combination of
    fewer of them; a column that is summed over is null.

    Ids are made distinct before each level counts them. So a total has every consumer once,
    and its ids are dealt out by themselves and not by the few groups."""
    late = TB.typed_table(screened, "trade_check").where(F.col("day_counter_90") >= 1)
    late = late.select(F.col("bus_ptnr").alias("id"), "file_date", F.lit(True).alias("late")).distinct()
    sin = consumer_sin(F.col("subjects_sin"))
    heads = TB.header_typed(screened).select("id", "file_date", "business_partner_id", sin.alias("sin")).distinct()
    directory = partners.select("business_partner_id", "industry", "province")
    known = heads.join(directory, "business_partner_id", "left").join(late, ["id", "file_date"], "left")
    ids = F.array(
        *[F.struct(F.lit(name).alias("counted"), value.alias("value")) for name, value in zip(_COUNTED, (F.col("id"), F.col("sin"), F.when(F.col("late"), F.col("sin"))))]
    )
    parts = [SR.file_month(F.col("file_date")).alias(MONTH), *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in PARTS[1:]]]
    single = known.select(*parts, F.inline(ids)).where(F.col("value").isNotNull()).distinct()
    levels = [[*level, "counted", "value"] for n in range(len(PARTS) + 1) for level in combinations(PARTS, n)]
    at_each_level = single.groupingSets(levels, *PARTS, "counted", "value").agg(F.count(F.lit(1)).alias("_rows"))
    return at_each_level.groupBy(*PARTS).agg(*[F.count(F.when(F.col("counted") == name, 1)).alias(name) for name in _COUNTED])
