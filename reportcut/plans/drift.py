"""How far credit attributes have moved from a reference period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportcut.session import reliable_checkpoint, shuffle_partitions
from reportcut.sources import reports as SR

ATTRIBUTES = (
    "score",
    "trades",
    "total_balance",
    "utilization",
    "worst_90",
    "credit_age_months",
    "inquiries_365",
    "derogatories",
)
#: Values are put into this many bins, with about as many reference values in each.
BINS = 10
#: A smaller share of rows counts as this one, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001


def exact_cuts(values: DataFrame, bins: int = BINS) -> DataFrame:
    """Per ``attribute`` the array ``cuts``: for each i below ``bins`` the least ``value``
    with i / ``bins`` of all non-null values at or below it.

    Distinct values are counted and sorted across tasks. Each task then needs only the sum
    of those before it, so an attribute with a value of its own in each row spreads too."""
    counted = values.where("value is not null").groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.repartitionByRange(shuffle_partitions(values.sparkSession), "attribute", "value")
    ranges = reliable_checkpoint(ranges.withColumn("part", F.spark_partition_id()))
    own = Window.partitionBy("attribute")
    parts = ranges.groupBy("attribute", "part").agg(F.sum("n").alias("in_part"))
    parts = parts.select(
        "attribute",
        "part",
        (F.sum("in_part").over(own.orderBy("part")) - F.col("in_part")).alias("before"),
        F.sum("in_part").over(own).alias("total"),
    )
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("attribute", "part").orderBy("value"))
    ranked = ranges.join(parts, ["attribute", "part"]).select("attribute", "value", "total", up_to.alias("up_to"))
    cuts = [F.min(F.when(F.col("up_to") * bins >= F.col("total") * i, F.col("value"))) for i in range(1, bins)]
    return ranked.groupBy("attribute").agg(F.array(*cuts).alias("cuts"))


def attribute_drift(attributes: DataFrame, first: str, last: str) -> DataFrame:
    """Population stability index of each attribute and month against the months ``first``
    to ``last`` (``YYYYMM``), the reference period: 0 for equal distributions.

    ``attributes`` has one row per report. Nulls are a bin of their own. Without reports in
    the reference period there is nothing to compare with, and no result."""
    month = SR.file_month(F.col("file_date")).alias("file_month")
    named = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("double").alias("value")) for a in ATTRIBUTES])
    values = reliable_checkpoint(attributes.where("file_date is not null").select(month, *ATTRIBUTES))
    values = values.select("file_month", F.inline(named))
    in_reference = F.col("file_month").between(first, last)
    cuts = exact_cuts(values.where(in_reference))
    below = F.size(F.filter(F.array_distinct("cuts"), lambda cut: cut < F.col("value")))
    # An attribute that is null throughout the reference period has no cuts.
    place = F.when(F.col("value").isNull(), BINS).when(F.col("cuts").isNull(), 0).otherwise(below)
    counts = [f"bin_{i}" for i in range(BINS + 1)]
    monthly = (
        values.join(cuts, "attribute", "left")
        .groupBy("attribute", "file_month")
        .agg(F.count(F.lit(1)).alias("reports"), *[F.count(F.when(place == i, 1)).alias(c) for i, c in enumerate(counts)])
    )
    every = Window.partitionBy("attribute")

    def reference(column: str):
        return F.sum(F.when(in_reference, F.col(column))).over(every)

    def term(column: str):
        p, q = (F.greatest(share, F.lit(LEAST_SHARE)) for share in (F.col(column) / F.col("reports"), F.col(f"ref_{column}") / F.col("ref_reports")))
        return (p - q) * F.log(p / q)

    compared = monthly.select("*", *[reference(c).alias(f"ref_{c}") for c in ("reports", *counts)]).where("ref_reports > 0")
    return compared.select("attribute", "file_month", "reports", reduce(lambda a, b: a + b, map(term, counts)).alias("psi"))
