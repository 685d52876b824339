"""Credit attributes of consumers for analysts who may not know who they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.plans import histories as H
from reportcut.plans.analytics import consumer_sin
from reportcut.plans.drift import ATTRIBUTES
from reportcut.operators import segments as S
from reportcut.session import reliable_checkpoint
from reportcut.sources import reports as SR

#: What consumers are grouped by, from the finest to the coarsest.
LEVELS = (("year", "province"), ("decade", "province"), ("decade",), ())


def consumer_origins(reports: DataFrame) -> DataFrame:
    """Current reports that name a consumer, with the birth ``year`` and the ``province`` of
    the first current address; both may be null."""
    screened = SR.full_reports(reports, keep_loaded_at=True)
    heads = screened.select("id", "file_date", "loaded_at", "mfile", *S.header_fields(F.col("mfile"), L.TYPED))
    sin = consumer_sin(F.col("subjects_sin"))
    heads = heads.withColumn("subjects_sin", sin).where(F.col("subjects_sin").isNotNull())
    born = heads.select("subjects_sin", "id", "file_date", "loaded_at", F.year("subjects_birth_age_date").alias("year"))
    addresses = H.typed_rows(heads.select(*H.REPORT, "mfile"), L.address_table()).where("segment_code = 'CA'")
    places = addresses.select("id", "loaded_at", "order_in_segment", F.upper("province").alias("province"))
    first = H.current_only(places, reports).groupBy("id").agg(F.min_by("province", "order_in_segment").alias("province"))
    return H.current_only(born, reports).drop("loaded_at").join(first, "id", "left")


def coarsened(people: DataFrame, k: int) -> DataFrame:
    """``people`` with ``birth_from``, ``birth_to`` and ``province`` only as exact as at least
    ``k`` of them share; those who never are so many are left out.

    How far to coarsen is decided on the counts of birth years and provinces alone."""
    decade = F.floor(F.col("year") / 10) * 10
    cells = people.groupBy("year", "province").agg(F.count(F.lit(1)).alias("n"))
    cells = reliable_checkpoint(cells.select("year", "province", "n", decade.cast("int").alias("decade"), F.lit(None).cast("int").alias("level")))
    for level, keys in enumerate(LEVELS):
        # Only those who found no group before are grouped anew.
        group = Window.partitionBy(*(keys or [F.lit(0)]))
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(group)
        cells = cells.withColumn("level", F.coalesce("level", F.when(left >= k, level)))
    begin = F.when(F.col("level") == 0, F.col("year")).when(F.col("level") < 3, F.col("decade"))
    cells = cells.where("level is not null").select(
        F.col("year").alias("_year"),
        F.col("province").alias("_province"),
        begin.alias("birth_from"),
        F.when(F.col("level") == 0, begin).otherwise(begin + 9).alias("birth_to"),
        F.when(F.col("level") < 2, F.col("province")).alias("shown"),
    )
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("province").eqNullSafe(F.col("_province"))
    return people.join(cells, same).drop("year", "province", "_year", "_province").withColumnRenamed("shown", "province")


def deidentified_extract(reports: DataFrame, k: int = 20) -> DataFrame:
    """Each consumer's latest credit attributes without identity: at least ``k`` consumers
    share every combination of birth years and province that is shown."""
    if k < 1:
        raise ValueError("k must be at least 1")
    attributes = H.credit_attributes(reports)
    known = attributes.join(consumer_origins(reports), ["id", "file_date"])
    values = F.struct("year", "province", *ATTRIBUTES)
    latest = known.groupBy("subjects_sin").agg(F.max_by(values, F.struct("file_date", "id")).alias("latest"))
    # Parsed once, for the counts and for the rows.
    people = reliable_checkpoint(latest.select("latest.*"))
    return coarsened(people, k).select("birth_from", "birth_to", "province", *ATTRIBUTES)
