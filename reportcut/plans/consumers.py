"""Consumer identity clusters: connected components of report ids linked by a
shared identity number or by the same name and birth date.

Pairs of a group are never listed. Each id belongs to one *group* per key it carries
(its identity number; its upper-cased first and last name with birth date) and is
linked with the group's least id only. Labels start as the ids themselves. In every
round an id takes the least label among its links, and then that label's own label,
so the rounds grow with the logarithm of the longest chain of links. The loop runs
until no label changes, with no cap.

A group as large as a third of all rows costs one partial aggregate per task, and
adaptive execution splits its joins. Every round's labels are checkpointed to the
shared checkpoint folder, so the lineage stays one round deep.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reportcut.plans import analytics as A
from reportcut.plans import tables as TB
from reportcut.session import reliable_checkpoint, stored_rounds


def identity_memberships(screened: DataFrame) -> DataFrame:
    """(id, group) rows: one per identity key a report id carries."""
    headers = TB.header_typed(screened)
    last = F.upper(F.trim(F.col("last_name")))
    first = F.upper(F.trim(F.col("first_name")))
    by_sin = headers.select("id", F.concat(F.lit("S:"), A.consumer_sin(F.col("subjects_sin"))).alias("grp"))
    name_ok = (F.length(last) > 0) & (F.length(first) > 0) & F.col("subjects_birth_age_date").isNotNull()
    by_name = headers.where(name_ok).select(
        "id",
        F.concat_ws(
            "\u0001", F.lit("N"), last, first, F.date_format("subjects_birth_age_date", "yyyy-MM-dd")
        ).alias("grp"),
    )
    ids = headers.select("id", F.lit(None).cast("string").alias("grp"))
    return by_sin.where(F.col("grp").isNotNull()).unionByName(by_name).unionByName(ids).distinct()


def connected_labels(memberships: DataFrame) -> DataFrame:
    """Least member id of each id's component."""
    # Reports are parsed once: both the links and the starting labels read this.
    members = reliable_checkpoint(memberships)
    keyed = members.where(F.col("grp").isNotNull())
    # Written out first, so that the join with a very large group can be split.
    hubs = reliable_checkpoint(keyed.groupBy("grp").agg(F.min("id").alias("other")))
    spokes = keyed.join(hubs, "grp").where(F.col("id") != F.col("other")).select("id", "other")
    with stored_rounds(members.sparkSession) as stored:
        links = stored(spokes.union(spokes.select("other", "id")).distinct())
        labels = stored(members.select("id").distinct().withColumn("label", F.col("id")))
        while True:
            around = (
                links.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("label").alias("lowest"))
            )
            nearest = labels.join(around, "id", "left").select("id", "label", F.least("label", "lowest").alias("nearest"))
            jumps = labels.select(F.col("id").alias("nearest"), F.col("label").alias("jump"))
            new_label = F.least("nearest", "jump")
            updated = nearest.join(jumps, "nearest").select(
                "id", new_label.alias("label"), (new_label < F.col("label")).alias("_moved")
            )
            # The round's changed labels are counted while it is written.
            moved = Observation(f"moved_{uuid.uuid4().hex[:8]}")
            updated = stored(updated.observe(moved, F.count(F.when(F.col("_moved"), 1)).alias("n")))
            labels = updated.select("id", "label")
            if (moved.get.get("n") or 0) == 0:
                return reliable_checkpoint(labels)


def consumer_identity_clusters(screened: DataFrame) -> DataFrame:
    """One row per distinct report id: the least id of its cluster and the
    cluster's size."""
    labels = connected_labels(identity_memberships(screened))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
