"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.session import reliable_checkpoint, stored_rounds


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (long ``a``, ``b``) can reach,
    as ``node`` and ``component``; nodes without an edge to another don't appear.

    In every round a node takes the smallest label around it and then that label's
    own label, so the rounds grow with the logarithm of the longest path. Each round
    is stored. No node's edges have to meet in one task: the minimum is taken
    before rows are dealt out, and adaptive execution splits the joins.
    """
    edges = edges.where("a <> b")
    with stored_rounds(edges.sparkSession) as stored:
        edges = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
        labels = stored(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
        )
        while True:
            around = (
                edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("lowest"))
            )
            nearest = labels.join(around, "node").select("node", "component", F.least("component", "lowest").alias("next"))
            jumps = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
            moved = stored(
                nearest.join(jumps, "next", "left").select(
                    "node",
                    F.least("next", "jump").alias("component"),
                    (F.col("component") != F.least("next", "jump")).alias("moved"),
                )
            )
            labels = moved.select("node", "component")
            if moved.where("moved").isEmpty():
                return reliable_checkpoint(labels)
