"""The previous row of each row in (group, order), without putting a whole
group in one task.

A window partitioned by the group would send a hot group (one key holding a
large share of all rows) to a single task.  Instead the rows are
range-partitioned by (group, order), so a hot group spreads over many
partitions, and checkpointed so partition ids stay fixed.  Inside a
partition a window keyed by (partition, group) finds the previous row.  The
first row of a group in a partition may have its predecessor at the end of an
earlier partition: the last row of every partition (one row per partition) is
carried forward to the next non-empty partition and used when its group
matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportcut.session import reliable_checkpoint, shuffle_partitions


def with_previous(
    df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str], prefix: str = "previous_"
) -> DataFrame:
    """Add ``<prefix><value>`` columns: the values of the row just before each
    row within its group, in ``order`` (null for a group's first row).
    ``order`` must make rows unique within a group."""
    spark = df.sparkSession
    keys = [*group, *order]
    ranged = df.repartitionByRange(shuffle_partitions(spark), *[F.col(k) for k in keys])
    ranged = reliable_checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))

    inside = Window.partitionBy("_pid", *group).orderBy(*order)
    local = ranged.select(
        "*",
        *[F.lag(v).over(inside).alias(f"{prefix}{v}") for v in values],
        (F.row_number().over(inside) == 1).alias("_first_here"),
    )

    # Last row of each partition: one row per partition.
    fields = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)] + [
        F.col(v).alias(f"_v{i}") for i, v in enumerate(values)
    ]
    last = ranged.groupBy("_pid").agg(F.max(F.struct(*fields)).alias("_last"))
    carried = last.select(
        "_pid",
        F.last("_last", ignorenulls=True)
        .over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = local.join(F.broadcast(carried), "_pid", "left")
    same_group = F.lit(True)
    for i, g in enumerate(group):
        same_group = same_group & (F.col(f"_carry._k{i}") == F.col(g))
    take = F.col("_first_here") & F.col("_carry").isNotNull() & same_group
    out = [F.col(c) for c in df.columns]
    for i, v in enumerate(values):
        out.append(F.when(take, F.col(f"_carry._v{i}")).otherwise(F.col(f"{prefix}{v}")).alias(f"{prefix}{v}"))
    return joined.select(*out)
