"""Session helpers: shared checkpoint folder and partition sizing."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be a shared folder and must be configured.  Only a
    local-mode session without one gets a private folder, since there the
    local disk is the whole cluster."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="reportcut-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage,
    so later stages see exactly these rows even if executors are lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_rounds(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes rows to shared storage and reads them again, for
    loops over joins. All its files are removed afterwards.

    A checkpoint keeps the planner's estimate of its size, a product over all joins
    before it, whose digits double in every round until they fill the driver's memory.
    Files have their own size. That is less than their rows take in memory, so it must
    not lead to a broadcast."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/reportcut-rounds-{uuid.uuid4().hex}"
    numbers = count()

    def stored(rows: DataFrame) -> DataFrame:
        own = f"{path}/{next(numbers)}"
        rows.write.parquet(own)
        return spark.read.schema(rows.schema).parquet(own).hint("merge")

    try:
        yield stored
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count for explicit range shuffles: the session's shuffle
    partition setting, and at least the cluster's default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def state_on_disk(spark: SparkSession) -> None:
    """Let streams keep their state in RocksDB, on the executors' disks, unless the session
    names another provider. State that never expires would fill the executors' heaps."""
    name = "spark.sql.streaming.stateStore.providerClass"
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(name, heap) == heap and not spark.sparkContext.getConf().get(name, None):
        spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Let Spark split what it compiles into methods that the JVM optimises, unless the
    session has its own limit. HotSpot only interprets methods above 8,000 bytes, which the
    many fields of a segment table exceed."""
    name = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(name, None) not in (None, "65535"):
        yield
        return
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.unset(name)
