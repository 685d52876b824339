"""Erasing persons from the stored tables.

An erasure first writes down what it will leave of every batch of files that it touches,
and how many rows each loses. Only then does it replace the batches, each as a whole. If it
stops in between, the next one ends it before its own work, so no row is lost and no person
stays in half of the tables. No other load may write to the tables in the meantime."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.plans import loads as LD
from reportcut.plans import tables as TB
from reportcut.plans.analytics import consumer_sin
from reportcut.session import reliable_checkpoint

ERASURES = "_erasures"
_LOST = "target_table string, file_month string, load_batch string, rows_removed long, rows_left long"


def report_id(target: str) -> str:
    """The column of a stored table that has the report's id."""
    return "id" if target == L.HEADER else "bus_ptnr"


def deceased_consumers(spark: SparkSession, destination: str | LD.Destination) -> DataFrame:
    """Consumers with a stored report that tells of their death, as ``subjects_sin``."""
    deaths, headers = (LD.stored_table(spark, destination, t) for t in ("death", L.HEADER))
    if deaths is None or headers is None:
        return spark.createDataFrame([], "subjects_sin string")
    told = headers.join(deaths.select(F.col("bus_ptnr").alias("id")), "id", "left_semi")
    return told.select(consumer_sin(F.col("subjects_sin")).alias("subjects_sin")).where("subjects_sin is not null").distinct()


def _prepare(spark: SparkSession, dest: LD.Destination, ids: DataFrame, folder: str) -> None:
    """Write what stays of each batch that has reports to erase, and last the rows lost."""

    def prepare(target: str) -> DataFrame | None:
        stored = LD.stored_table(spark, dest, target, with_batch=True)
        if stored is None:
            return None
        marked = stored.join(ids.withColumn("_erased", F.lit(True)), stored[report_id(target)] == ids["erased_id"], "left").drop("erased_id")
        gone = F.count("_erased")
        batches = marked.groupBy(LD.MONTH, LD.BATCH).agg(gone.alias("rows_removed"), (F.count(F.lit(1)) - gone).alias("rows_left"))
        touched = reliable_checkpoint(batches.where("rows_removed > 0"))
        pairs = touched.select(LD.MONTH, LD.BATCH).collect()  # one row per folder of files
        if not pairs:
            return None
        # As literals, the months keep the scan to their own folders.
        own = F.col(LD.MONTH).isin(sorted({m for m, _ in pairs})) & F.concat_ws("/", LD.MONTH, LD.BATCH).isin([f"{m}/{b}" for m, b in pairs])
        marked.where(own & F.col("_erased").isNull()).drop("_erased").write.parquet(f"{folder}/{target}")
        return touched.withColumn("target_table", F.lit(target))

    lost = spark.createDataFrame([], _LOST)
    with ThreadPoolExecutor(LD.TABLES_AT_ONCE) as pool:
        for part in pool.map(prepare, L.target_names(L.TYPED)):
            lost = lost if part is None else lost.unionByName(part)
    lost.coalesce(1).write.parquet(f"{folder}/lost")


def _apply(spark: SparkSession, dest: LD.Destination, folder: str) -> DataFrame:
    """Replace the batches of a prepared erasure, and return what they lose."""
    lost = reliable_checkpoint(spark.read.schema(_LOST).parquet(f"{folder}/lost"))
    batches: dict[str, list] = {}
    for row in lost.collect():  # one row per folder of files
        batches.setdefault(row["target_table"], []).append(row)

    def replace(target: str) -> None:
        touched = batches[target]
        schema = TB.stored_schema(target).add(LD.MONTH, "string").add(LD.BATCH, "string")
        left = spark.read.schema(schema).parquet(f"{folder}/{target}")
        LD.write_batches(left, dest, target, sorted({row[LD.MONTH] for row in touched}))
        LD.empty_batches(left, dest, target, {(row[LD.MONTH], row[LD.BATCH]) for row in touched if not row["rows_left"]})

    with ThreadPoolExecutor(LD.TABLES_AT_ONCE) as pool:
        list(pool.map(replace, batches))
    LD.write_lines(spark, f"{folder}/done", ["done"])
    return lost


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Folders of erasures that were prepared but not ended."""
    if not LD.path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    folders = sorted(f"{path}/{status.getPath().getName()}" for status in found)
    return [f for f in folders if LD.path_exists(spark, f"{f}/lost/_SUCCESS") and not LD.path_exists(spark, f"{f}/done")]


def erase_consumers(consumers: DataFrame, destination: str | LD.Destination) -> DataFrame:
    """Remove all rows of the reports about ``consumers`` (their ``subjects_sin``) from the
    stored typed tables, and return the rows removed and left per table and month.

    If any stored header of a report id shows one of them, all its versions go. Months
    without such reports aren't written. The tables of rejected segments and of
    screened-out reports are not typed tables and stay as they are."""
    spark = consumers.sparkSession
    dest = LD.as_destination(destination)
    path = f"{dest.path.rstrip('/')}/{ERASURES}"
    lost = [_apply(spark, dest, folder) for folder in _unfinished(spark, path)]
    headers = LD.stored_table(spark, dest, L.HEADER)
    if headers is not None:
        named = headers.withColumn("_sin", consumer_sin(F.col("subjects_sin")))
        listed = consumers.select(consumer_sin(F.col("subjects_sin")).alias("_sin")).distinct()
        ids = reliable_checkpoint(named.join(listed, "_sin", "left_semi").select(F.col("id").alias("erased_id")).distinct())
        folder = f"{path}/{uuid.uuid4().hex}"
        _prepare(spark, dest, ids, folder)
        lost.append(_apply(spark, dest, folder))
        own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)
    every = spark.createDataFrame([], _LOST)
    for part in lost:
        every = every.unionByName(part)
    return every.groupBy("target_table", LD.MONTH).agg(F.sum("rows_removed").alias("rows_removed"), F.sum("rows_left").alias("rows_left"))
