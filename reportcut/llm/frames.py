"""Columns computed from whole texts by Python functions over Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows of text that go to a Python worker at a time.
BATCH_ROWS = 1000

#: Only glibc has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give the memory of freed arrays back to the system. Spark keeps its Python
    workers for later tasks, and what they hold on to would add up there."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS``, so that the texts in flight
    between an executor and its Python workers stay a small part of its memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by name, whatever their case; unknown names do nothing."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in taken])


def keeping_columns(df: DataFrame, taken: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` keeps of ``df``, with the columns of ``df`` alone. Those that
    are named like one of ``taken``, which ``work`` uses itself, have other names meanwhile."""
    names = {n.lower() for n in taken}
    used = {c.lower() for c in df.columns}
    free = (f"_own{i}" for i in count() if f"_own{i}" not in used)
    aside = {c: next(free) for c in df.columns if c.lower() in names}
    done = work(df.withColumnsRenamed(aside))
    return done.select(*[F.col(f"`{aside.get(c, c).replace('`', '``')}`").alias(c) for c in df.columns])


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    added: str,
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Append the columns ``added`` (a DDL string) that ``compute`` derives from
    each batch of the column ``text``.

    Rows stay in their tasks: nothing is shuffled, and a task holds one batch.
    A column of ``df`` with the name of an added one is replaced.
    """
    limit_batches(df.sparkSession)
    new = T.StructType.fromDDL(added)
    df = without(df, new.names)
    kept = [f for f in df.schema.fields if keep_text or f.name.lower() != text.lower()]
    kept_names = [f.name for f in kept]
    at = [c.lower() for c in df.columns].index(text.lower())
    schema = T.StructType([*kept, *new.fields])

    def run(batches):
        for batch in batches:
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name in kept_names]
            columns += compute(batch.column(at))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            del batch, columns
            release_memory()

    return df.mapInArrow(run, schema)
