"""Loading parsed tables: month-partitioned writes, a load ledger, resumable
and idempotent reruns, backfills, appends and dry runs.

Layout of a destination folder::

    <destination>/<table>/file_month=YYYYMM/load_batch=<batch>/part-*   one table per target
    <destination>/_load_ledger/events-*.json                            logged events, JSON lines

All loads share this layout. A full load of a month writes the batch ``full`` and
empties the month's other batches, so a rerun replaces the month. Appends and
streams add batches of their own, each of which a repeated run writes again as a
whole (dynamic partition overwrite), so no row is stored twice.  Row counts per
month are observed during the write itself.

Every table's load is logged as started, then as done, skipped or failed.  The last
event follows the write's commit: a crash between the two only repeats an
overwrite on the next run. An event's start says up to which load time its month's
reports are stored, so that appends and streams take only what landed later; their own
events have the greatest load time that they stored.

Reports are searched once. All segments found go to a staging table in the session's
shared folder for the time of the load, and each target reads its own part of it.
Rejected segments and screened-out reports are stored next to the targets, as tables of
the same layout.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportcut import layouts as L
from reportcut.operators import match_keys as MK
from reportcut.operators import segments as S
from reportcut.plans import batch as B
from reportcut.plans import tables as TB
from reportcut.session import checkpoint_dir, reliable_checkpoint, small_methods
from reportcut.sources import reports as SR

LEDGER_DIR = "_load_ledger"
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("target_table", T.StringType()),
        T.StructField("file_month", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
MONTH = "file_month"
BATCH = "load_batch"
FULL_LOAD = "full"
FINISHED = ("done", "skipped_empty")
REJECTED, SCREENED_OUT = TB.REJECTED, TB.SCREENED_OUT
#: A report takes some 10 KB, so that a header file stays below 1 GB.
HEADER_ROWS_PER_FILE = 50_000
#: Tables written at a time. Most are small, and their commits would leave a cluster idle.
TABLES_AT_ONCE = 4


@dataclass(frozen=True)
class Written:
    target_table: str
    file_month: str
    rows_written: int


@dataclass(frozen=True)
class Destination:
    """A folder of stored tables, in any file format that Spark can write by partition."""

    path: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def table(self, target: str) -> str:
        return f"{self.path.rstrip('/')}/{target}"


@dataclass(frozen=True)
class Run:
    """A load: its id, profile and start, and the months for which an earlier time than
    the start is what the load's reports reach up to."""

    run_id: int
    profile: str
    started: dt.datetime
    reaches: Mapping[str, dt.datetime] = field(default_factory=dict)


def as_destination(destination: str | Destination) -> Destination:
    return destination if isinstance(destination, Destination) else Destination(destination)


def _new_run(profile: str, run_id: int | None = None) -> Run:
    return Run(run_id if run_id is not None else time.time_ns() // 1000, profile, _now())


def _months(first: dt.date, last: dt.date) -> list[str]:
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _stored_batches(spark: SparkSession, path: str) -> set[tuple[str, str]]:
    """The months of a stored table with their batches, from its folders' names."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def values(folder, column: str) -> list[tuple]:
        inside = [status.getPath() for status in fs.listStatus(folder) if status.isDirectory()]
        return [(p, p.getName().partition("=")[2]) for p in inside if p.getName().startswith(f"{column}=")]

    if not fs.exists(root):
        return set()
    return {(month, batch) for folder, month in values(root, MONTH) for _, batch in values(folder, BATCH)}


def write_batches(df: DataFrame, destination: str | Destination, target: str, months: Sequence[str]) -> dict[str, int]:
    """Write ``df`` (with ``file_month`` and ``load_batch``) as ``target`` under
    ``destination``, replacing exactly the batches that it has rows of, and return
    the rows written for each month.

    Counts are observed while writing: one exact conditional count per month
    of the range (a bounded number of aggregates), collected from the write's
    result stage, so each task is counted once and no second pass is needed."""
    dest = as_destination(destination)
    seen = Observation(f"rows_{target}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.when(F.col(MONTH) == m, 1)).alias(f"m{m}") for m in months]
    writer = df.observe(seen, *metrics).write.format(dest.fmt).options(**dest.options).mode("overwrite")
    if target == L.HEADER:
        writer = writer.option("maxRecordsPerFile", HEADER_ROWS_PER_FILE)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, BATCH).save(dest.table(target))
    observed = seen.get
    return {m: int(observed.get(f"m{m}", 0) or 0) for m in months}


def empty_batches(df: DataFrame, destination: Destination, target: str, batches: set[tuple[str, str]]) -> None:
    """Overwrite batches of a stored table with no rows."""
    if batches:
        empty = df.sparkSession.createDataFrame([], df.drop(MONTH, BATCH).schema)
        for month, batch in sorted(batches):
            writer = empty.write.format(destination.fmt).options(**destination.options).mode("overwrite")
            writer.save(f"{destination.table(target)}/{MONTH}={month}/{BATCH}={batch}")


def write_months(df: DataFrame, destination: str | Destination, target: str, months: Sequence[str]) -> dict[str, int]:
    """Write ``df`` (with ``file_month``) as all that ``target`` has of the given
    months, and return the stored rows of each.  What else the table had of them
    is overwritten with no rows.  An empty header is stored too, as files without
    rows."""
    dest = as_destination(destination)
    counts = write_batches(df.withColumn(BATCH, F.lit(FULL_LOAD)), dest, target, months)
    stored = _stored_batches(df.sparkSession, dest.table(target))
    stale = {(m, b) for m, b in stored if m in counts and (b != FULL_LOAD or counts[m] == 0)}
    if target == L.HEADER:
        stale |= {(m, FULL_LOAD) for m, n in counts.items() if n == 0}
    empty_batches(df, dest, target, stale)
    return counts


@contextmanager
def staged(hits: DataFrame) -> Iterator[DataFrame]:
    """Found segments in a table on shared storage, split by target, which is removed
    afterwards. Large targets and months get files of their own, so that the tables
    written from it need no further shuffle."""
    spark = hits.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/reportcut-staging-{uuid.uuid4().hex}"
    hits = hits.withColumn(MONTH, SR.file_month(F.col("file_date")))
    try:
        hits.hint("rebalance", S.TARGET, MONTH).write.partitionBy(S.TARGET).parquet(path)
        yield spark.read.schema(hits.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _logged(
    df: DataFrame,
    destination: Destination,
    target: str,
    months: Sequence[str],
    run: Run,
    write: Callable[..., dict[str, int]] = write_months,
) -> list[Written]:
    """Write one target and log its months: as started before, and afterwards as
    done, skipped (a segment table without rows) or failed."""
    spark = df.sparkSession

    def log(status: Callable[[str], str], rows: Mapping[str, int], finished: dt.datetime | None) -> None:
        started = {m: run.reaches.get(m, run.started) for m in months}
        events = [(run.run_id, run.profile, target, m, status(m), rows.get(m), started[m], finished) for m in months]
        append_ledger(spark, destination.path, events)

    log(lambda m: "started", {}, None)
    try:
        counts = write(df, destination, target, months)
    except Exception:
        log(lambda m: "failed", {}, _now())
        raise
    log(lambda m: "done" if counts[m] or target == L.HEADER else "skipped_empty", counts, _now())
    return [Written(target, m, n) for m, n in counts.items() if n or target == L.HEADER]


def _ledger_dir(destination: str) -> str:
    return f"{destination.rstrip('/')}/{LEDGER_DIR}"


def append_ledger(spark: SparkSession, destination: str, rows: list[tuple]) -> None:
    """Append ledger events as one small JSON-lines file, written directly
    through the Hadoop file system (no Spark job) and durable once closed."""
    if not rows:
        return
    names = [f.name for f in SR.LEDGER_SCHEMA.fields]
    lines = []
    for row in rows:
        record = dict(zip(names, row))
        for key in ("started_at", "finished_at"):
            if record[key] is not None:
                record[key] = record[key].strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
        lines.append(json.dumps(record))
    write_lines(spark, f"{_ledger_dir(destination)}/events-{uuid.uuid4().hex}.json", lines)


def write_lines(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Write a small new text file through the Hadoop file system."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, False)
    try:
        stream.write(bytearray(("\n".join(lines) + "\n").encode("utf-8")))
    finally:
        stream.close()


def read_written_ledger(spark: SparkSession, destination: str) -> DataFrame | None:
    """The ledger events a destination has recorded, or None if none yet."""
    path = _ledger_dir(destination)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(SR.LEDGER_SCHEMA).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").json(path)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, SR.file_month(F.col("file_date")))


def _result(spark: SparkSession, written: list[Written]) -> DataFrame:
    return spark.createDataFrame([(w.target_table, w.file_month, w.rows_written) for w in written], RESULT_SCHEMA)


def _write_typed(
    reports: DataFrame,
    destination: Destination,
    names: Sequence[str],
    header: bool,
    months: Sequence[str],
    run: Run,
    write: Callable[..., dict[str, int]] = write_months,
    select: Callable[[DataFrame, str], DataFrame] = lambda df, target: df,
) -> list[Written]:
    """Search ``reports`` once and write their typed tables. ``select`` narrows the rows of
    a target by their ``loaded_at``. If all tables are asked for, what the load rejects is
    stored too."""
    screened = SR.full_reports(reports, keep_loaded_at=True)
    tables = {name: L.table(name, L.TYPED) for name in names}

    def store_segments(found: DataFrame, name: str) -> list[Written]:
        kept = select(found.where(F.col(S.TARGET) == name), name).where(S.keep_condition(tables[name], L.TYPED))
        rows = TB.as_declared(S.cut_fields(kept, tables[name], L.TYPED, [MONTH]), name)
        return _logged(rows, destination, name, months, run, write)

    def store_rejected(found: DataFrame) -> list[Written]:
        # Each table's rule is compiled by itself: one expression of all would be too large
        # for the JVM to optimise.
        hits = select(found, REJECTED)
        parts = [hits.where((F.col(S.TARGET) == name) & ~S.keep_condition(t, L.TYPED)) for name, t in tables.items()]
        write(B.rejected_columns(functools.reduce(DataFrame.unionAll, parts), [MONTH]), destination, REJECTED, months)
        return []

    def store_screened_out() -> list[Written]:
        dropped = SR.screened_out_reports(select(_with_month(reports), SCREENED_OUT))
        # Without its text a report is small. Each month then takes one file, not one a task.
        write(_with_month(dropped).hint("rebalance", MONTH), destination, SCREENED_OUT, months)
        return []

    def store_header() -> list[Written]:
        heads = TB.as_declared(TB.header_typed(select(_with_month(screened), L.HEADER)), L.HEADER)
        return _logged(_with_month(heads), destination, L.HEADER, months, run, write)

    written: list[Written] = []
    if names:
        keys = ["bus_ptnr", "file_date", "loaded_at"]
        hits = S.find_segments(screened.withColumnRenamed("id", "bus_ptnr"), list(tables.values()), L.TYPED, keys)
        with small_methods(reports.sparkSession), staged(hits) as found, ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            loads = [pool.submit(store_segments, found, name) for name in names]
            if len(names) == len(L.TYPED_TABLES):
                loads += [pool.submit(store_rejected, found), pool.submit(store_screened_out)]
            written = [w for load in loads for w in load.result()]
    # The header comes last: a month that has one is complete.
    return written + (store_header() if header else [])


def load_typed(
    reports: DataFrame,
    destination: str | Destination,
    begin: tuple[int, int],
    end: tuple[int, int] | None = None,
    tables: Sequence[str] | None = None,
    header: bool = True,
    run_id: int | None = None,
) -> DataFrame:
    """Parse every month from ``begin`` to ``end`` (inclusive) into the typed
    header and segment tables and write them month-partitioned.

    Months are independent (typed tables have no batch-wide numbering), so a
    range is one pass: one search, one write per table.  Returns one row per
    (target, month) written: segment tables with rows, and the header for
    every month of the range (0 rows allowed).  A load of all tables also stores
    its months' ``rejected_segments`` and ``screened_out_reports``."""
    run = _new_run(L.TYPED, run_id)
    months = _months(*SR.month_range_bounds(begin, end))
    names = list(tables) if tables is not None else [t.output_name(L.TYPED) for t in L.TYPED_TABLES]
    landed = SR.scan_month_range(reports, begin, end)
    written = _write_typed(landed, as_destination(destination), names, header, months, run) if months else []
    return _result(reports.sparkSession, written)


def load_raw(
    reports: DataFrame,
    destination: str | Destination,
    begin: tuple[int, int],
    end: tuple[int, int] | None = None,
    tables: Sequence[str] | None = None,
    header: bool = True,
    run_id: int | None = None,
    header_tables: Sequence[str] | None = None,
) -> DataFrame:
    """Parse every month from ``begin`` to ``end`` (inclusive) into the raw segment
    tables and the raw header (with counts and key lists of ``header_tables``, by
    default the selected tables); write the segment tables first and the header last.

    Match keys start again in every month, so a range is one pass and stores
    what loads of its single months would."""
    spark = reports.sparkSession
    dest = as_destination(destination)
    run = _new_run(L.RAW, run_id)
    months = _months(*SR.month_range_bounds(begin, end))
    if not months:
        return _result(spark, [])
    names = list(tables) if tables is not None else [t.name for t in L.RAW_TABLES]
    screened = SR.full_reports(SR.scan_month_range(reports, begin, end), keep_content=True, keep_loaded_at=True)
    written: list[Written] = []
    offsets = None
    if names:
        with staged(TB.raw_candidates(screened, [L.table(n, L.RAW) for n in names])) as found:
            candidates = found.drop(MONTH)
            offsets = reliable_checkpoint(MK.hit_offsets(candidates))
            for name, parsed in TB.raw_tables_from_hits(candidates, offsets, names).items():
                written += _logged(_with_month(parsed), dest, name, months, run)
    if header:
        head_names = list(header_tables) if header_tables is not None else names
        head = TB.header_raw(screened, head_names, offsets if head_names == names else None)
        written += _logged(_with_month(head), dest, L.HEADER, months, run)
    return _result(spark, written)


# ---------------------------------------------------------------------------
# What landed since the last loads
# ---------------------------------------------------------------------------

Loads = Mapping[str, Mapping[str, int]]


def last_loads(spark: SparkSession, ledgers: Sequence[DataFrame], except_run: int | None = None) -> Loads:
    """Per typed target and month, the load time in microseconds up to which its reports
    are stored: the latest start of a load that ``ledgers`` record as finished."""
    events = spark.createDataFrame([], SR.LEDGER_SCHEMA)
    for ledger in ledgers:
        events = events.unionByName(ledger)
    finished = events.where((F.col("profile") == L.TYPED) & F.col("status").isin(*FINISHED))
    if except_run is not None:
        finished = finished.where(F.col("run_id") != except_run)
    since = finished.groupBy("target_table", MONTH).agg(F.unix_micros(F.max("started_at")).alias("since"))
    out: dict[str, dict[str, int]] = {}
    for target, month, micros in since.collect():  # one row per target and month
        out.setdefault(target, {})[month] = micros
    return out


def _time(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def _since(loads: Loads, target: str) -> Column:
    """When a row's month was last loaded into ``target``, null if never. Rejected rows
    belong to the header's loads."""
    own = loads.get(L.HEADER if target in (REJECTED, SCREENED_OUT) else target, {})
    if not own:
        return F.lit(None).cast("long")
    return F.try_element_at(F.create_map(*[F.lit(x) for item in own.items() for x in item]), F.col(MONTH))


def landed_since(df: DataFrame, loads: Loads, target: str) -> DataFrame:
    """The rows whose report landed after the last load of their month into ``target``."""
    since = _since(loads, target)
    return df.where(since.isNull() | (F.unix_micros("loaded_at") > since))


def append_new_reports(
    reports: DataFrame,
    ledgers: Sequence[DataFrame],
    destination: str | Destination,
) -> DataFrame:
    """Parse the reports that landed since each typed target's last load of their
    month, and append their rows to the stored tables.

    The last load is the latest start that ``ledgers`` or the destination's own
    ledger record as finished; a month without one is new as a whole.  The rows that
    follow a load form one batch, named for its start.  If a run stops before its
    tables are logged, the next one starts from the same load and writes that batch
    again.  Returns one row per target and month with rows appended.

    Only the months with new reports are searched, and of each month that every target has
    been loaded with, only what landed later."""
    spark = reports.sparkSession
    dest = as_destination(destination)
    run = _new_run(L.TYPED)
    own = read_written_ledger(spark, dest.path)
    loads = last_loads(spark, [*ledgers, *([own] if own is not None else [])])
    landed = reports.where(F.col("loaded_at") <= F.lit(run.started.replace(tzinfo=dt.timezone.utc)))
    newest = _with_month(landed.where("file_date is not null")).groupBy(MONTH).agg(F.unix_micros(F.max("loaded_at"))).collect()  # one row per month
    targets = L.target_names(L.TYPED)
    oldest = {month: min(loads.get(target, {}).get(month, -1) for target in targets) for month, _ in newest}
    months = sorted(month for month, latest in newest if latest > oldest[month])
    if not months:
        return _result(spark, [])
    run = replace(run, reaches={month: _time(latest) for month, latest in newest})
    first, last = ((int(m[:4]), int(m[4:])) for m in (months[0], months[-1]))
    fresh = SR.scan_month_range(landed, first, last)
    lowest = min(oldest[month] for month in months)
    if lowest >= 0:
        fresh = fresh.where(F.col("loaded_at") > F.lit(dt.datetime.fromtimestamp(lowest // 10**6, dt.timezone.utc)))
    fresh = landed_since(_with_month(fresh), {L.HEADER: {m: since for m, since in oldest.items() if since >= 0}}, L.HEADER).drop(MONTH)

    def write(df: DataFrame, destination: Destination, target: str, months: Sequence[str]) -> dict[str, int]:
        batch = F.concat(F.lit("after-"), F.coalesce(_since(loads, target), F.lit(0)))
        return write_batches(df.withColumn(BATCH, batch), destination, target, months)

    names = [t.output_name(L.TYPED) for t in L.TYPED_TABLES]
    written = _write_typed(fresh, dest, names, True, months, run, write, lambda df, target: landed_since(df, loads, target))
    return _result(spark, [w for w in written if w.rows_written])


def load_stream_batch(batch: DataFrame, destination: str | Destination, stream_id: str, batch_id: int, repeats: bool) -> None:
    """Parse one micro-batch of a stream into the typed tables, under a batch named for
    both ids, so that a repeated one overwrites what it wrote before.

    Reports that other loads have stored already are left out. The ledger gets the
    greatest load time of each month, so that other loads leave out this stream's. A
    micro-batch that ``repeats`` one that didn't end may find that others have stored its
    reports meanwhile, and then also empties what it had written."""
    spark = batch.sparkSession
    dest = as_destination(destination)
    latest = _with_month(batch.where("file_date is not null and loaded_at is not null")).groupBy(MONTH).agg(F.unix_micros(F.max("loaded_at"))).collect()  # one row per month
    reaches = {month: _time(micros) for month, micros in latest}
    if not reaches:
        return
    run = Run(uuid.UUID(stream_id).int >> 65, L.TYPED, _now(), reaches)
    ledger = read_written_ledger(spark, dest.path)
    loads = last_loads(spark, [ledger] if ledger is not None else [], except_run=run.run_id)
    name = f"stream-{stream_id}-{batch_id}"

    def write(df: DataFrame, destination: Destination, target: str, months: Sequence[str]) -> dict[str, int]:
        counts = write_batches(df.withColumn(BATCH, F.lit(name)), destination, target, months)
        if repeats:
            stored = _stored_batches(spark, destination.table(target))
            empty_batches(df, destination, target, {(m, b) for m, b in stored if b == name and not counts.get(m)})
        return counts

    names = [t.output_name(L.TYPED) for t in L.TYPED_TABLES]
    _write_typed(batch, dest, names, True, sorted(reaches), run, write, lambda df, target: landed_since(df, loads, target))


def stored_table(spark: SparkSession, destination: str | Destination, target: str, with_batch: bool = False) -> DataFrame | None:
    """A stored typed table with its ``file_month``, whichever loads wrote it, and if asked
    for with the ``load_batch`` of each row."""
    dest = as_destination(destination)
    if not path_exists(spark, dest.table(target)):
        return None
    schema = TB.stored_schema(target).add(MONTH, "string").add(BATCH, "string")
    stored = spark.read.format(dest.fmt).schema(schema).options(**dest.options).load(dest.table(target))
    return stored if with_batch else stored.drop(BATCH)


def finished_targets(ledger: DataFrame, profile: str, file_month: str) -> set[str]:
    """Targets the ledger records as finished (``done`` or ``skipped_empty``)
    for a profile and month.  The result is bounded by the target count."""
    rows = (
        ledger.where(
            (F.col("profile") == profile)
            & (F.col(MONTH) == file_month)
            & F.col("status").isin(*FINISHED)
        )
        .select("target_table")
        .distinct()
        .collect()
    )
    return {r["target_table"] for r in rows}


def resume_load(
    reports: DataFrame,
    ledgers: Sequence[DataFrame],
    destination: str | Destination,
    profile: str,
    year: int,
    month: int,
) -> DataFrame:
    """Load only the targets of a month that no ledger records as finished.

    ``ledgers`` are the load histories to consult (for example an earlier
    system's ledger and this destination's own).  Each unfinished target is
    loaded exactly as the monthly load would; a rerun after success finds
    nothing left and writes nothing."""
    spark = reports.sparkSession
    file_month = f"{year:04d}{month:02d}"
    own = read_written_ledger(spark, as_destination(destination).path)
    all_ledgers = list(ledgers) + ([own] if own is not None else [])
    done: set[str] = set()
    for ledger in all_ledgers:
        done |= finished_targets(ledger, profile, file_month)
    targets = [t for t in L.target_names(profile) if t not in done]
    if not targets:
        return _result(spark, [])
    segments = [t for t in targets if t != L.HEADER]
    with_header = L.HEADER in targets
    if profile == L.TYPED:
        loaded = load_typed(reports, destination, (year, month), None, segments, with_header)
    else:
        # A resumed header carries every table's counts and keys, as a full load's does.
        every = [t.name for t in L.RAW_TABLES]
        loaded = load_raw(reports, destination, (year, month), None, segments, with_header, header_tables=every)
    got = {(r["target_table"], r["file_month"]): r["rows_written"] for r in loaded.collect()}
    return _result(spark, [Written(t, file_month, got.get((t, file_month), 0)) for t in targets])


def dry_run_sample(reports: DataFrame, year: int, month: int, n: int = 20, profile: str = L.TYPED) -> DataFrame:
    """Parse the first ``n`` report rows of a month (batch order, before
    screening) into every table of the profile and return each table's row
    count.  Nothing is written."""
    # Materialised once, so every table parses exactly the same n rows.
    sample = reliable_checkpoint(SR.sample_reports(SR.scan_month(reports, year, month), n))
    spark = reports.sparkSession
    if profile == L.TYPED:
        screened = SR.full_reports(sample)
        parts = [TB.header_typed(screened).select(F.lit(L.HEADER).alias("table_name"))]
        for name, df in TB.typed_tables(screened).items():
            parts.append(df.select(F.lit(name).alias("table_name")))
    else:
        screened = SR.full_reports(sample, keep_content=True, keep_loaded_at=True)
        parts = [TB.header_raw(screened).select(F.lit(L.HEADER).alias("table_name"))]
        for name, df in TB.raw_tables(screened).items():
            parts.append(df.select(F.lit(name).alias("table_name")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    names = [t.output_name(profile) for t in L.tables_for(profile)] + [L.HEADER]
    every = spark.createDataFrame([(t,) for t in names], "table_name string")
    return every.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
