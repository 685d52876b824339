"""Header and segment tables of a batch of screened reports.

Typed tables are pure per-report work: find hits, cut, keep, convert.  Their
plans are a Parquet scan, a filter, a projection and one ``Generate`` in a
single stage, with no exchange.

Raw tables add the batch-wide match key (see
:mod:`reportcut.operators.match_keys`), which needs the batch order and is
the only step that shuffles; the report text itself is never shuffled for
segment tables, only the hit windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportcut import layouts as L
from reportcut.operators import match_keys as MK
from reportcut.operators import segments as S
from reportcut.sources import reports as SR
from reportcut.sources.reports import BATCH_ORDER

def _resolve(tables: Sequence[str] | None, profile: str) -> list[L.SegmentTable]:
    if tables is None:
        return list(L.tables_for(profile))
    return [L.table(name, profile) for name in tables]


def typed_hits(screened: DataFrame, tables: Sequence[L.SegmentTable]) -> DataFrame:
    """Typed-profile hits of the given tables, one row per hit."""
    base = screened.select(F.col("id").alias("bus_ptnr"), "file_date", "mfile")
    return S.find_segments(base, tables, L.TYPED, keep=["bus_ptnr", "file_date"])


def typed_table(screened: DataFrame, name: str) -> DataFrame:
    """One typed segment table from screened reports (``full_reports``)."""
    t = L.table(name, L.TYPED)
    return S.parse_table(typed_hits(screened, [t]), t, L.TYPED)


def typed_tables(screened: DataFrame, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Several typed tables of the same reports.  Each table searches only its
    own codes, so writing them one after another does disjoint regex work
    (persist ``screened`` so it is read once)."""
    return {t.output_name(L.TYPED): typed_table(screened, t.output_name(L.TYPED)) for t in _resolve(names, L.TYPED)}


def header_typed(screened: DataFrame) -> DataFrame:
    """Typed header: one row per screened report, 27 fields, dates converted."""
    return screened.select(
        "id", "file_name", "file_date", "business_partner_id", "mfile", *S.header_fields(F.col("mfile"), L.TYPED)
    )


#: The type in which each kind of field is stored.
FIELD_TYPES = {
    None: T.StringType(),
    L.YM: T.StringType(),
    L.LSTRIP: T.StringType(),
    L.SALARY: T.StringType(),
    L.AMT: T.LongType(),
    L.INT: T.LongType(),
    L.FLOAT: T.DoubleType(),
    L.DATE: T.DateType(),
}


#: What loads store of the segments and reports that they leave out.
REJECTED = "rejected_segments"
SCREENED_OUT = "screened_out_reports"
_LEFT_OUT = {
    REJECTED: "target_table string, bus_ptnr string, file_date date, segment_code string, order_in_segment long, segment_text string",
    SCREENED_OUT: "id string, file_date date, business_partner_id string, loaded_at timestamp, reason string, content_length long",
}


def stored_schema(target: str) -> T.StructType:
    """The columns that a typed table is declared to have, whatever a load computes."""
    if target in _LEFT_OUT:
        return T.StructType.fromDDL(_LEFT_OUT[target])
    if target == L.HEADER:
        schema = T.StructType().add("id", "string").add("file_name", "string").add("file_date", "date")
        schema = schema.add("business_partner_id", "string").add("mfile", "string")
        for f in L.HEADER_FIELDS:
            schema = schema.add(f.name, FIELD_TYPES[f.kind])
        return schema
    schema = T.StructType().add("bus_ptnr", "string").add("file_date", "date")
    for f in L.table(target, L.TYPED).fields_for(L.TYPED):
        if f.kind == L.SALARY:
            schema = schema.add("monthly_salary", "long")
        schema = schema.add(f.typed_name or f.name, FIELD_TYPES[f.kind])
    return schema.add("segment_code", "string").add("segment_description", "string").add("order_in_segment", "long")


def as_declared(df: DataFrame, target: str) -> DataFrame:
    """``df`` itself, if its first columns are those declared for the target."""
    declared = [(f.name, f.dataType) for f in stored_schema(target)]
    found = [(f.name, f.dataType) for f in df.schema][: len(declared)]
    if found != declared:
        other = [pair for pair in zip(found, declared) if pair[0] != pair[1]] or "fewer columns"
        raise TypeError(f"{target} differs from its declared columns: {other}")
    return df


def raw_candidates(screened: DataFrame, tables: Sequence[L.SegmentTable]) -> DataFrame:
    """Raw-profile hits keyed by batch order columns."""
    keep = list(BATCH_ORDER)
    return S.find_segments(screened.select(*keep, "mfile"), tables, L.RAW, keep=keep)


def keyed_hits(candidates: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Candidates (from :func:`raw_candidates`) with their ``match_flag``."""
    return MK.attach_counters(candidates, offsets).select(
        S.TARGET,
        MK.match_flag(F.col("segment_code"), F.col("id"), F.col("file_date"), F.col("match_counter")).alias(
            "match_flag"
        ),
        F.col("id").alias("bus_ptnr"),
        "file_date",
        "segment_code",
        "segment_description",
        "order_in_segment",
        S.SEGMENT_TEXT,
    )


def _raw_rows(candidates: DataFrame, offsets: DataFrame, t: L.SegmentTable) -> DataFrame:
    """One raw table from candidates and the offsets of all of them. Only the rows that it
    keeps are shuffled."""
    own = F.col(S.TARGET) == t.name
    kept = candidates.where(own & S.keep_condition(t, L.RAW))
    rows = S.cut_fields(keyed_hits(kept, offsets.where(own)), t, L.RAW, ["match_flag"])
    return rows.select("match_flag", *[F.col(c) for c in rows.columns[:-1]])


def raw_table(screened: DataFrame, name: str) -> DataFrame:
    """One raw segment table of a batch, with match keys.  ``screened`` must
    keep ``loaded_at`` (``full_reports(..., keep_loaded_at=True)``)."""
    t = L.table(name, L.RAW)
    candidates = raw_candidates(screened, [t])
    return _raw_rows(candidates, MK.hit_offsets(candidates), t)


def raw_tables_from_hits(candidates: DataFrame, offsets: DataFrame, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Several raw tables from stored candidates."""
    return {t.name: _raw_rows(candidates, offsets, t) for t in _resolve(names, L.RAW)}


def raw_offsets(screened: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Per (table, report key) match-key offsets for a batch; compute once and
    share between the raw tables and the raw header."""
    return MK.hit_offsets(raw_candidates(screened, _resolve(names, L.RAW)))


def raw_tables(
    screened: DataFrame, names: Sequence[str] | None = None, offsets: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Several raw tables of one batch.  The offsets are computed once for all
    of them (and checkpointed); each table then searches only its own codes."""
    tables = _resolve(names, L.RAW)
    if offsets is None:
        offsets = MK.hit_offsets(raw_candidates(screened, tables))
    return {t.name: _raw_rows(raw_candidates(screened, [t]), offsets, t) for t in tables}


def header_raw(
    screened: DataFrame, names: Sequence[str] | None = None, offsets: DataFrame | None = None
) -> DataFrame:
    """Raw header: five source columns, 27 string fields, then for each table
    ``<table>_nrecords`` (hits before filtering) and ``<table>_flag`` (the
    report's match keys in order, joined by ``', '``; ``''`` if none).

    ``screened`` must keep ``file_raw_content`` and ``loaded_at``."""
    tables = _resolve(names, L.RAW)
    key = list(BATCH_ORDER)
    if offsets is None:
        offsets = MK.hit_offsets(raw_candidates(screened, tables))
    wide = offsets.groupBy(*key).pivot(S.TARGET, [t.name for t in tables]).agg(F.first("base"))

    # Per-code hit counts, evaluated once per report row behind the join, which moves
    # the text once: the body is cut from it afterwards.
    codes_by_hits = {f"_hits_{t.name}_{c.code}": (t, c) for t in tables for c in t.codes_for(L.RAW)}
    counts = {(t.name, c.code): f"_n_{t.name}_{c.code}" for t, c in codes_by_hits.values()}
    rows = screened.select("id", "file_name", "file_date", "business_partner_id", "file_raw_content", "loaded_at")
    renamed = wide.select(*key, *[F.col(t.name).alias(f"_base_{t.name}") for t in tables])
    joined = rows.join(renamed, key, "left")
    # Copies of a report row (same key) are numbered apart; the join output is
    # already clustered by the key, so this adds no shuffle.
    joined = joined.withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy("file_name")) - 1)
    joined = joined.withColumn("mfile", SR.report_body(F.col("file_raw_content")))
    if codes_by_hits:
        kept = [F.col(c) for c in joined.columns]
        sizes = [F.size(hits).alias(counts[t.name, c.code]) for hits, (t, c) in codes_by_hits.items()]
        joined = S.with_hits(joined, {hits: c for hits, (_, c) in codes_by_hits.items()}).select(*kept, *sizes)

    date_text = F.date_format("file_date", "yyyyMMdd")
    out = [
        "id",
        "file_name",
        "file_date",
        "business_partner_id",
        "file_raw_content",
        *S.header_fields(F.col("mfile"), L.RAW),
    ]
    for t in tables:
        codes = t.codes_for(L.RAW)
        n = F.lit(0)
        for c in codes:
            n = n + F.col(counts[(t.name, c.code)])
        n = n.cast("long")
        base = F.col(f"_base_{t.name}") + F.col("_copy") * n

        def code_at(k, codes=codes, t=t):
            expr = None
            upto = F.lit(0)
            for c in codes[:-1]:
                upto = upto + F.col(counts[(t.name, c.code)])
                expr = F.when(k < upto, F.lit(c.code)) if expr is None else expr.when(k < upto, F.lit(c.code))
            last = F.lit(codes[-1].code)
            return last if expr is None else expr.otherwise(last)

        keys = F.transform(
            F.sequence(F.lit(0).cast("long"), n - 1),
            lambda k: F.concat(code_at(k), F.col("id"), date_text, F.format_string("%010d", base + k)),
        )
        out.append(n.alias(f"{t.name}_nrecords"))
        out.append(F.when(n > 0, F.array_join(keys, ", ")).otherwise(F.lit("")).alias(f"{t.name}_flag"))
    return joined.select(*out)
