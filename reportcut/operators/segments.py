"""Layout-driven operators: find segment markers, cut fields, keep or reject.

All of these are narrow ``DataFrame -> DataFrame`` transformations: a report
is parsed entirely within its own row, so none of them shuffles.

Finding hits
    All markers are found in one ``regexp_extract_all`` pass over the text, which
    consumes only the codes and captures the segment windows in a lookahead. Hits of one
    marker never overlap (``' CA CA '`` is one hit) while a window may run into the next
    segment, exactly like a plain left-to-right substring search for each marker. The
    windows are dealt to one array per code, tagged with their code and 1-based ordinal
    and flattened with ``inline`` in a single ``Generate``.
Cutting fields
    ``substring`` on the captured window; a slice past the end is short or
    ``''``.
Keep rules
    Evaluated on the strings before conversion (typed months already
    reordered).  In the typed profile a tested field whose slice is empty,
    because the report ends before it, rejects the row.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportcut import layouts as L
from reportcut.functions import rules as R

SEGMENT_TEXT = "segment_text"
HIT_INDEX = "hit_index"
TARGET = "target_table"


def marker_pattern(codes: Sequence[L.Code]) -> str:
    """Regex that finds the markers of all ``codes`` in one pass. Group 1 is the segment
    window of a hit, from the code's first letter.

    A hit consumes its code alone, so that the space behind it may lead the next marker.
    Only the same marker can't share that space: a code that directly repeats a
    space-led one is passed over."""
    first, second = ("".join(sorted({c.code[i] for c in codes})) for i in (0, 1))
    led = [c for c in codes if c.space_led]
    windows = "|".join(
        f"{behind}(?:{_windows(some)})" for behind, some in (("", [c for c in codes if not c.space_led]), ("(?<= )", led)) if some
    )
    passed = rf"(?:(?<=(?=({'|'.join(c.code for c in led)})).).(?: \2(?= ))?|.)" if led else "."
    # Most places fail the first letter's test, which costs far less than trying every code.
    # The rest looks back at that letter.
    return f"(?s)[{first}](?=[{second}] )(?<=(?=({windows})).){passed}"


def _windows(codes: Sequence[L.Code]) -> str:
    """The segment windows of ``codes`` as alternatives, by the codes' first letters."""
    rest: dict[str, list[str]] = {}
    for c in codes:
        rest.setdefault(c.code[0], []).append(f"{c.code[1]} .{{0,{c.window - 3}}}")
    return "|".join(f"{letter}(?:{'|'.join(some)})" for letter, some in rest.items())


def with_hits(rows: DataFrame, codes: Mapping[str, L.Code], body: str = "mfile") -> DataFrame:
    """Add one array column for each of the named codes: the windows of its hits in
    ``body``, in their order. The text is searched once for all of them."""
    distinct = {c.code: c for c in codes.values()}
    found = rows.select("*", F.regexp_extract_all(F.col(body), F.lit(marker_pattern(list(distinct.values()))), 1).alias("_found"))
    own = [F.expr(f"filter(_found, s -> startswith(s, '{c.code} '))").alias(name) for name, c in codes.items()]
    return found.select(*[F.col(c) for c in rows.columns], *own)


def _tag(array_col: str, code: L.Code, table_name: str, earlier: list[str]) -> Column:
    """Tag each captured window with its table, code, 1-based ordinal and its
    index among the report's hits of the table (hits of earlier codes first).
    Written as one SQL expression: a single call to build, however many codes."""
    offset = " + ".join(f"size(`{c}`)" for c in earlier) or "0"
    return F.expr(
        f"transform(`{array_col}`, (s, i) -> named_struct("
        f"'{TARGET}', '{table_name}', 'segment_code', '{code.code}', "
        f"'segment_description', '{code.description}', "
        f"'order_in_segment', CAST(i + 1 AS BIGINT), '{HIT_INDEX}', CAST(i + {offset} AS BIGINT), "
        f"'{SEGMENT_TEXT}', s))"
    )


def find_segments(
    reports: DataFrame,
    tables: Sequence[L.SegmentTable],
    profile: str,
    keep: Sequence[str],
    body: str = "mfile",
) -> DataFrame:
    """One row per marker hit of the given tables' codes.

    Columns: ``keep`` columns, ``target_table``, ``segment_code``,
    ``segment_description``, ``order_in_segment`` (hit number per report row
    and code, from 1), ``hit_index`` (0-based position of the hit among the
    report's hits of its table, in code order then position) and
    ``segment_text`` (up to the code's window, from the code's first letter).
    """
    arrays = [(t, c, f"_hits_{t.output_name(profile)}_{c.code}") for t in tables for c in t.codes_for(profile)]
    rows = reports.select(*[F.col(k) for k in dict.fromkeys([*keep, body])])
    hits = with_hits(rows, {name: c for _, c, name in arrays}, body)
    tagged = []
    for t in tables:
        earlier: list[str] = []
        for tt, c, col_name in arrays:
            if tt is not t:
                continue
            tagged.append(_tag(col_name, c, t.output_name(profile), earlier))
            earlier = earlier + [col_name]
    flat = F.concat(*tagged) if len(tagged) > 1 else tagged[0]
    return hits.select(*[F.col(k) for k in keep], F.inline(flat))


def _slice(text: Column, f: L.Field) -> Column:
    if f.width == 0:
        return F.lit("")
    return F.substring(text, f.start + 1, f.width)


def _segment_slice(f: L.Field) -> Column:
    """A field of ``segment_text``. ASCII text, where each character is one byte, is cut by
    bytes: finding a character's place means passing all those before it."""
    text = F.col(SEGMENT_TEXT)
    if f.width == 0:
        return F.lit("")
    by_bytes = F.substring(text.cast("binary"), f.start + 1, f.width).cast("string")
    return F.when(F.octet_length(text) == F.char_length(text), by_bytes).otherwise(_slice(text, f))


class _FieldAccess:
    """Attribute access to a table's field strings, remembering what a rule tested."""

    def __init__(self, cols: dict[str, Column]):
        self._cols = cols
        self._used: list[str] = []

    def __getattr__(self, name: str) -> Column:
        if name.startswith("_"):
            raise AttributeError(name)
        self._used.append(name)
        return self._cols[name]


def field_strings(table: L.SegmentTable, profile: str) -> dict[str, Column]:
    """Per field, the string a rule sees: the raw slice of ``segment_text``,
    or in the typed profile the reordered month / left-stripped text."""
    code = F.col("segment_code")
    out: dict[str, Column] = {}
    fields = table.fields_for(profile)
    per_code = [c for c in table.codes_for(profile) if c.raw_fields is not None] if profile == L.RAW else []
    for i, f in enumerate(fields):
        if per_code:
            expr = None
            for c in per_code:
                piece = _segment_slice(c.raw_fields[i])
                expr = F.when(code == c.code, piece) if expr is None else expr.when(code == c.code, piece)
            value = expr
        else:
            value = _segment_slice(f)
        if profile == L.TYPED:
            if f.kind == L.YM:
                value = R.month_year_to_yyyymm(value)
            elif f.kind == L.LSTRIP:
                value = R.lstrip(value)
        out[f.name] = value
    return out


@functools.cache
def keep_condition(table: L.SegmentTable, profile: str) -> Column:
    """The table's keep rule over a hit's ``segment_text`` as a boolean column
    (never null).  Built once per table and profile: the expression does not
    depend on the DataFrame it is applied to."""
    strings = field_strings(table, profile)
    access = _FieldAccess(strings)
    cond = table.rule_for(profile)(access)
    if profile == L.TYPED:
        # A report cut off before a tested field has no slice of it; a blank one does.
        fields = {f.name: f for f in table.fields_for(profile)}
        for name in dict.fromkeys(access._used):
            cond = cond & (F.length(SEGMENT_TEXT) > fields[name].start)
    return F.coalesce(cond, F.lit(False))


def with_keep_flag(
    hits: DataFrame, tables: Iterable[L.SegmentTable], profile: str, name: str = "kept"
) -> DataFrame:
    """Add the keep flag of whichever table each hit belongs to.

    Each table's rule is its own column (null for other tables' hits), so
    whole-stage codegen can compile every rule into a separate method instead
    of one oversized expression; the flag is their first non-null value."""
    flags = [
        F.when(F.col(TARGET) == t.output_name(profile), keep_condition(t, profile)).alias(f"_keep_{i}")
        for i, t in enumerate(tables)
    ]
    flagged = hits.select("*", *flags)
    kept = F.coalesce(*[F.col(f"_keep_{i}") for i in range(len(flags))], F.lit(False))
    return flagged.select(*[F.col(c) for c in hits.columns], kept.alias(name))


@functools.cache
def output_fields(table: L.SegmentTable, profile: str) -> tuple[Column, ...]:
    """The table's field columns, converted and named as the profile stores
    them.  Built once per table and profile."""
    strings = field_strings(table, profile)
    cols: list[Column] = []
    for f in table.fields_for(profile):
        value = strings[f.name]
        name = f.typed_name or f.name if profile == L.TYPED else f.name
        if profile == L.RAW or f.kind in (None, L.YM, L.LSTRIP):
            cols.append(value.alias(name))
        elif f.kind == L.AMT:
            cols.append(R.amount(value).alias(name))
        elif f.kind == L.INT:
            cols.append(R.integer(value).alias(name))
        elif f.kind == L.FLOAT:
            cols.append(R.decimal_number(value).alias(name))
        elif f.kind == L.DATE:
            cols.append(R.month_day_year_date(value).alias(name))
        elif f.kind == L.SALARY:
            cols.append(R.salary_amount(value).alias("monthly_salary"))
            cols.append(R.salary_indicator(value).alias(name))
        else:
            raise ValueError(f"unknown field kind {f.kind!r}")
    return tuple(cols)


ENVELOPE_TAIL = ("segment_code", "segment_description", "order_in_segment")


def cut_fields(hits: DataFrame, table: L.SegmentTable, profile: str, also: Sequence[str] = ()) -> DataFrame:
    """The columns that one table stores of its hits, and the columns ``also``.

    ``hits`` needs ``bus_ptnr``, ``file_date``, ``segment_code``,
    ``segment_description``, ``order_in_segment`` and ``segment_text``."""
    names = ["bus_ptnr", "file_date"]
    return hits.select(
        *[F.col(c) for c in names], *output_fields(table, profile), *[F.col(c) for c in [*ENVELOPE_TAIL, *also]]
    )


def parse_table(hits: DataFrame, table: L.SegmentTable, profile: str) -> DataFrame:
    """Kept rows of one table from its hits, as the profile stores them. ``hits`` are as in
    :func:`cut_fields`."""
    return cut_fields(hits.where(keep_condition(table, profile)), table, profile)


def header_fields(body: Column, profile: str) -> list[Column]:
    """The 27 header fields cut from the report body; typed dates converted."""
    cols = []
    for f in L.HEADER_FIELDS:
        value = _slice(body, f)
        if profile == L.TYPED and f.kind == L.DATE:
            value = R.month_day_year_date(value)
        cols.append(value.alias(f.name))
    return cols
