"""Passages of evaluation items inside training documents, found by suffix arrays.

Every task sorts the word suffixes of its documents into suffix arrays, one per
shard of text, and looks up each item's windows there by binary search. The matching
range of the array lists all places where the window stands. Items are a small,
stated query set. They are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportcut.llm.frames import keeping_columns, with_text_columns, without
from reportcut.llm.words import ALPHANUMERIC, chunks, ngram_hashes, words
from reportcut.session import reliable_checkpoint

WINDOW_WORDS = 10
#: Item text sent to the tasks at a time; more items are looked up in further passes.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 1 << 20

#: Suffixes are sorted only where their first words also start some item window.
_LEAD_WORDS = 4
_ADDED = "n_words long, hit_ranges array<struct<start:long,end:long>>, hit_items array<string>"


class Windows(NamedTuple):
    """The distinct windows of one length: their words, and who has them."""

    words: np.ndarray
    leads: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def item_windows(texts: pa.Array, window: int = WINDOW_WORDS) -> list[Windows]:
    """Cut items into windows of ``window`` consecutive words, grouped by length.

    An item with fewer words, but some, is one window. ``items`` holds row numbers.
    """
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for chunk in chunks(texts):
        hashes, rows = words(chunk, ALPHANUMERIC)
        for i, (a, b) in enumerate(zip(rows, rows[1:])):
            if length := min(window, b - a):
                view = np.lib.stride_tricks.sliding_window_view(hashes[a:b], length)
                found.setdefault(int(length), []).append((view, np.full(len(view), chunk.first + i)))
    out = []
    for length, parts in found.items():
        rows, inverse = np.unique(np.concatenate([p[0] for p in parts]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([inverse.ravel(), np.concatenate([p[1] for p in parts])], axis=1), axis=0)
        lead = ngram_hashes(rows[:, : min(length, _LEAD_WORDS)].ravel(), min(length, _LEAD_WORDS))
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
        out.append(Windows(rows, np.unique(lead[:: min(length, _LEAD_WORDS)]), bounds, pairs[:, 1]))
    return out


def suffix_array(hashes: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at ``places``, in the order of their first ``depth`` words."""
    return places[np.lexsort([hashes[places + k] for k in range(depth - 1, -1, -1)])]


def search(hashes: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all rows of ``wanted`` at once: the first place in the
    suffix array that isn't before (with ``after``: that is behind) each of them."""
    low = np.zeros(len(wanted), dtype=np.int64)
    high = np.full(len(wanted), len(suffixes), dtype=np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at = suffixes[middle]
        below = np.zeros(len(open_), dtype=bool)
        same = np.ones(len(open_), dtype=bool)
        for k in range(wanted.shape[1]):
            have, want = hashes[at + k], wanted[open_, k]
            below |= same & (have < want)
            same &= have == want
            if not same.any():
                break
        right = below | same if after else below
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def _places(hashes: np.ndarray, rows: np.ndarray, windows: Windows) -> np.ndarray:
    """Where a window of this length fits into its row and may start."""
    length = windows.words.shape[1]
    lead = ngram_hashes(hashes, min(length, _LEAD_WORDS))[: max(len(hashes) - length + 1, 0)]
    # A small table by the last bits sorts out nearly all suffixes before the exact lookup.
    table = np.zeros(1 << 20, dtype=bool)
    table[windows.leads & np.uint64(len(table) - 1)] = True
    places = np.flatnonzero(table[lead & np.uint64(len(table) - 1)])
    near = np.minimum(np.searchsorted(windows.leads, lead[places]), len(windows.leads) - 1)
    places = places[windows.leads[near] == lead[places]]
    return places[places + length <= rows[np.searchsorted(rows, places, side="right")]]


def _ranges(covered: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of covered words, none over the end of a row: row, start, end."""
    cut = np.zeros(len(covered) + 1, dtype=bool)
    cut[rows] = True
    inside = np.concatenate([[False], covered, [False]])
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    row = np.searchsorted(rows, starts, side="right") - 1
    return row, starts - rows[row], ends - rows[row]


def find_windows(texts: pa.Array, by_length: list[Windows]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; ``(text, start, end)`` of covered words; ``(text, item)`` pairs."""
    n_words, ranges, pairs = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)]
    for chunk in chunks(texts, SHARD_BYTES):
        hashes, rows = words(chunk, ALPHANUMERIC)
        n_words.append(np.diff(rows))
        change = np.zeros(len(hashes) + 1, dtype=np.int64)
        for windows in by_length:
            length = windows.words.shape[1]
            suffixes = suffix_array(hashes, _places(hashes, rows, windows), length)
            low = search(hashes, suffixes, windows.words, after=False)
            count = search(hashes, suffixes, windows.words, after=True) - low
            kind = np.repeat(np.arange(len(count)), count)
            at = suffixes[np.arange(len(kind)) + np.repeat(low - np.cumsum(count) + count, count)]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
            seen = np.unique(np.stack([np.searchsorted(rows, at, side="right") - 1, kind], axis=1), axis=0)
            n_items = np.diff(windows.item_bounds)[seen[:, 1]]
            first = np.repeat(windows.item_bounds[seen[:, 1]] - np.cumsum(n_items) + n_items, n_items)
            items = windows.items[np.arange(len(first)) + first]
            pairs.append(np.unique(np.stack([np.repeat(seen[:, 0], n_items) + chunk.first, items], axis=1), axis=0))
        row, start, end = _ranges(np.cumsum(change[:-1]) > 0, rows)
        ranges.append(np.stack([row + chunk.first, start, end], axis=1))
    return np.concatenate(n_words), np.concatenate(ranges), np.unique(np.concatenate(pairs), axis=0)


def _lists(n: int, rows: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), values)


def _scan(docs: DataFrame, items: list, text: str, keep_text: bool) -> DataFrame:
    """One pass over the documents for one block of items."""
    ids = pa.array([str(i) if i is not None else None for i, _ in items], pa.string())
    shared = docs.sparkSession.sparkContext.broadcast(
        (ids, item_windows(pa.array([t for _, t in items], pa.string())))
    )

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, by_length = shared.value
        n_words, ranges, pairs = find_windows(texts, by_length)
        spans = pa.StructArray.from_arrays([pa.array(ranges[:, 1]), pa.array(ranges[:, 2])], ["start", "end"])
        names = ids.take(pa.array(pairs[:, 1]))
        return [pa.array(n_words), _lists(len(texts), ranges[:, 0], spans), _lists(len(texts), pairs[:, 0], names)]

    return with_text_columns(docs, compute, _ADDED, text, keep_text)


def _merged(ranges: str) -> F.Column:
    """Join ranges that overlap or touch; the array is sorted by start."""
    return F.expr(f"""
        aggregate(array_sort({ranges}), cast(array() as array<struct<start:bigint,end:bigint>>), (done, x) ->
            if(size(done) > 0 and element_at(done, -1).end >= x.start,
               concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
               concat(done, array(x))))""")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append what each whole document shares word for word with the items.

    ``n_words`` counts its words (A-Z as a-z; letters, digits and non-ASCII signs).
    ``hit_ranges`` has the disjoint word ranges inside any occurrence of an item's
    10 consecutive words, or of a shorter item. ``hit_items`` has the distinct ids of
    the items that occur. Texts without words, null ones included, have none; items
    without words occur nowhere, and those without an id aren't listed.
    """
    docs = without(docs, ["_ranges", "_items"])
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(n_blocks)) == block).collect()
        last = block == n_blocks - 1
        found = _scan(docs, part, text, keep_text or not last)
        if block:
            found = found.withColumns({
                "hit_ranges": F.concat("hit_ranges", "_ranges"),
                "hit_items": F.concat("hit_items", "_items"),
            })
            found = without(found, ["_ranges", "_items"])
        if last:
            break
        found = found.withColumnsRenamed({"hit_ranges": "_ranges", "hit_items": "_items"})
        docs = reliable_checkpoint(without(found, ["n_words"]))
    if n_blocks > 1:
        found = without(found.withColumn("hit_ranges", _merged("hit_ranges")), ["_ranges", "_items"])
    return found.withColumn("hit_items", F.array_sort(F.array_distinct(F.array_compact("hit_items"))))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside item passages, and which items occur."""
    found = find_contamination(docs.select("doc_id", "text"), items, keep_text=False)
    n_hit = F.aggregate("hit_ranges", F.lit(0).cast(T.LongType()), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no passage with any item, with their own columns."""
    taken = ["n_words", "hit_ranges", "hit_items", "_ranges", "_items"]
    return keeping_columns(docs, taken, lambda own: find_contamination(own, items).where(F.size("hit_ranges") == 0))
