"""Licence notices in texts, found by patience alignment with known notices.

Notices are short statements, the usual file headers and the licences' own texts. Where
a text has enough of a notice's words close together, the notice's words are aligned with the text's: words that are unique on both sides anchor the alignment, the
longest run of anchors in the same order stays, and the gaps between them are aligned
likewise. The share of aligned words tells whether the notice is there, reworded or
broken over lines as it may be.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reportcut.llm.frames import with_text_columns
from reportcut.llm.words import ALPHANUMERIC, chunks, ngram_hashes, words

#: Share of a notice's words that a text must hold in order.
COVERAGE = 0.8

#: Short notices by which works state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}

_GNU = "you can redistribute it and/or modify it under the terms of the GNU"
_FSF = "as published by the Free Software Foundation"
_LATER = "of the License, or (at your option) any later version"
_CC = "This work is licensed under a Creative Commons"
#: What the files of a work say at their top, where the short notice isn't part of it.
HEADERS = {
    "GPL-2.0": (
        f"This program is free software; {_GNU} General Public License {_FSF}; either version 2 {_LATER}",
        f"This program is free software; {_GNU} General Public License version 2 {_FSF}",
    ),
    "GPL-3.0": (f"This program is free software: {_GNU} General Public License {_FSF}, either version 3 {_LATER}",),
    "LGPL-2.1": (f"This library is free software; {_GNU} Lesser General Public License {_FSF}; either version 2.1 {_LATER}",),
    "LGPL-3.0": (f"This library is free software: {_GNU} Lesser General Public License {_FSF}, either version 3 {_LATER}",),
    "AGPL-3.0": (f"This program is free software: {_GNU} Affero General Public License {_FSF}, either version 3 {_LATER}",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",),
    "CC-BY-4.0": (f"{_CC} Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (f"{_CC} Attribution-ShareAlike 4.0 International License",),
    "CC-BY-NC-4.0": (f"{_CC} Attribution-NonCommercial 4.0 International License",),
}


#: Words that tell licences of one kind apart. Where a short notice has one, so must a text.
TELLING = {
    "Apache-2.0": "apache 2",
    "MIT": "mit",
    "GPL-2.0": "general 2",
    "GPL-3.0": "general 3",
    "LGPL-2.1": "lesser 2 1",
    "LGPL-3.0": "lesser 3",
    "AGPL-3.0": "affero 3",
    "MPL-2.0": "mozilla 2",
    "EPL-2.0": "eclipse 2",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "by attribution 4",
    "CC-BY-SA-4.0": "sa sharealike 4",
    "CC-BY-NC-4.0": "nc noncommercial 4",
}
#: Longer notices are full texts, which a single word doesn't turn into others.
SHORT_WORDS = 60


@lru_cache(maxsize=1)
def known_notices() -> dict[str, tuple[str, ...]]:
    """Short notices, file headers and own texts of all known licences."""
    texts = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    names = dict.fromkeys([*NOTICES, *HEADERS, *texts])
    return {n: (*([NOTICES[n]] if n in NOTICES else []), *HEADERS.get(n, ()), *([texts[n]] if n in texts else [])) for n in names}


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first place, that rises in the second."""
    tails: list[int] = []
    at: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tails, b)
        before[i] = at[k - 1] if k else -1
        tails[k : k + 1], at[k : k + 1] = [b], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Places of equal words, rising on both sides, by patience alignment."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _rising([(i, places[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in places])
        found += anchors
        edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        if anchors:
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(found)


class Stretch(NamedTuple):
    """The words of a text from ``first`` up to ``last`` that a notice aligns with, and the
    aligned share."""

    coverage: float
    first: int
    last: int


def _coverage(notice: Notice, text: list[int]) -> Stretch:
    """Aligned words as a share of the notice, or of their stretch of text if longer,
    for the stretch where it is largest; 0 if the notice's telling words aren't in it."""
    aligned = align(notice.words, text)
    places = np.array([j for _, j in aligned], dtype=np.int64)
    best = Stretch(0.0, 0, 0)
    for first in range(len(places)):
        if (len(places) - first) / len(notice.words) <= best.coverage:
            break
        shares = np.arange(1, len(places) - first + 1) / np.maximum(places[first:] - places[first] + 1, len(notice.words))
        if shares.max() > best.coverage:
            best = Stretch(float(shares.max()), int(places[first]), int(places[first + shares.argmax()]) + 1)
    there = {notice.words[i] for i, j in aligned if best.first <= j < best.last}
    return best if notice.telling <= there else Stretch(0.0, 0, 0)


class Notice(NamedTuple):
    """A notice's words, and how many of its n-grams any text that holds it has within
    ``reach`` words."""

    name: str
    words: list[int]
    hits: int
    reach: int
    telling: frozenset[int]


class Index(NamedTuple):
    """Notices found by n-grams of one length: all their n-grams, sorted, and for each
    of these which notices have it."""

    size: int
    notices: list[Notice]
    grams: np.ndarray
    owners: np.ndarray


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[words(c, ALPHANUMERIC).hashes for c in chunks(pa.array([text]))]])


def index_notices(notices: dict[str, Sequence[str]], least: float) -> list[Index]:
    """Long notices are found by word pairs, short ones by single words.

    With a share c of n words aligned, the alignment breaks at most 2(1 - c)n times, so
    that (3c - 2)n - 1 pairs or more stay whole.
    """
    by_size: dict[int, list[tuple[Notice, np.ndarray]]] = {}
    for name, texts in notices.items():
        telling = frozenset(_hashes(TELLING.get(name, "")).tolist())
        for text in texts:
            hashes = _hashes(text)
            if n := len(hashes):
                pairs = ceil((3 * least - 2) * n - 1 - 1e-9)
                size, hits = (2, pairs) if pairs >= 8 else (1, max(ceil(least * n - 1e-9), 1))
                own = telling & frozenset(hashes.tolist()) if n <= SHORT_WORDS else frozenset()
                notice = Notice(name, hashes.tolist(), hits, int(n / max(least, 0.1) + 1e-9), own)
                by_size.setdefault(size, []).append((notice, np.unique(ngram_hashes(hashes, size))))
    out = []
    for size, found in by_size.items():
        grams = np.unique(np.concatenate([own for _, own in found]))
        owners = np.stack([np.isin(grams, own) for _, own in found], axis=1)
        out.append(Index(size, [notice for notice, _ in found], grams, owners))
    return out


def _candidates(hashes: np.ndarray, rows: np.ndarray, index: Index) -> Iterator[tuple[Notice, np.ndarray, np.ndarray]]:
    """For each notice, the places from which a text has enough of its n-grams within
    reach, and their rows."""
    grams = ngram_hashes(hashes, index.size)
    at = np.minimum(np.searchsorted(index.grams, grams), len(index.grams) - 1)
    places = np.flatnonzero(index.grams[at] == grams)
    owners, row = index.owners[at[places]], np.searchsorted(rows, places, side="right") - 1
    for column, notice in enumerate(index.notices):
        own = np.flatnonzero(owners[:, column])
        first, last = own[: max(len(own) - notice.hits + 1, 0)], own[notice.hits - 1 :]
        near = first[(places[last] - places[first] < notice.reach) & (row[last] == row[first])]
        yield notice, places[near], row[near]


def _best_of_each_place(found: list[tuple[Stretch, int, str]]) -> dict[str, float]:
    """Of notices that align with the same words of a text, the one with the best coverage,
    and of equals the longest."""
    out: dict[str, float] = {}
    kept: list[Stretch] = []
    for stretch, _, name in sorted(found, key=lambda x: (-x[0].coverage, -x[1], x[2])):
        if all(stretch.last <= other.first or other.last <= stretch.first for other in kept):
            kept.append(stretch)
            out.setdefault(name, stretch.coverage)
    return out


def find_notices(texts: pa.Array, indexes: list[Index], least: float) -> list[dict[str, float]]:
    """The notices in each text with their coverage."""
    found: list[list[tuple[Stretch, int, str]]] = [[] for _ in range(len(texts))]
    for chunk in chunks(texts):
        hashes, rows = words(chunk, ALPHANUMERIC)
        for notice, places, in_rows in (x for index in indexes for x in _candidates(hashes, rows, index)):
            step, done = max(len(notice.words) // 8, 1), 0
            for place, row in zip(places.tolist(), in_rows.tolist()):
                if place < done:
                    continue
                begin = max(place - step, int(rows[row]))
                own = hashes[begin : min(place + step + notice.reach, rows[row + 1])].tolist()
                done, (coverage, first, last) = min(place + step, rows[row + 1]), _coverage(notice, own)
                if coverage >= least:
                    found[chunk.first + row].append((Stretch(coverage, begin + first, begin + last), len(notice.words), notice.name))
                    done = max(done, begin + last if coverage == 1 else done)
    return [_best_of_each_place(own) for own in found]


def scan_licenses(
    docs: DataFrame, notices: dict[str, str | Sequence[str]] | None = None, least: float = COVERAGE, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Append ``licenses``: the notices that each whole text holds, with the share of
    their words that align (``name``, ``coverage``), best first and then by name.

    Null and empty texts hold none. Of notices that align with the same words, the best
    is listed. A licence may have several notices, of which the best counts. A
    column named ``licenses`` is replaced.
    """
    notices = known_notices() if notices is None else notices
    indexes = index_notices({name: [x] if isinstance(x, str) else x for name, x in notices.items()}, least)
    shared = docs.sparkSession.sparkContext.broadcast(indexes)
    kind = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = find_notices(texts, shared.value, least)
        best = [sorted(x.items(), key=lambda item: (-item[1], item[0])) for x in found]
        return [pa.array([[{"name": n, "coverage": c} for n, c in x] for x in best], kind)]

    return with_text_columns(docs, compute, "licenses array<struct<name:string,coverage:double>>", text, keep_text)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: the notices it holds."""
    return scan_licenses(docs.select("doc_id", "text"), keep_text=False)
