"""Words of whole text columns as NumPy arrays.

An Arrow string column is one run of UTF-8 bytes plus row offsets. Words are
found and hashed on those bytes for all rows at once, so that a task's Python
time is spent in array operations and not in a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words between white space: space and the control characters 9 to 13.
SPACED = byte_class(b" \t\n\v\f\r")
#: Runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


class Chunk(NamedTuple):
    """Some consecutive rows of a text column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashes of all words of a chunk, row after row; row i has those from
    ``rows[i]`` up to ``rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of whole rows of about ``most`` bytes; a
    longer row is a chunk of its own. Null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))[_FOLD]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0..n and those of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n, CHUNK_BYTES) + 1
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        tables = []
        for base in (_MULTIPLIER, inverse):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if size > CHUNK_BYTES + 1:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


def word_bounds(chunk: Chunk, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of a chunk start and end."""
    inside = np.zeros(len(chunk.data) + 2, dtype=bool)
    inside[1:-1] = is_word[chunk.data]
    cut = np.zeros(len(chunk.data) + 1, dtype=bool)
    cut[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends


def words(chunk: Chunk, is_word: np.ndarray) -> Words:
    """Hash every word of a chunk, with A-Z taken as a-z."""
    starts, ends = word_bounds(chunk, is_word)
    powers, inverses = _power_tables(len(chunk.data))
    sums = np.zeros(len(chunk.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[chunk.data] * powers[: len(chunk.data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, np.searchsorted(starts, chunk.offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every n consecutive words; the last n - 1 places have none."""
    size = max(len(hashes) - n + 1, 0)
    out = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + size]
    return mix(out)
