"""Byte-level BPE encoding and decoding as tree reductions.

A text's tokens are built from those of its two halves. Only around the cut can
they differ from the whole text's: the join encodes a window around it again and
widens it until both edges lie where a word ends and white space begins. No match
of the split pattern spans such a place, whatever surrounds it, so all tokens
outside the window are final. Decoding maps ids to bytes and concatenates.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import with_text_columns

#: Pre-tokens: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 15

_SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n])")


class Codec:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = np.zeros(self.encoding.n_vocab, dtype=np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.leaf_chars = max(leaf_chars, 2)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _leaf(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of ``text`` from those of its parts before and from ``middle``."""
        start, end = self._window(text, middle)
        redone = self._tokens_of(left[::-1], text[start:middle])
        skip = self._tokens_of(right, text[middle:end])
        return np.concatenate([left[: len(left) - redone], self._leaf(text[start:end]), right[skip:]])

    @staticmethod
    def _window(text: str, middle: int) -> tuple[int, int]:
        width = 32
        while True:
            low, high = max(middle - width, 0), min(middle + width, len(text))
            before = [m.start() for m in _SAFE_CUT.finditer(text, low, middle) if low < m.start() < middle]
            after = next((m.start() for m in _SAFE_CUT.finditer(text, middle, high) if middle < m.start() < high), None)
            if (before or low == 0) and (after or high == len(text)):
                return before[-1] if before else 0, after or len(text)
            width *= 2

    def _tokens_of(self, ids: Iterable[int], part: str) -> int:
        """How many of the next ids make up the bytes of ``part``."""
        left, n = len(part.encode()), 0
        for i in ids:
            if left <= 0:
                break
            left -= self.n_bytes[i]
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``, which the driver reads once and sends along."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """Append the token ids of every whole text, without special tokens.

    Null and empty texts have no ids. All other columns stay; one named ``ids``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(shared.value)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, values)]

    return with_text_columns(docs, compute, f"`{ids}` array<int>", text, keep_text)


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded", keep_ids: bool = True) -> DataFrame:
    """Append the bytes that ``ids`` stand for; a null list gives no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(lists: pa.Array) -> list[pa.Array]:
        codec = _codec(shared.value)
        bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        ids = lists.flatten().to_numpy()
        return [pa.array([codec.decode(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.binary())]

    return with_text_columns(docs, compute, f"`{decoded}` binary", ids, keep_ids)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of the decoded bytes."""
    encoded = encode(docs.select("doc_id", "text"), ranks, keep_text=False)
    encoded = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
    )
    return decode(encoded, ranks, keep_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encoded_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The documents with ``ids`` and ``n_tokens``; ``text`` is what the ids decode to."""
    texts = encode(docs, ranks, keep_text=False)
    decoded = decode(texts, ranks, decoded="text").withColumn("text", F.col("text").cast("string"))
    return decoded.withColumn("n_tokens", F.size("ids").cast("long"))
