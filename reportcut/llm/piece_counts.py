"""Token counts of whole texts without encoding the texts.

Pieces of the vocabulary never run from a word into the space behind it, so the
count of a text is the sum over its pre-tokens: runs of spaces, each with the word
that follows. A task counts the pieces of every distinct pre-token once, joins
these counts to the pre-tokens of its documents and sums them per document. No
token ids are kept and nothing is shuffled.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import with_text_columns
from reportcut.llm.words import Chunk, chunks

CHUNK_BYTES = 1 << 23
#: The sign that stands for a space in pieces; in a text it counts as one.
SPACE_SIGN = "▁"


class PieceCounter:
    """Piece counts for one vocabulary, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
            raise ValueError("the vocabulary has pieces that run over the end of a word")
        if self.processor.encode(" a  b ", out_type=str)[0] not in (SPACE_SIGN, SPACE_SIGN * 2):
            raise ValueError("the vocabulary drops white space or puts none before a text")

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each whole text; null texts are empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        texts = pc.replace_substring(texts, SPACE_SIGN, " ")
        parts = [self._chunk_counts(chunk) for chunk in chunks(texts, CHUNK_BYTES)]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def _chunk_counts(self, chunk: Chunk) -> np.ndarray:
        data, offsets = chunk.data, chunk.offsets
        space = data == ord(" ")
        # A pre-token starts with each text, and at each space behind another sign.
        # That space goes, as the vocabulary puts one before whatever it encodes.
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & ~space[:-1]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        cut[first] = False
        removed = np.flatnonzero(cut)
        starts = np.concatenate([removed - np.arange(len(removed)), first - np.searchsorted(removed, first)])
        order = np.argsort(np.concatenate([removed, first]), kind="stable")
        starts = np.append(starts[order], len(data) - len(removed)).astype(np.int32)
        if len(starts) == 1:
            return np.zeros(len(offsets) - 1, np.int64)
        text = pa.py_buffer(data[~cut])
        tokens = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), text).dictionary_encode()
        distinct = tokens.dictionary.to_pylist()
        n_pieces = np.fromiter(map(len, self.processor.encode(distinct, num_threads=1)), np.int64, len(distinct))
        if "" in (short := dict.fromkeys(distinct)):
            n_pieces[list(short).index("")] = 1  # a single space at a text's end
        sums = np.concatenate([[0], np.cumsum(n_pieces[tokens.indices.to_numpy()])])
        rows = np.searchsorted(np.sort(np.concatenate([removed, first])), offsets)
        return np.diff(sums[rows])


def read_model(path: str) -> bytes:
    """The vocabulary file at ``path``, which the driver reads once and sends along."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``n_tokens``: the pieces of each whole text, without special tokens.

    Null and empty texts have 0. All other columns stay, except that one named
    ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_counter(shared.value).counts(texts))]

    return with_text_columns(docs, compute, "n_tokens long", text, keep_text)


def token_budget(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Per document: size in bytes and tokens, and whether the tokens exceed ``limit``."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, model, keep_text=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
