"""Stupid-backoff language-model scores of documents against their whole corpus.

Documents are dealt into pieces. A piece asks for the corpus counts of its distinct
n-grams in tables that are partitioned by n-gram hash, each n-gram once however often
the piece has it, so that no table part has to hold a common n-gram's every use. The
answers come back in the order of the questions and are joined to the n-grams of the
piece's documents, whose scores are summed there. Both are packed, as they would take
several times the space of the texts. The texts too are compressed before they move, those
of a piece together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.llm.words import SPACED, chunks, ngram_hashes, words

ORDER = 3
BACKOFF = 0.4
_PIECE_BYTES = 12 << 20
_BUCKET_BYTES = 24 << 20
#: A task gathers so much text before it packs it: the more, the less a piece's share takes.
_GATHERED_BYTES = 64 << 20


class Grams(NamedTuple):
    """All n-grams of one order in a piece: sorted distinct hashes, the hash and the
    document of every place, and how often each document has its own."""

    distinct: np.ndarray
    at: np.ndarray
    own: np.ndarray


def pack(values: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers from 0 as compressed bytes; of ``rising`` ones only the steps. The
    bytes of one rank stand together, so that the high ones, mostly 0, take no space."""
    values = values.astype(np.uint64)
    steps = np.diff(values, prepend=np.uint64(0)) if rising else values
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, rising: bool = False) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size * 8, codec="zstd", asbytes=True), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).reshape(-1)
    return np.cumsum(steps, dtype=np.uint64) if rising else steps


def _read(column: pa.ChunkedArray, rising: bool = False) -> list[np.ndarray]:
    return [unpack(packed, rising) for packed in column.to_pylist()]


def pack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a ``piece`` as one compressed table for each piece among those gathered."""
    gathered: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(gathered).sort_by("piece")
        piece = rows["piece"].to_numpy()
        rows = rows.drop_columns("piece")
        firsts = np.flatnonzero(np.diff(piece, prepend=-1))
        tables = []
        for low, high in zip(firsts, [*firsts[1:], len(piece)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(rows.slice(low, high - low).combine_chunks())
            tables.append(sink.getvalue().to_pybytes())
        return pa.record_batch([pa.array(piece[firsts], pa.int64()), pa.array(tables, pa.binary())], ["piece", "rows"])

    for batch in batches:
        gathered.append(batch)
        if sum(b.nbytes for b in gathered) >= _GATHERED_BYTES:
            yield packed()
            gathered.clear()
    if gathered:
        yield packed()


def unpack_piece(packed: pa.ChunkedArray) -> pa.Table:
    """The rows of one piece from all its packed tables."""
    return pa.concat_tables([pa.ipc.open_stream(rows).read_all() for rows in packed.to_pylist()]).combine_chunks()


def _piece(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, list[Grams]]:
    """Document of each word, the word's place in it, and the n-grams by order that
    end there. Places with fewer words before them have those that fit."""
    parts = [(c.first, *words(c, SPACED)) for c in chunks(texts)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *[h for _, h, _ in parts]])
    sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(rows) for _, _, rows in parts]])
    document = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = []
    for n in range(1, order + 1):
        ending = np.concatenate([np.zeros(min(n - 1, len(hashes)), np.uint64), ngram_hashes(hashes, n)])
        valid = place >= n - 1
        distinct, at = _index(ending[valid])
        pairs, which, own = np.unique(document[valid] * (len(distinct) + 1) + at, return_inverse=True, return_counts=True)
        full_at, full_own = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        full_at[valid], full_own[valid] = at, own[which]
        grams.append(Grams(distinct, full_at, full_own))
    return document, place, grams


def _index(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and which of them each value is."""
    distinct = np.sort(values)
    distinct = distinct[np.concatenate([[True], distinct[1:] != distinct[:-1]])] if len(distinct) else distinct
    return distinct, np.searchsorted(distinct, values)


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Per document ``n_words`` and ``log_score``, its mean natural log score per word.

    A word's score is the share of its n-gram among the n-grams with the same words
    before it, in all documents but this one. An n-gram that no other document has
    counts as ``backoff`` times the score of the next shorter one, and a word that none
    has as ``backoff`` times one word of the corpus. Words stand between white space,
    with A-Z as a-z. Documents without words, null ones included, have no score.
    Repeated rows are scored apart and count each time.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_pieces, n_buckets = n_bytes // _PIECE_BYTES + 1, order * (n_bytes // _BUCKET_BYTES + 1)
    dealt = docs.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pieces)))
    pieces = dealt.mapInArrow(pack_pieces, "piece long, rows binary")

    def ask(table: pa.Table) -> pa.Table:
        _, place, grams = _piece(unpack_piece(table["rows"])["text"].combine_chunks(), order)
        piece, rows = table["piece"][0].as_py(), []
        for n, (distinct, at, _) in enumerate(grams, 1):
            counts = np.bincount(at[place >= n - 1], minlength=len(distinct))
            buckets = ((distinct >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
            bounds = np.searchsorted(buckets, np.arange(n_buckets + 1))
            for b, (low, high) in enumerate(zip(bounds, bounds[1:])):
                if high > low:
                    rows.append((piece, n, b, pack(distinct[low:high], rising=True), pack(counts[low:high])))
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["piece", "n", "bucket", "grams", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        grams = _read(table["grams"], rising=True)
        _, at = _index(np.concatenate(grams))
        totals = np.bincount(at, weights=np.concatenate(_read(table["counts"]))).astype(np.int64)[at]
        bounds = np.cumsum([0, *[len(g) for g in grams]])
        found = pa.array([pack(totals[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
        return table.select(["piece", "n", "bucket"]).append_column("totals", found)

    asked = pieces.groupBy("piece").applyInArrow(ask, "piece long, n int, bucket int, grams binary, counts binary")
    answers = asked.groupBy("n", "bucket").applyInArrow(answer, "piece long, n int, bucket int, totals binary")

    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpack_piece(packed["rows"])
        document, place, grams = _piece(table["text"].combine_chunks(), order)
        answers = answers.sort_by([("n", "ascending"), ("bucket", "ascending")])
        value, before = None, None
        for n, (_, at, own) in enumerate(grams, 1):
            found = _read(answers.filter(pa.compute.equal(answers["n"], n))["totals"])
            totals = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64)
            others = np.maximum((totals[at] if len(totals) else np.zeros(len(at), np.int64)) - own, 0)
            if n == 1:
                value = np.where(others > 0, others, backoff) / n_words
            else:
                context = np.concatenate([[0], before[:-1]])[: len(others)]
                seen = (place >= n - 1) & (others > 0)
                value = np.where(seen, others / np.maximum(context, 1), np.where(place >= n - 1, backoff, 1.0) * value)
            before = others
        sizes = np.bincount(document, minlength=table.num_rows)
        sums = np.bincount(document, weights=np.log(value), minlength=table.num_rows)
        mean = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(sizes.astype(np.int64)), "log_score": mean})

    n_words = max(docs.agg(F.sum(F.size(F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != "")))).first()[0] or 0, 1)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, log_score double"
    return pieces.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(score, schema)
