"""Text quality by a vote of the nearest labelled texts.

A text's terms are its byte trigrams, the same with letters reduced to their kind
(so that layout counts whatever the language), and words that repeat the one before.
Latent semantic analysis of a bounded sample of labelled texts turns them into short
vectors. Every text is compared with all sampled ones, in blocks of rows, and the nearest
vote with their similarity as weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import with_text_columns
from reportcut.llm.words import SPACED, Chunk, chunks, words

#: The model is fitted on at most so many texts of each label, of at most so many bytes.
SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 100_000
#: Votes of so many nearest texts count.
NEIGHBOURS = 15
#: Texts from this score on are taken as good.
GOOD = 0.7

_BUCKETS = 1024
_TERMS = 2 * _BUCKETS + 1
_DIMENSIONS = 32
_BLOCK_ROWS = 256


def _kinds() -> np.ndarray:
    """Bytes with every letter and digit replaced by one of its kind."""
    table = np.arange(256, dtype=np.uint32)
    for first, last in ("az", "AZ", "09"):
        table[ord(first) : ord(last) + 1] = ord(first)
    table[128:] = ord("a")
    return table


_KINDS = _kinds()


class Model(NamedTuple):
    """How to turn term counts into vectors, and the labelled vectors with the weight of
    their votes. ``usual`` is the share of good texts, the score of a text without terms."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    usual: float


def term_counts(chunk: Chunk) -> np.ndarray:
    """Counts of all terms, one row for each text of a chunk."""
    n = len(chunk.offsets) - 1
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(chunk.offsets)) * _TERMS
    whole = row[2:] == row[:-2]
    counts = np.zeros(n * _TERMS, dtype=np.int64)
    for first, values in enumerate((chunk.data.astype(np.uint32), _KINDS[chunk.data])):
        grams = (values[:-2] * np.uint32(0x9E3779B1) + values[1:-1] * np.uint32(0x85EBCA6B) + values[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(22)
        counts += np.bincount((row[2:] + first * _BUCKETS + grams)[whole], minlength=len(counts))
    counts = counts.reshape(n, _TERMS)
    found = words(chunk, SPACED)
    again = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    again[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1])
    counts[:, -1] = again[found.rows[1:]] - again[np.minimum(found.rows[:-1] + 1, found.rows[1:])]
    return counts


def _blocks(texts: pa.Array):
    """Term counts of a column in blocks of few rows."""
    for first in range(0, len(texts), _BLOCK_ROWS):
        for chunk in chunks(texts.slice(first, _BLOCK_ROWS)):
            yield term_counts(chunk)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def latent(counts: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors of texts from their term counts."""
    return _unit(_unit(np.sqrt(counts.astype(np.float32)) * weights) @ axes)


def fit(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS, most_bytes: int = SAMPLE_BYTES) -> Model:
    """Learn from the ``text`` of documents that ``labels`` (``doc_id``, ``label``: 1 good,
    0 poor) speaks of. Other labels, and texts that are null or very long, don't count.

    At most ``texts`` documents of each label are used, chosen by a hash of their ids.
    Only their term counts reach the driver, some 4 KB each.
    """
    usable = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    share = usable.agg(F.avg("label")).first()[0]
    own = [usable.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for label in (0, 1)]
    short = docs.where(F.octet_length("text") <= most_bytes).select("doc_id", "text")
    sample = short.join(F.broadcast(own[0].unionAll(own[1])), "doc_id").select("text", "label")

    def count(batches):
        for batch in batches:
            packed = [np.minimum(row, 65535).astype(np.uint16).tobytes() for counts in _blocks(batch["text"]) for row in counts]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(packed, pa.binary())], ["label", "counts"])

    table = sample.mapInArrow(count, "label int, counts binary").toArrow().sort_by([("label", "ascending"), ("counts", "ascending")])
    labelled = table["label"].to_numpy()
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.uint16).reshape(-1, _TERMS)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(np.sqrt(counts.astype(np.float32)) * weights)
    _, axes = np.linalg.eigh(rows.T @ rows)
    axes = np.ascontiguousarray(axes[:, -_DIMENSIONS:])
    usual = 0.5 if share is None else float(share)
    # A label counts as much as it does among all labels, not as in the sample.
    n_good = int(labelled.sum())
    votes = np.where(labelled == 1, usual / max(n_good, 1), (1 - usual) / max(len(labelled) - n_good, 1))
    return Model(weights, axes, latent(counts, weights, axes), labelled == 1, votes, usual)


def votes(vectors: np.ndarray, model: Model, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The share of the nearest labelled vectors' votes that is for a good text."""
    if not len(model.labels):
        return np.full(len(vectors), model.usual)
    cosine = vectors @ model.vectors.T
    k = min(neighbours, cosine.shape[1])
    nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) * model.votes[nearest]
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * model.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), model.usual)


def rate(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``score``, 0 to 1 and higher for better texts, and ``predicted``, 1 from
    ``GOOD`` on. Null, empty and one-letter texts have no terms and get the share of
    good ones among all labels; without any label every text gets 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = [votes(latent(counts, shared.value.weights, shared.value.axes), shared.value) for counts in _blocks(texts)]
        score = np.clip(np.concatenate([np.zeros(0), *own]), 0, 1)
        return [pa.array(score), pa.array((score >= GOOD).astype(np.int32))]

    return with_text_columns(docs, compute, "score double, predicted int", text, keep_text)


def held_out() -> Column:
    """The quarter of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def rated_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its quality by a model of the labels that aren't held out."""
    model = fit(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return rate(docs.select("doc_id", "text", held_out().alias("held_out")), model, keep_text=False)
