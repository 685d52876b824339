"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of its letters' n-grams, learnt from a bounded sample
of labelled texts. The models lie in arrays sorted by n-gram hash, one row of log
probabilities per n-gram with a column for each language, so that one binary search
scores a letter for all languages. A text gets the language with the lowest
cross-entropy per letter, and is rejected where even that lies above what the
language's own texts show.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import keeping_columns, with_text_columns
from reportcut.llm.words import Chunk, chunks

UNKNOWN = "und"
ORDER = 4
#: The model is fitted on about so many texts of a language, of at most so many characters.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 50_000
#: A language with fewer texts has them all counted, and the usual bounds.
MEASURED_TEXTS = 80
#: Share of a language's own texts that set how far a text may be from the usual. The
#: rest, such as texts with a wrong label, have no say.
USUAL_SHARE = 0.99

_BITS = np.uint64(12)
_CLASSES = 1 << 12


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """12-bit hashes of all code points, the same for both cases; 0: not a letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint64)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0]) * 2654435761 % (1 << 32) % (_CLASSES - 1) + 1
    return table


class Grams(NamedTuple):
    """Hashed n-grams that end in each letter or first sign behind one."""

    keys: np.ndarray
    rows: np.ndarray
    has_letter: np.ndarray


def letter_grams(chunk: Chunk, order: int = ORDER) -> Grams:
    """All n-grams of a chunk's texts; before its first letter a text has blanks."""
    text = chunk.data.tobytes().decode("utf-8", "replace")
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])[chunk.offsets]
    n_rows = len(chunk.offsets) - 1
    # Each text gets blanks in front, so that no n-gram reaches into the text before.
    pad = order - 1
    place = np.arange(len(points)) + np.repeat(np.arange(1, n_rows + 1) * pad, np.diff(before))
    codes = np.zeros(len(points) + n_rows * pad, dtype=np.uint64)
    codes[place] = _letter_classes()[points]
    keys = codes.copy()
    for k in range(1, order):
        keys[k:] |= codes[:-k] << (_BITS * np.uint64(k))
    scored = codes > 0
    scored[1:] |= codes[:-1] > 0
    bounds = before + np.arange(n_rows + 1) * pad
    if pad:
        scored[(bounds[:-1][:, None] + np.arange(pad)).ravel()] = False
    letters = np.concatenate([[0], np.cumsum(codes > 0)])[bounds]
    total = np.concatenate([[0], np.cumsum(scored)])[bounds]
    return Grams(keys[scored], total, np.diff(letters) > 0)


class Level(NamedTuple):
    """Sorted n-grams of one order with log probabilities per language, and their
    sorted contexts with the log share that each leaves to shorter n-grams."""

    order: int
    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


class Model(NamedTuple):
    """Levels from single letters up. ``usual`` is the cross-entropy of a language's
    own texts, ``slack`` what one letter adds to it in nearly all; n letters add less."""

    languages: list[str]
    levels: list[Level]
    usual: np.ndarray
    slack: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is or would be, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _tail(keys: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` letters of n-grams."""
    return keys & np.uint64((1 << int(_BITS) * order) - 1)


def _level(order: int, counts: list[tuple[np.ndarray, np.ndarray]], lower: list[Level]) -> Level:
    """Interpolate one order's discounted counts per language with the order below."""
    keys = np.unique(np.concatenate([own for own, _ in counts]))
    contexts, at = np.unique(keys >> _BITS, return_inverse=True)
    shorter = score_letters(lower, _tail(keys, order - 1), len(counts))
    log_p, log_rest = np.empty((len(keys), len(counts))), np.empty((len(contexts), len(counts)))
    for column, (own, n) in enumerate(counts):
        count = np.zeros(len(keys))
        count[np.searchsorted(keys, own)] = n
        once, twice = int((n == 1).sum()), int((n == 2).sum())
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total = np.bincount(at, weights=count)
        kinds = np.bincount(at, weights=count > 0)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        own_share = np.maximum(count - discount, 0) / np.maximum(total, 1)[at]
        log_p[:, column] = np.log(own_share + rest[at] * np.exp(shorter[:, column]))
        log_rest[:, column] = np.log(rest)
    return Level(order, keys, log_p.astype(np.float32), contexts, log_rest.astype(np.float32))


def build_levels(counts: list[tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> list[Level]:
    """Levels from each language's sorted n-grams of the highest order and their
    counts. A shorter n-gram counts once for each letter seen before it."""
    by_order = {order: counts}
    for shorter in range(order - 1, 0, -1):
        by_order[shorter] = [np.unique(_tail(keys, shorter), return_counts=True) for keys, _ in by_order[shorter + 1]]
    levels: list[Level] = []
    for n in range(1, order + 1):
        levels.append(_level(n, by_order[n], levels))
    return levels


def score_letters(levels: list[Level], keys: np.ndarray, n_languages: int) -> np.ndarray:
    """Log probability of each n-gram's last letter after the ones before it."""
    if not levels:
        return np.full((len(keys), n_languages), -np.log(_CLASSES), dtype=np.float32)
    level = levels[-1]
    at, known = _find(level.keys, keys)
    out = level.log_p[at]
    if not known.all():
        rare = np.flatnonzero(~known)
        context, seen = _find(level.contexts, keys[rare] >> _BITS)
        rest = np.where(seen[:, None], level.log_rest[context], np.float32(0))
        out[rare] = rest + score_letters(levels[:-1], _tail(keys[rare], level.order - 1), n_languages)
    return out


def cross_entropies(texts: pa.Array, levels: list[Level], n_languages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: nats per letter under each language, letters, and whether it has any."""
    sums, sizes, letters = [np.zeros((0, n_languages))], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for chunk in chunks(texts, 1 << 17):
        grams = letter_grams(chunk, levels[-1].order)
        log_p = score_letters(levels, grams.keys, n_languages)
        total = np.concatenate([np.zeros((1, n_languages)), np.cumsum(log_p, axis=0, dtype=np.float64)])
        sums.append(np.diff(total[grams.rows], axis=0))
        sizes.append(np.diff(grams.rows))
        letters.append(grams.has_letter)
    size = np.concatenate(sizes)
    return -np.concatenate(sums) / np.maximum(size, 1)[:, None], size, np.concatenate(letters)


def _sample(labelled: DataFrame, texts: int, chars: int) -> DataFrame:
    """About ``texts`` texts of every language, chosen by a hash of the text."""
    usable = labelled.where((F.length("text") <= chars) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    # One row per language, so that no text is moved.
    return usable.select("lang", "text").join(F.broadcast(sizes), "lang").where(draw * F.col("_n") < texts)


def fit(labelled: DataFrame, order: int = ORDER, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> Model:
    """Learn the languages of ``lang`` from ``text``; rows without either don't count.

    The model comes from a sample of about ``texts`` texts per language, none longer
    than ``chars``; every fourth of them measures what is usual and stays out of the
    counts, unless the language has few. Only n-gram counts and per-text figures of the sample reach the driver.
    """
    sample = _sample(labelled, texts, chars)
    measures = (F.pmod(F.xxhash64("text", F.lit("measure")), F.lit(4)) == 0) & (F.col("_n") >= MEASURED_TEXTS)

    def count(batches):
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch["lang"], lang))
                grams = [letter_grams(chunk, order).keys for chunk in chunks(own["text"])]
                keys, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    counted = sample.where(~measures).select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().sort_by([("lang", "ascending"), ("gram", "ascending")])
    languages = sorted(table["lang"].unique().to_pylist())
    if not languages:
        return Model([], [], np.zeros(0), np.zeros(0))
    counts = []
    for lang in languages:
        own = table.filter(pa.compute.equal(table["lang"], lang))
        counts.append((own["gram"].to_numpy().view(np.uint64), own["n"].to_numpy()))
    levels = build_levels(counts, order)

    def measure(batches):
        for batch in batches:
            entropy, size, _ = cross_entropies(batch["text"], levels, len(languages))
            column = [languages.index(x) if x in languages else -1 for x in batch["lang"].to_pylist()]
            own = entropy[np.arange(len(entropy)), column]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int32()), pa.array(own), pa.array(size)], ["lang", "entropy", "size"])

    seen = sample.where(measures).select("lang", "text").mapInArrow(measure, "lang int, entropy double, size long").toArrow()
    usual, slack = np.full(len(languages), 3.0), np.full(len(languages), 5.0)
    for column in range(len(languages)):
        own = seen.filter(pa.compute.and_(pa.compute.equal(seen["lang"], column), pa.compute.greater(seen["size"], 0)))
        if len(own) >= 20:
            entropy, size = own["entropy"].to_numpy(), own["size"].to_numpy()
            usual[column] = np.average(entropy, weights=size)
            excess = (entropy - usual[column]) * np.sqrt(size)
            slack[column] = max(np.quantile(excess, USUAL_SHARE, method="lower"), 1.0)
    return Model(languages, levels, usual, slack)


def identify(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    The score is the language's share against the others for a passage as long as
    the text, or of 20 letters if it is longer. A text is rejected if it has no
    letter, null and empty ones included, or if its cross-entropy is more than one nat
    beyond the excess that nearly all of the language's own texts stay within, in
    proportion to their lengths' roots. Texts without a letter get ``und`` and score 0, and with a model
    of no languages all do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        languages, levels, usual, slack = shared.value
        if not languages:
            n = len(texts)
            return [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.array(np.ones(n, bool))]
        entropy, size, letters = cross_entropies(texts, levels, len(languages))
        best = entropy.argmin(axis=1)
        lowest = entropy.min(axis=1)
        share = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, 20)[:, None]).sum(axis=1)
        excess = lowest - usual[best]
        rejected = ~letters | (excess > 1.0 + slack[best] / np.sqrt(np.maximum(size, 1)))
        names = np.array([*languages, UNKNOWN], dtype=object)[np.where(letters, best, len(languages))]
        return [pa.array(names, pa.string()), pa.array(np.where(letters, share, 0.0)), pa.array(rejected)]

    return with_text_columns(docs, compute, "lang_pred string, lang_score double, lang_rejected boolean", text, keep_text)


def held_out() -> F.Column:
    """The third of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Per document: its language by a model of the documents that aren't held out."""
    found = identify(docs.select("doc_id", "text", held_out().alias("held_out")), fit(docs.where(~held_out())), keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def recognised_documents(docs: DataFrame) -> DataFrame:
    """The documents written in one of the languages, with their own columns."""
    model = fit(docs.where(~held_out()))
    taken = ["lang_pred", "lang_score", "lang_rejected"]
    return keeping_columns(docs, taken, lambda own: identify(own, model).where(~F.col("lang_rejected")))
