"""Groups spelling variants: words of a corpus that differ by one letter.

The vocabulary's acceptor is composed with a transducer that makes one edit, and with the
acceptor again; what the result accepts are the pairs of near words. One edit leaves
either the first or the second half of a word as it is. So the words are dealt out by their
halves: a partition has all words that go on from one state of the acceptor, forwards or
backwards, and is composed by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import limit_batches, release_memory
from reportcut.session import reliable_checkpoint, stored_rounds

MIN_LETTERS = 5
MIN_COUNT = 3
#: Partitions with more words are cut into finer ones, which share all but one letter.
MOST_WORDS = 20_000

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_BREAK = re.compile("[^A-Za-zÀ-ÿ]")
_PIECE = 1 << 20
_KEPT = 200_000


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces that end between words."""
    first = 0
    while first < len(text):
        cut = _BREAK.search(text, first + _PIECE)
        last = cut.start() if cut else len(text)
        yield text[first:last]
        first = last


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs: runs of letters of Western European
    languages, A-Z taken as a-z. Null texts have none, and short or rare words are left out."""
    limit_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for piece in _pieces(value.as_py() or ""):
                    counts.update(_WORD.findall(piece.encode().lower().decode()))
            if len(counts) > _KEPT:
                yield counted()
                counts.clear()
                release_memory()
        yield counted()

    found = docs.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest automaton that accepts the given words, which must be sorted.

    ``states`` has for each state its transitions and whether a word may end there."""

    def __init__(self, words: list[str]):
        self.states: list[tuple[dict[str, int], bool]] = []
        known: dict[tuple, int] = {}
        # States along the word before that may still get transitions.
        path: list[tuple[dict[str, int], bool]] = [({}, False)]
        before = ""

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                state = path.pop()
                key = (state[1], *state[0].items())
                if key not in known:
                    known[key] = len(self.states)
                    self.states.append(state)
                path[-1][0][before[len(path) - 1]] = known[key]

        for word in words:
            same = 0
            while same < len(before) and before[same] == word[same]:
                same += 1
            settle(same)
            path += [({}, False) for _ in word[same:]]
            path[-1] = (path[-1][0], True)
            before = word
        settle(0)
        self.start = len(self.states)
        self.states.append(path[0])

    def common(self, a: int, b: int) -> Iterator[str]:
        """All endings that are accepted from both states."""
        todo = [(a, b, "")]
        while todo:
            a, b, ending = todo.pop()
            (after_a, end_a), (after_b, end_b) = self.states[a], self.states[b]
            if end_a and end_b:
                yield ending
            todo += [(state, after_b[letter], ending + letter) for letter, state in after_a.items() if letter in after_b]

    def edits(self, state: int, last: bool) -> list[tuple[str, str]]:
        """Pairs of endings from a state that differ by an edit of their first letter:
        the letter replaced, or missing in the second. An edit that could as well be made
        further on is left to that place; ``last`` says that no letter follows the endings."""
        after = list(self.states[state][0].items())
        out = [(x + e, y + e) for i, (x, a) in enumerate(after) for y, b in after[:i] for e in self.common(a, b)]
        return out + [(x + e, e) for x, a in after for e in self.common(a, state) if (e[0] != x if e else last)]


def one_edit_pairs(words: list[str], length: int, last: bool = True) -> Iterator[tuple[str, str]]:
    """All pairs of sorted ``words``, each of ``length`` or one letter more, that differ by
    one edit, but for pairs of two longer words. Unless the words are the ``last`` letters,
    letters added at their end don't count."""
    acceptor = Acceptor(words)
    edits: dict[int, list[tuple[str, str]]] = {}
    todo = [(acceptor.start, "")]
    while todo:
        state, begin = todo.pop()
        if state not in edits:
            edits[state] = acceptor.edits(state, last)
        for a, b in edits[state]:
            if len(begin) + len(b) == length:
                yield begin + a, begin + b
        todo += [(after, begin + letter) for letter, after in acceptor.states[state][0].items()]


def _dealt(words: DataFrame) -> DataFrame:
    """Each word with the places that may be edited, from ``first`` up to ``last``, when the
    shorter word of a pair has ``length`` letters. Partitions share all other letters."""
    size = F.char_length("word")
    lengths = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.struct(F.lit(0).alias("first"), half.alias("last")), F.struct(half.alias("first"), F.col("length").alias("last")))
    return lengths.select("word", "n", "length", F.inline(halves)).where("first < last")


def _with_key(dealt: DataFrame) -> DataFrame:
    begin = F.substring("word", F.lit(1), F.col("first"))
    end = F.substring("word", F.char_length("word") - F.col("length") + F.col("last") + 1, F.col("length"))
    return dealt.withColumn("key", F.xxhash64("length", "first", "last", begin, end))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every partition, both ways. Rows come ordered by ``key``."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def compose(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = rows["key"].to_numpy()
        same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        rows = rows.filter(pa.array(same[1:] | same[:-1]))
        groups: dict[tuple[int, int, int, str, str], dict[str, int]] = {}
        for word, n, length, first, last in zip(*(rows[c].to_pylist() for c in ("word", "n", "length", "first", "last"))):
            end = len(word) - length + last
            groups.setdefault((length, first, last, word[:first], word[end:]), {})[word[first:end]] = n
        words: list[str] = []
        near: list[str] = []
        counts: list[int] = []
        for (_, first, last, begin, end), middles in groups.items():
            if len(middles) > 1:
                for a, b in one_edit_pairs(sorted(middles), last - first, not end):
                    words += begin + a + end, begin + b + end
                    near += begin + b + end, begin + a + end
                    counts += middles[b], middles[a]
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((words, near, counts), schema)], schema=schema)

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = rows["key"].to_numpy()
        # The last partition may go on in the next batch.
        open_from = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if open_from:
            yield from compose(rows.slice(0, open_from))
        rest = rows.slice(open_from)
    if rest is not None and len(rest):
        yield from compose(rest)


def near_words(words: DataFrame, most: int = MOST_WORDS) -> DataFrame:
    """Every ordered pair of ``words`` (``word``, ``n``) that differ by exactly one inserted,
    deleted or replaced code point, once: ``word``, ``near`` and ``near_n``."""
    dealt = _with_key(_dealt(words))
    large = reliable_checkpoint(dealt.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > most).select("key"))
    if not large.isEmpty():
        places = F.explode(F.sequence(F.col("first"), F.col("last") - 1)).alias("first")
        finer = dealt.join(large, "key", "left_semi").select("word", "n", "length", places)
        finer = finer.withColumn("last", F.col("first") + 1)
        dealt = dealt.join(large, "key", "left_anti").unionByName(_with_key(finer))
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_pairs, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual spelling of each of ``words`` (distinct ``word``, with its count ``n``).
    A null or empty word isn't one.

    ``form`` is the near word that occurs most often, the first in code-point order if
    several do, with its count ``form_n``; both are null unless that is at least ``ratio``
    times ``n``. ``root`` is where a word's forms lead in the end, itself if it has none.
    ``n_near`` counts near words.
    """
    words = reliable_checkpoint(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("minus"), "near")))
    found = (
        words.unionByName(near_words(words), allowMissingColumns=True)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    )
    usual = -F.col("best.minus") >= ratio * F.col("n")
    forms = found.select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus")).alias("form_n"))
    forms = reliable_checkpoint(forms)
    # Counts grow with every step, so that chains end; each round doubles the steps taken.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    with stored_rounds(words.sparkSession) as stored:
        while True:
            onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
            roots = moved.select("word", "root")
            if moved.where("moved").isEmpty():
                roots = reliable_checkpoint(roots)
                break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
