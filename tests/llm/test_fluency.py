import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from reportcut.llm import fluency


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return words, [tuple(words[i - n + 1 : i + 1]) if i >= n - 1 else None for i in range(len(words))]


def brute_force(docs, order):
    total = [Counter(g for _, t in docs for g in grams(t, n)[1] if g) for n in range(1, order + 1)]
    size = sum(total[0].values())
    out = {}
    for doc_id, text in docs:
        words = grams(text, 1)[0]
        own = [Counter(g for g in grams(text, n)[1] if g) for n in range(1, order + 1)]
        others = lambda g: total[len(g) - 1][g] - own[len(g) - 1][g]
        score = 0.0
        for i in range(len(words)):
            factor, value = 1.0, None
            for n in range(min(order, i + 1), 1, -1):
                g = tuple(words[i - n + 1 : i + 1])
                if others(g):
                    value = others(g) / others(g[:-1])
                    break
                factor *= 0.4
            if value is None:
                value = (others((words[i],)) or 0.4) / size
            score += math.log(factor * value)
        out[doc_id] = (len(words), round(score / len(words), 9) if words else None)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_brute_force(spark, order, monkeypatch):
    rng = random.Random(order)
    docs = [(i, " ".join(rng.choice("abcdeFGé") for _ in range(rng.randint(0, 30)))) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "once\tonly"), (103, "a b " * 2000), (104, docs[3][1])]
    monkeypatch.setattr(fluency, "_PIECE_BYTES", 300)
    monkeypatch.setattr(fluency, "_BUCKET_BYTES", 3000)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, None if r.log_score is None else round(r.log_score, 9)) for r in fluency.score_documents(frame, order).collect()}
    assert found == brute_force(docs, order)


def test_empty_table(spark):
    assert fluency.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packed_numbers_are_whole_and_small():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 2**64, 200_000, np.uint64))
    edges = np.array([0, 1, 2**63, 2**64 - 1], np.uint64)
    for values in (hashes, edges, edges[:0]):
        assert (fluency.unpack(fluency.pack(values, rising=True), rising=True) == values).all()
        assert (fluency.unpack(fluency.pack(values)) == values).all()
    assert len(fluency.pack(hashes, rising=True)) < 6.5 * len(hashes)
    assert len(fluency.pack(np.ones(100_000, np.int64))) < 1000


def test_packed_pieces_are_whole_and_small(monkeypatch):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrst", k=7)) for _ in range(500)]
    rows = [{"doc_id": i, "text": " ".join(rng.choices(vocabulary, k=200)), "piece": i % 3} for i in range(600)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=100)
    for gathered in (1, 64 << 20):
        monkeypatch.setattr(fluency, "_GATHERED_BYTES", gathered)
        packed = pa.Table.from_batches(fluency.pack_pieces(batches))
        for piece in range(3):
            own = packed.filter(pa.compute.equal(packed["piece"], piece))
            found = fluency.unpack_piece(own["rows"]).to_pylist()
            assert sorted(found, key=lambda r: r["doc_id"]) == [{"doc_id": r["doc_id"], "text": r["text"]} for r in rows if r["piece"] == piece]
    assert packed.num_rows == 3 and packed.nbytes < 0.5 * sum(len(r["text"]) for r in rows)
    assert not list(fluency.pack_pieces([]))
