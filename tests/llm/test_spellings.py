"""The words are made up for the tests."""

import random

import pytest

from reportcut.llm import spellings


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    out = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return out


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    return {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([3, 5, 10, 20, 80]) for _ in range(500)}


def test_forms_equal_a_comparison_of_all_pairs(spark, counts):
    words = spark.createDataFrame(list(counts.items()) + [(None, 4), ("", 9)], "word string, n long")
    assert {tuple(r) for r in spellings.spelling_forms(words).collect()} == plain_forms(counts)
    assert spellings.spelling_forms(words.where("false")).collect() == []


@pytest.mark.parametrize("most", [1, 10, 1000])
def test_large_partitions_are_cut_without_loss(spark, counts, most):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = sorted((r.word, r.near) for r in spellings.near_words(words, most).collect())
    assert got == sorted((a, b) for a in counts for b in counts if is_near(a, b))


def test_words_of_odd_texts(spark, monkeypatch):
    texts = ["Über-allES Straße1Straße", None, "", "straße " * 400_000, "übers übers ÜBERS", "x" * 3000]
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n long, word string")
    found = {r.word: r.n for r in spellings.word_counts(docs, min_count=1).collect()}
    assert found == {"alles": 1, "straße": 400_002, "übers": 2, "Übers": 1, "x" * 3000: 1}
    assert set(spellings.word_counts(docs, min_count=2).toPandas()["word"]) == {"straße", "übers"}
    assert "".join(spellings._pieces(texts[3])) == texts[3]
