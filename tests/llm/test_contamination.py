import random
import re

import pytest

from reportcut.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def brute_force(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            grams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            places = [i for i in range(len(doc) - size + 1) if size and tuple(doc[i : i + size]) in grams]
            hit |= {i + k for i in places for k in range(size)}
            if places and item_id is not None:
                found.add(str(item_id))
        out[doc_id] = (len(doc), len(hit), sorted(found))
    return out


def report(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(docs, items, keep_text=False, **options).collect()
    return {r.doc_id: (r.n_words, sum(x.end - x.start for x in r.hit_ranges), r.hit_items) for r in found}


@pytest.fixture(scope="module")
def corpus():
    """Texts over few words, so that windows recur, with odd rows."""
    rng = random.Random(5)
    vocabulary = ["the", "The", "cat", "é", "日本", "x1", "of"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", ", "]) for _ in range(n))
    items = [(i, text(rng.randint(8, 14))) for i in range(12)]
    items += [(12, "Rare word"), (13, ""), (14, None), (15, "?!"), (16, "single"), (None, "rare words"), (2, items[2][1])]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)]
    docs += [(100 + i, text(9) + (items[i][1] or "") + " " + text(5)) for i in range(14)]
    docs += [(200, None), (201, ""), (202, "rare"), (203, "word rare word"), (204, "a single one " * 3000), (205, "rare words")]
    return docs, items


def test_equals_brute_force(spark, corpus):
    docs, items = corpus
    assert report(spark, docs, items) == brute_force(docs, items)


def test_blocks_of_items_give_the_same(spark, corpus):
    docs, items = corpus
    assert report(spark, docs, items, block_bytes=300) == brute_force(docs, items)


def test_many_blocks_of_items_give_the_same(spark, corpus):
    docs, items = corpus
    n_bytes = sum(len((text or "").encode()) for _, text in items)
    assert report(spark, docs, items, block_bytes=n_bytes // 5) == brute_force(docs, items)


def test_no_items_and_no_documents(spark):
    assert report(spark, [(1, "some words")], []) == {1: (2, 0, [])}
    assert report(spark, [], [(1, "some words")]) == {}


def test_clean_documents_keep_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame(
        [(1, f"before {passage} after", "a"), (2, "clean", "b"), (3, None, None)], "doc_id long, text string, N_Words string"
    )
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    kept = contamination.clean_documents(docs, items)
    assert {r.doc_id for r in kept.collect()} == {2, 3}
    assert {"doc_id", "text"} <= set(kept.columns)
