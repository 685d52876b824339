import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reportcut.llm import near_copies
from reportcut.llm.components import connected_components

FOLD = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], links[i]) for i in sets}


@pytest.fixture(scope="module")
def docs():
    """Texts with chains of edits, copies, a passage that many share, and odd rows."""
    rng = random.Random(3)
    words = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(n)]
    passage, out = words(30), []
    for _ in range(25):
        text = words(rng.randint(3, 90))
        for _ in range(rng.randint(1, 7)):
            out.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(["X", "y  Y", "é"])
    out += [" ".join(words(rng.randint(0, 20)) + passage + words(rng.randint(0, 4))) for _ in range(30)]
    out += [None, "", " \n", "one two", "ONE\ttwo", "one two three four", "a b c d e", "A b c\nd e", "w " * 20_000, "w w w w w"]
    rng.shuffle(out)
    return [(3 * i + 1, t) for i, t in enumerate(out)]


def test_equals_brute_force(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_copies.near_copy_groups(frame).collect()}
    assert found == brute_force(docs)


def test_small_blocks_find_the_same_links(spark, docs):
    sets = [(i, 1, [hash(s) for s in shingles(t)]) for i, t in docs if shingles(t)]
    frame = spark.createDataFrame(sets, "doc_id long, copies long, shingles array<long>")
    components, links = near_copies.link_sets(frame, block=2)
    expected = brute_force(docs)
    groups = dict(map(tuple, components.collect()))
    assert all(groups.get(i, i) == expected[i][1] for i, _, _ in sets)
    assert {r.doc_id: r.n_links for r in links.collect() if r.n_links} == {i: x[2] for i, x in expected.items() if x[2]}


def test_empty_table_and_rows_without_id(spark):
    assert near_copies.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    found = near_copies.near_copy_groups(odd).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (1, 1), (2, 1), (None, None)]


def test_one_of_each_group_stays(spark, docs):
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_links string")
    kept = near_copies.first_of_each_group(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in brute_force(docs).items() if x[1] == i}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(500, 501), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {i: 0 for i in range(301)} | {500: 500, 501: 500}


def test_size_estimates_of_components_stay_small(spark):
    edges = [(i, i + 1) for i in range(300)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 70


def test_overlaps_of_blocks():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 50, rng.integers(1, 40))) for _ in range(20)]
    expected = [[len(np.intersect1d(a, b)) for b in sets[5:]] for a in sets[:5]]
    assert near_copies.overlaps(sets[:5], sets[5:]).tolist() == expected
