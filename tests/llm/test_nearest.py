import math
import random

import pytest

from reportcut.llm.nearest import nearest, whole_components


def brute_force(vectors, queries, k):
    whole = {
        i: [math.floor(256 * x) for x in v]
        for i, v in vectors
        if v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in queries & set(whole):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 100])
def test_equals_a_full_comparison(spark, block):
    rng = random.Random(2)
    vector = lambda n=6: [rng.uniform(-1, 1) for _ in range(n)]
    common = vector()
    rows = [(i, vector()) for i in range(200)] + [(300 + i, common) for i in range(60)]
    rows += [(400, None), (401, []), (402, [math.nan] * 6), (403, [None, *common[1:]]), (404, [math.inf, *common[1:]])]
    rows += [(500, [0.5, 0.5]), (510, [1.5, -0.5]), (520, [0.0] * 6), (530, [40.0] * 6)]
    vectors = whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5))
    found = nearest(vectors, vectors.where("vec_id % 10 = 0"), k=5, block=block).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, {i for i, _ in rows if i % 10 == 0}, 5)


def test_empty_table(spark):
    vectors = whole_components(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest(vectors, vectors).count() == 0
