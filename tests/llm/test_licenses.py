import itertools
import random

from reportcut.llm import licenses


def test_longest_rising_run():
    rng = random.Random(4)
    for _ in range(50):
        pairs = list(enumerate(rng.sample(range(20), 7)))
        found = licenses._rising(pairs)
        rises = lambda c: all(x[1] < y[1] for x, y in zip(c, c[1:]))
        longest = max(n for n in range(8) for c in itertools.combinations(pairs, n) if rises(c))
        assert rises(found) and len(found) == longest


def test_alignment_recurses_into_gaps():
    a, b = "p x a x q y b y r".split(), "0 x a x 1 q y y b y r".split()
    found = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in found)
    assert [a[i] for i, _ in found] == "x a x q y b y r".split()


def test_notices_in_documents(spark):
    rows = [
        (1, "Intro text.\nLICENSED under the Apache\n License; Version 2.0. the end", ["Apache-2.0"]),
        (2, "Released under the MIT License. " * 3 + "word " * 500 + "Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        (3, "This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        (4, "the license was under version control, and the public was released", []),
        (5, None, []),
        (6, "", []),
        (7, "under " * 5000, []),
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    found = {r.doc_id: [x.name for x in r.licenses if x.coverage == 1] for r in licenses.scan_licenses(docs).collect()}
    assert found == {i: names for i, _, names in rows}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def test_own_texts_and_file_headers(spark):
    rows = [(1, "MIT", "code " * 300 + MIT + " code" * 300), (2, "MIT", (MIT + "\n\n") * 3), (3, "GPL-3.0", GPL + "\nimport os")]
    rows += [(4, "MIT", MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "people of Example Works"))]
    folder = licenses.Path(licenses.__file__).parent / "license_texts"
    rows += [(10 + i, p.stem, "Copyright 2020\n" + p.read_text("utf-8")) for i, p in enumerate(sorted(folder.glob("*.txt")))]
    docs = spark.createDataFrame([(i, text) for i, _, text in rows], "doc_id long, text string")
    found = {r.doc_id: {x.name: x.coverage for x in r.licenses} for r in licenses.scan_licenses(docs).collect()}
    assert {i: found[i].get(name, 0) > 0.95 for i, name, _ in rows} == {i: True for i, _, _ in rows}


def test_one_licence_for_each_notice(spark):
    """No notice is taken for one of another licence, however alike they read."""
    rows = [(name, text) for name, texts in licenses.known_notices().items() for text in texts]
    rows += [(None, "Released under the BSD License."), ("CC-BY-NC-4.0", "Text. Licensed under CC BY-NC 4.0. More text.")]
    docs = spark.createDataFrame([(i, f"Some words before. {text}\nAnd some after.") for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: [x.name for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert found == {i: [name] if name else [] for i, (name, _) in enumerate(rows)}
