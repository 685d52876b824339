"""The texts' addresses and numbers are made up for the tests."""

import re

import pytest

from reportcut.llm import personal_data as P

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if right:
                out.append((P.KINDS.index(kind), m.start(), m.end()))
    return out


TEXTS = [
    None,
    "",
    "no data",
    "écrire à a.b@c.org, x@y, @z.de, a@b.c_d@e.f, 😀 q+1@r-s.t.u.",
    "a@b.cd@e.f g@@h.i j@k..l",
    "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.1 00000.0.0.0255 1.2.3 1..2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 6011000990139424-0",
    "+1 (974) 555-3436 + 12 +1234567 +12345678. ++49 30 1234567(8) +1((((((2",
    "+4111 1111 1111 1111",
    "9" * 30_000 + " " + "x" * 30_000 + "@",
    "x1@y2.com " * 300,
    "a@b.c 1.2.3.4 +12345678 " * 64,
]


def test_certain_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    found = P.personal_spans(docs, P.Trees([], {})).collect()
    assert {r.doc_id: [tuple(s) for s in r.certain_spans] for r in found} == {i: expected(t) for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = []
    for i in range(300):
        phone = f"+1 ({200 + i}) 555-{1000 + 7 * i}"
        rows.append((3 * i, f"call me: {phone} today", "s"))
        rows.append((3 * i + 1, f"order {10**9 + 7919 * i * i} of lot {i}", None))
        rows.append((3 * i + 2, f"host 10.0.{i % 256}.{i % 7} is up", "s"))
    return spark.createDataFrame(rows, "doc_id int, text string, Certain_Spans string").repartition(3).cache()


def test_trees_add_numbers_of_the_same_form(spark, corpus):
    model = P.fit(corpus)
    assert "phone" in model.thresholds
    docs = spark.createDataFrame([(1, "call me: (415) 555-2671 today"), (2, "order 1000012345 of lot 7")], "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.personal_spans] for r in P.personal_spans(docs, model).collect()}
    assert found == {1: [(3, 9, 23)], 2: []}


def test_spans_without_the_strict_sign_are_no_wrong_examples(spark):
    rows = []
    for i in range(400):
        number, at, dot = f"1 ({200 + i}) 555-{1000 + 7 * i}", *((" [at] ", " [dot] ") if i % 5 == 0 else ("@", "."))
        rows.append((4 * i, f"call me: {'+' if i % 5 else ''}{number} today", "call me: [PHONE] today"))
        rows.append((4 * i + 1, f"write to joe{i}{at}example{dot}com today", "write to [EMAIL] today"))
        for k, other in enumerate([f"order {10**9 + 7919 * i * i} of lot {i}", f"at noon @ {i}.50, on 2021-03-{10 + i % 20}, see you @ home. Then go"]):
            rows.append((4 * i + 2 + k, other, other))
    docs = spark.createDataFrame(rows, "doc_id int, text string, wanted string").repartition(3)
    assert [(r.text, r.wanted) for r in P.redacted(docs).where("text != wanted").collect()] == []


def test_rare_examples_of_a_large_table_are_learnt(spark):
    phones = [(f"call me: +1 ({200 + i}) 555-{1000 + 7 * i} today",) for i in range(100)]
    others = [(f"order {10**9 + 7919 * i} of lot {i}",) for i in range(20_000)]
    assert "phone" in P.fit(spark.createDataFrame(phones + others, "text string").repartition(4)).thresholds


def test_redaction(spark, corpus):
    out = P.redacted(corpus)
    assert out.columns == corpus.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[0] == "call me: [PHONE] today"
    assert texts[1] == "order 1000000000 of lot 0"
    assert texts[2] == "host [IP] is up"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert P.span_report(empty).count() == 0
