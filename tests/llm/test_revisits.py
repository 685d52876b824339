import random

import pytest
from pyspark.sql import functions as F

from reportcut.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string"


def frame(spark, rows):
    seconds = SCHEMA.replace("captured_at timestamp", "captured_at long")
    return spark.createDataFrame(rows, seconds).withColumn("captured_at", F.timestamp_seconds("captured_at"))


def test_latest_earlier_response_with_a_hot_url(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        url = "http://a.org/" if rng.random() < 0.6 else f"http://a.org/{rng.randrange(9)}"
        tag = {"ETag": rng.choice("xy")} if rng.random() < 0.9 else {}
        rows.append((i, url, rng.randrange(200), rng.choice([200, 304, 304, 404]), tag, f"d{i}"))
    expected = {}
    for i, url, at, status, tag, _ in rows:
        if status == 304:
            earlier = [r for r in rows if r[3] == 200 and r[1] == url and (r[2], r[0]) < (at, i)]
            source = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            if source is None:
                expected[i] = ("missing", None)
            elif not (tag and source[4]):
                expected[i] = ("unverified", None)
            else:
                expected[i] = ("resolved", source[0]) if tag == source[4] else ("changed", None)
    found = revisits.resolve_revisits(frame(spark, rows)).collect()
    assert {r.record_id: (r.outcome, r.refers_to) for r in found} == expected


def test_headers_merge_and_odd_rows(spark):
    rows = [
        (1, "HTTP://A.org:80/p#top", 10, 200, {"ETag": '"v"', "Content-Type": "text/html", "Date": "old", "Server": "s"}, "d1"),
        (2, "http://a.org/p", 20, 304, {"etag": 'W/"v"', "content-type": "wrong", "DATE": "new"}, None),
        (3, None, 20, 304, None, None),
        (4, "http://a.org/p", None, 304, None, None),
        (5, "http://a.org/p", 5, 304, {}, None),
    ]
    found = {r.record_id: r for r in revisits.resolve_revisits(frame(spark, rows)).collect()}
    assert found[2].headers == {"etag": 'W/"v"', "content-type": "text/html", "date": "new", "server": "s"}
    assert (found[2].refers_to, found[2].payload_digest) == (1, "d1")
    assert [found[i].outcome for i in (3, 4, 5)] == ["missing"] * 3
    assert revisits.resolve_revisits(frame(spark, [])).count() == 0


@pytest.mark.parametrize(
    "url, expected",
    [("HTTPS://X.org:443?a=B#c", "https://x.org/?a=B"), ("http://x.org:8080/A", "http://x.org:8080/A"), ("no url", "no url")],
)
def test_canonical_url(spark, url, expected):
    assert spark.range(1).select(revisits.canonical_url(F.lit(url))).first()[0] == expected


def test_repeated_rows_are_one_capture(spark):
    rows = [(1, "http://a.org/", 10, 200, {"ETag": "x"}, "d"), (2, "http://a.org/", 20, 304, {"ETag": "x"}, None)] * 2
    found = revisits.resolve_revisits(frame(spark, rows)).collect()
    assert [(r.record_id, r.refers_to) for r in found] == [(2, 1)]
