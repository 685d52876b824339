"""The texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reportcut.llm import quality

GOOD = "The committee met on {} to review the budget. It approved most items and asked for a second report by spring."
POOR = "BUY!! NOW!! {} CHEAP!! CHEAP!! CHEAP!! CLICK!! HERE!! $$$ | | | *** {} ***"


@pytest.fixture(scope="module")
def model(spark):
    n = F.col("id").cast("string")
    rows = spark.range(80).select(
        F.col("id").alias("doc_id"),
        (F.col("id") % 2).alias("label"),
        F.when(F.col("id") % 2 == 1, F.format_string(GOOD.replace("{}", "%s"), n)).otherwise(F.format_string(POOR.replace("{}", "%s"), n, n)).alias("text"),
    )
    return quality.fit(rows.select("doc_id", "text"), rows.select("doc_id", "label"))


def test_held_out_documents_are_rated_rightly(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rated = quality.rated_documents(docs, labels)
    assert rated.count() == docs.count()
    seen = rated.where("held_out").join(labels.where("quality is not null"), "doc_id").select("score", "quality", "predicted").collect()
    good, poor = (np.array([r.score for r in seen if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > poor).mean() + (good[:, None] == poor).mean() / 2 >= 0.95
    assert np.mean([r.predicted == r.quality for r in seen]) >= 0.95


def test_odd_texts_and_columns_named_like_results(spark, model):
    texts = [None, "", "x", GOOD.format("Monday"), POOR.format(1, 2), GOOD.format("Friday ") * 3000, GOOD.format("Monday")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    rows = quality.rate(docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0, 0, 0, 1, 0, 1, 1]
    assert rows[0].score == rows[1].score == rows[2].score == 0.5
    assert rows[3].score == rows[6].score and {r.label for r in rows} == {"kept"}
    assert quality.rate(docs.where("false"), model).collect() == []


def test_votes_equal_a_plain_count(model):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, model.vectors.shape[1])).astype(np.float32)
    for vector, got in zip(vectors, quality.votes(vectors, model, 5)):
        nearest = sorted(((float(v @ vector), label, vote) for v, label, vote in zip(model.vectors, model.labels, model.votes)), reverse=True)[:5]
        total = sum(max(s, 0) * vote for s, _, vote in nearest)
        want = sum(max(s, 0) * vote for s, label, vote in nearest if label) / total if total else model.usual
        assert got == pytest.approx(want, abs=1e-4)


def test_no_labels_say_nothing(spark):
    docs = spark.createDataFrame([(1, "Some text.")], "doc_id long, text string")
    empty = quality.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert quality.rate(docs, empty).first().score == 0.5
