"""Operators that filter or change documents give back the documents' own columns, even
those named like columns that the operators use themselves. The texts are made up."""

import pytest
from pyspark.sql import functions as F

from reportcut.llm import contamination, language, near_copies, personal_data

TAKEN = ["n_words", "hit_ranges", "Hit_Items", "_ranges", "_items", "lang_pred", "lang_score", "lang_rejected", "certain_spans", "personal_spans", "_spans", "_own0"]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    own = spark.read.parquet(f"{sf0001}/documents.parquet")
    return own.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in TAKEN])


def whole(docs, kept):
    assert kept.columns == docs.columns
    own = {r.doc_id: [r[c] for c in TAKEN] for r in kept.select("doc_id", *TAKEN).collect()}
    assert own and own == {i: [f"{name} {i}" for name in TAKEN] for i in own}
    return own


def test_columns_stay(spark, sf0001, docs):
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    whole(docs, contamination.clean_documents(docs, items))
    whole(docs, language.recognised_documents(docs))
    assert len(whole(docs, personal_data.redacted(docs))) == docs.count()
    whole(docs, near_copies.first_of_each_group(docs))


@pytest.mark.parametrize("block_bytes", [1 << 30, 2000])
def test_passages_are_found_whatever_the_columns(spark, sf0001, docs, block_bytes):
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    plain = {r.doc_id: r.hit_items for r in contamination.find_contamination(docs.select("doc_id", "text"), items).collect()}
    got = contamination.find_contamination(docs, items, block_bytes=block_bytes)
    assert {r.doc_id: r.hit_items for r in got.select("doc_id", "hit_items").collect()} == plain
    assert got.where("lang_pred = concat('lang_pred ', doc_id)").count() == docs.count()
