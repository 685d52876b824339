"""Named jobs over a folder of tables: each takes ``(spark, data_dir)``, reads
``<data_dir>/<table>.parquet`` and returns a lazy DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reportcut.llm import (
    byte_tokens,
    contamination,
    fluency,
    language,
    licenses,
    near_copies,
    nearest,
    personal_data,
    piece_counts,
    quality,
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email and IP addresses, card and phone numbers in every document."""
    return personal_data.span_report(read_table(spark, data_dir, "documents"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are by the runs of up to three words in all others."""
    return fluency.score_documents(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence notices each document holds."""
    return licenses.license_report(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to each whose id is divisible by 50, among all others."""
    vectors = nearest.whole_components(read_table(spark, data_dir, "embeddings"))
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word 5-grams overlap by 80 percent or more."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document by character models of the labelled ones."""
    return language.predicted_languages(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark, and in which items."""
    return contamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def byte_token_digests(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again; digests of both."""
    path = ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_tokens.token_digests(read_table(spark, data_dir, "documents"), byte_tokens.read_ranks(path))


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4,096 tokens."""
    path = model or tokenizer_file("piece_bpe_32k.model")
    return piece_counts.token_budget(read_table(spark, data_dir, "documents"), piece_counts.read_model(path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the quality of every document by its nearest labelled ones."""
    return quality.rated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
