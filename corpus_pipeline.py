"""Clean a text corpus for the training of a language model, stage by stage.

``run`` applies the stages to ``documents``. Each reads the Parquet files that the one
before it wrote, so a lost executor costs no more than the running stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reportcut.llm import byte_tokens, contamination, jobs, language, near_copies, personal_data
from reportcut.session import checkpoint_dir


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages, and those without a letter."""
    return language.recognised_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.first_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.clean_documents(docs, jobs.read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal_data.redacted(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts to token ids, from which ``text`` is decoded again."""
    return byte_tokens.encoded_documents(docs, byte_tokens.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("language", recognised_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that all stages keep, with their token ids."""
    docs = jobs.read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
