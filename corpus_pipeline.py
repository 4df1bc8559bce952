"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate, pack.

Each stage takes (spark, docs, folder) and works on all documents that the one before it
kept.  Its result is written as Parquet and read again, so a lost executor costs one stage's
tasks at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm.decontamination import without_benchmark_passages
from staffline.llm.language import train_languages, with_clear_language
from staffline.llm.near_duplicates import without_near_duplicates
from staffline.llm.packing import pack_documents
from staffline.llm.quality import train_quality, with_good_quality
from staffline.llm.tokens import tokenizer_path
from staffline.operators.materialize import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their text and origin together call bad."""
    return with_good_quality(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    return with_clear_language(docs, train_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by 80% or more common five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_clear_language),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
