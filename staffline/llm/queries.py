"""The operators applied to the tables of one folder: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.decontamination import benchmark_matches
from staffline.llm.embedding_duplicates import vector_duplicates
from staffline.llm.language import identify_languages, train_languages
from staffline.llm.language_model import score_texts
from staffline.llm.near_duplicates import near_duplicate_groups
from staffline.llm.packing import pack_documents
from staffline.llm.page_text import extract_main_text
from staffline.llm.quality import score_quality, train_quality
from staffline.llm.retrieval_packing import pack_related_documents
from staffline.llm.source_divergence import source_divergence
from staffline.llm.token_counts import count_tokens
from staffline.llm.tokens import tokenizer_path
from staffline.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Whether a document is kept from training: a fixed share of ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and offending sentences, learned from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels, ~_held_out(4)))
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score", "predicted", "offending")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, train_languages(docs, ~_held_out(4)))
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and group among vectors of its label, at a cosine of 0.93."""
    return vector_duplicates(_table(spark, folder, "embeddings"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from its look and the quality of its source and language section."""
    docs = _table(spark, folder, "documents")
    return score_quality(docs, train_quality(docs, _table(spark, folder, "labels")))


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def pack_documents_by_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1024 tokens that hold documents that read alike."""
    return pack_related_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms that set it apart."""
    return source_divergence(_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, linking at 85% of common 3-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 1024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the attention model and the word baseline."""
    scored = score_texts(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), ~_held_out(7))
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
