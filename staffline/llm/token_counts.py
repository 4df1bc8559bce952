"""Token counts of whole texts through a cache keyed by content and tokenizer digests.

A text is encoded only if no stored count has its content's digest under the same tokenizer;
new counts are appended to the cache, so later runs and copies of a text cost a join.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.tokens import TextEncoder
from staffline.operators.materialize import materialize
from staffline.session import checkpoint_root

CACHE = "tokenizer string, content binary, n_tokens long"


def tokenizer_digest(tokenizer_file: str) -> str:
    """Names a tokenizer by its file's bytes and the library's version."""
    return hashlib.sha256(Path(tokenizer_file).read_bytes() + version("tokenizers").encode()).hexdigest()


def _count(encoder: TextEncoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [np.diff(encoder.encode(texts[at:at + 500])[1]) for at in range(0, len(texts), 500)]
            if counts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts))], names=["content", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > ``limit``).

    ``cache`` is a folder of stored counts that every executor can reach; it is created if
    missing and grows by what this call encodes.  Without one the cache starts empty in the
    session's checkpoint folder.  A null text counts as empty.  Null ids and repeated rows
    are kept as they are, and other columns are ignored.
    """
    spark = docs.sparkSession
    cache = cache or f"{checkpoint_root(spark)}/token-counts-{uuid.uuid4().hex}"
    digest = tokenizer_digest(tokenizer_file)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))

    stored = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == digest)
    misses = texts.select("content", "text").dropDuplicates(["content"]).join(stored, "content", "left_anti")
    counted = misses.mapInArrow(_count(TextEncoder(tokenizer_file)), "content binary, n_tokens long")
    counted.select(F.lit(digest).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    # Runs that filled the cache at the same time may have stored a text twice.
    stored = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == digest)
    counts = materialize(stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return (texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
