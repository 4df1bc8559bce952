"""Packing documents into training sequences beside documents that read alike.

A sequence filled with unrelated documents teaches a model to ignore what came before.  Here each
document, once placed, asks an inverted index for the unused document closest to it by BM25, which
then fills the rest of the window; what does not fit begins the next window.

The index is sharded.  Documents are first ordered by topic, the signs of a few random projections
of their tokens, and cut into ranges, so close documents mostly meet in one shard.  Term
statistics cover all documents.  A task holds one shard of bounded size at a time and goes on with
the open window in the next one, so only the last window of a task is left partly filled.  That one
is cut into sequences whose lengths are powers of two, which need no padding in batches of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.stages import staged_result
from staffline.llm.tokens import TextEncoder
from staffline.operators.materialize import materialize

SHARD_DOCS = 2048  # documents indexed together
SHARD_TOKENS = 8_000_000  # a shard is closed early beyond this many tokens
TASK_DOCS = 16 * SHARD_DOCS
QUERY_TERMS = 64  # a document asks with its weightiest tokens
SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual parameters k1 and b of BM25
TOPIC_BITS = 16

PIECES = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]


class Topics:
    """Short codes that documents with like tokens share most bits of.

    Each bit is the side of a random direction on which the document's tokens lie, seen from the usual
    document.  Ids follow the merges of the vocabulary, so a token's id tells roughly how rare it is.
    """

    def __init__(self, size: int):
        rank = np.arange(size, dtype=np.float32) + 100
        directions = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (size, TOPIC_BITS))
        self.weighted = directions * np.log(rank / 100)[:, None]
        self.usual = (self.weighted / rank[:, None]).sum(axis=0) / (1 / rank).sum()

    def of(self, ids: np.ndarray) -> int:
        away = self.weighted[np.unique(ids)].mean(axis=0) - self.usual
        return int(((away > 0) << np.arange(TOPIC_BITS)).sum())


def _encode(encoder: TextEncoder, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, topics = _id_type(encoder.size()), Topics(encoder.size())
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, bounds = encoder.encode(part.column(1).to_pylist())
                whole = [np.append(ids[a:b], end_id).astype(kind) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, whole), pa.int64()), pa.array([w.tobytes() for w in whole], pa.binary()),
                     pa.array(map(topics.of, whole), pa.int32())],
                    names=["doc_id", "doc_tokens", "ids", "topic"])
    return run


def _id_type(size: int) -> str:
    """Ids of small vocabularies are kept in two bytes."""
    return "<u2" if size <= 1 << 16 else "<u4"


def _count_documents(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                found[np.unique(np.frombuffer(ids, _id_type(size)))] += 1
        tokens = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(found[tokens])], names=["token", "docs"])
    return run


class TermWeights:
    """BM25 weights of a document's tokens, from counts over all documents.

    Tokens of more than half of all documents weigh nothing.
    """

    def __init__(self, holding: np.ndarray, documents: int, mean_tokens: float):
        self.kind, self.mean_tokens = _id_type(len(holding)), mean_tokens
        self.rarity = np.maximum(np.log((documents - holding + 0.5) / (holding + 0.5)), 0).astype(np.float32)

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document's distinct tokens that weigh something, and their weights."""
        tokens, times = np.unique(ids, return_counts=True)
        usual = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * len(ids) / self.mean_tokens)
        weights = self.rarity[tokens] * (times * (SATURATION + 1) / (times + usual)).astype(np.float32)
        telling = weights > 0
        return tokens[telling], weights[telling]


class Shard:
    """An inverted index over the documents of one shard that are not yet placed."""

    def __init__(self, documents: list[np.ndarray], weights: TermWeights):
        found = [weights.of(ids) for ids in documents]
        self.asks = [t if len(t) <= QUERY_TERMS else t[np.argpartition(-w, QUERY_TERMS)[:QUERY_TERMS]] for t, w in found]
        tokens = np.concatenate([t for t, _ in found])
        order = np.argsort(tokens, kind="stable")
        self.holder = np.repeat(np.arange(len(documents)), [len(t) for t, _ in found])[order]
        self.weight = np.concatenate([w for _, w in found])[order]
        self.begin = np.searchsorted(tokens[order], np.arange(len(weights.rarity) + 1))
        self.unused = np.ones(len(documents), bool)
        self.next = 0

    def take_closest(self, terms: np.ndarray) -> int | None:
        """Remove and return the unused document that scores highest for ``terms``; the next in order if none scores."""
        while self.next < len(self.unused) and not self.unused[self.next]:
            self.next += 1
        if self.next == len(self.unused):
            return None
        begin = self.begin[terms]
        lengths = self.begin[terms + 1] - begin
        total = np.cumsum(lengths)
        at = np.repeat(begin - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)
        scores = np.bincount(self.holder[at], self.weight[at], len(self.unused)) * self.unused
        best = int(scores.argmax())
        best = best if scores[best] > 0 else self.next
        self.unused[best] = False
        return best


def _fill(capacity: int, weights: TermWeights):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "_task"))):
                held.append(row)
                size += len(row[1]) // 2
                if len(held) == SHARD_DOCS or size > SHARD_TOKENS:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), PIECES)], names=[n for n, _ in PIECES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled, terms = 0, 0, np.empty(0, np.int64)
        window: list[tuple] = []  # parts of the open window: document, its place there, its ids, its size
        for rows in shards(batches):
            documents = [np.frombuffer(ids, weights.kind) for _, ids, _ in rows]
            shard, done = Shard(documents, weights), []
            while (found := shard.take_closest(terms)) is not None:
                ids, start, terms = documents[found], 0, shard.asks[found]
                while start < len(ids):
                    part = ids[start:start + capacity - filled]
                    window.append((rows[found][0], start, part, len(ids)))
                    start, filled = start + len(part), filled + len(part)
                    if filled == capacity:
                        done += _pieces(window, (rows[0][2] << 40) + sequence)
                        window, sequence, filled = [], sequence + 1, 0
            if done:
                yield batch_of(done)
            first_id = rows[0][2] << 40
        while window:
            length = 1 << (sum(len(part) for _, _, part, _ in window).bit_length() - 1)
            head, window = _cut(window, length)
            yield batch_of(_pieces(head, first_id + sequence))
            sequence += 1
    return run


def _cut(window: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``length`` tokens of a window and the rest."""
    head, rest = [], []
    for doc, start, ids, size in window:
        if length:
            head.append((doc, start, ids[:length], size))
        if length < len(ids):
            rest.append((doc, start + length, ids[length:], size))
        length = max(0, length - len(ids))
    return head, rest


def _pieces(window: list[tuple], sequence: int) -> list[tuple]:
    rows, offset = [], 0
    for doc, start, ids, size in window:
        rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), size, sequence, offset))
        offset += len(ids)
    return rows


def _packed(docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int) -> DataFrame:
    encoded = materialize(docs.mapInArrow(_encode(encoder, end_id), "doc_id long, doc_tokens long, ids binary, topic int"))
    documents, tokens = encoded.agg(F.count("*"), F.sum("doc_tokens")).first()
    holding = np.zeros(encoder.size(), np.int64)
    # One row per token of the vocabulary at most.
    for token, found in (encoded.select("ids").mapInArrow(_count_documents(len(holding)), "token long, docs long")
                         .groupBy("token").agg(F.sum("docs")).collect()):
        holding[token] = found
    weights = TermWeights(holding, documents, (tokens or 1) / max(documents, 1))
    dealt = (encoded.select("doc_id", "topic", "ids").repartitionByRange(max(1, -(-documents // TASK_DOCS)), "topic", "doc_id")
             .sortWithinPartitions("topic", "doc_id", "ids"))
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return dealt.select("doc_id", "ids", F.spark_partition_id().cast("long").alias("_task")).mapInArrow(_fill(capacity, weights), columns)


def pack_related_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document of ``docs`` in sequences of ``capacity`` tokens, beside documents that read alike.

    A document is the token ids of its whole text (a null text is empty) and then ``end_id``.  It is cut
    where a sequence is full.  All sequences are full but for a few at the end of each task, whose
    lengths are powers of two.  Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids_crc32 (checksum of its ids as little-endian 32-bit numbers), doc_tokens (tokens of
    the whole document), sequence_id and offset (its place there; sequences are filled without gaps).

    Repeated rows are placed once each, null ids are kept, and other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    return staged_result(docs.sparkSession, lambda: _packed(source, TextEncoder(tokenizer_file), capacity, end_id))
