"""Packing tokenised documents into training sequences of a fixed length by best fit decreasing.

Documents are encoded once into pieces no longer than a sequence.  Pieces are dealt to
packing tasks of bounded size; a task takes its pieces from the longest to the shortest and
puts each into the open sequence with the least room that still holds it.  A segment tree
over the remaining capacities finds that sequence in logarithmic time.  Each task leaves at
most a few sequences partly filled, out of thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.tokens import TextEncoder
from staffline.operators.materialize import materialize

PIECES_PER_TASK = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """The sequences that still have room, by remaining capacity.

    Leaf r of the segment tree counts the open sequences with exactly r tokens left; inner
    nodes hold the sums, so the smallest sufficient r is found by one walk up and one down.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.at[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.at[room].pop(), room


def _encode_pieces(encoder: TextEncoder, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for at in range(0, len(texts), 500):
                ids, bounds = encoder.encode(texts[at:at + 500])
                rows = []
                for doc_id, a, b in zip(doc_ids[at:at + 500], bounds[:-1], bounds[1:]):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), capacity)):
                        part = whole[start:start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                n = 6 if with_ids else 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:n], types)], names=names[:n])
    return run


def _place(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sequences, made = None, None, 0
        for batch in batches:
            placed, offsets = [], []
            for part, length in zip(batch.column("_task").to_pylist(), batch.column("length").to_pylist()):
                if part != task:
                    task, sequences, made = part, OpenSequences(capacity), 0
                sequence, room = sequences.take_tightest(length) or (made, capacity)
                made += room == capacity
                if room > length:
                    sequences.add(sequence, room - length)
                placed.append((task << 32) + sequence)
                offsets.append(capacity - room)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(placed, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document of ``docs`` into sequences of at most ``capacity`` tokens.

    A document is the token ids of its whole text (a null text is empty) and then
    ``end_id``.  Only documents longer than a sequence are cut, into full pieces and a rest.
    Returns one row per piece: doc_id, piece (from 0), start (the document's tokens before
    it), length, ids_crc32 (checksum of its ids as little-endian 32-bit numbers), sequence_id
    and offset (its place there; sequences are filled without gaps).

    Repeated rows are placed once each, null ids are kept, and other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    pieces = materialize(source.mapInArrow(_encode_pieces(TextEncoder(tokenizer_file), capacity, end_id, False), PIECES))
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    order = [F.desc("length"), "doc_id", "piece", "ids_crc32"]
    dealt = (pieces.withColumn("_task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)))
             .repartition("_task").sortWithinPartitions("_task", *order))
    return dealt.mapInArrow(_place(capacity), f"{PIECES}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every sequence that :func:`pack_documents` planned: sequence_id, ids."""
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    encoded = source.mapInArrow(
        _encode_pieces(TextEncoder(tokenizer_file), capacity, end_id, True), f"{PIECES}, ids array<long>")
    key = ["doc_id", "piece", "ids_crc32"]
    encoded = encoded.select(*(F.col(c).alias(f"_{c}") for c in key), "ids").dropDuplicates([f"_{c}" for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (placed.join(encoded, same).groupBy("sequence_id")
            .agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids")))
