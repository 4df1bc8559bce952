"""Benchmark passages inside documents, found by SimHash windows and confirmed on shingles.

Every benchmark item is indexed by the 64-bit SimHash fingerprints of all its windows of a
size that fits the item at least twice.  Fingerprints lie in tables by each of their four
16-bit blocks and by the values one bit away, so every indexed window within seven bits of a
document's window shares an entry with it.  For each hit the item-sized stretch of the
document is compared with the item, by its fingerprint and then by weighted shingle similarity.

Windows are short enough that, with five-word shingles and a threshold of 0.8, changes to single
words leave a run of unchanged words that holds a whole window wherever the strides fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.text import PLAIN_WORDS, mixed, shingle_hashes, text_slices, word_hashes

ITEMS_PER_PASS = 5000
CHARS_PER_PASS = 5_000_000
RADIUS = 7
#: Bits by which a whole stretch may differ from its item; similar ones differ by a few.
WHOLE_RADIUS = 20
#: As many word pairs as counts of one byte hold.
MOST_COUNTED = 255
WINDOWS = (16, 8, 4, 2)

#: Spreads the bits of a byte over the bytes of a 64-bit number, which then count up to 255 each.
_SPREAD = np.array([sum(((b >> k) & 1) << (8 * k) for k in range(8)) for b in range(256)], np.uint64)
_TOP_BITS = np.uint64(0x8080808080808080)
_GATHER = np.uint64(0x0002040810204081)


def _bit_counts(words: np.ndarray) -> np.ndarray:
    """Running totals of each of the 64 hash bits over the pairs of adjacent words, eight to a number.

    Pairs tell texts apart that share little but their most frequent words.
    """
    pairs = mixed(words + np.roll(words, -1) * np.uint64(3))
    spread = _SPREAD[pairs.view(np.uint8).reshape(-1, 8)]
    return np.concatenate([np.zeros((1, 8), np.uint64), np.cumsum(spread, axis=0, dtype=np.uint64)])


def _fingerprints(counts: np.ndarray, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """SimHash of the windows of ``size`` words at ``at``: the bits that more than half of the word pairs have."""
    pairs = size - 1
    inside = counts[at + pairs] - counts[at]
    above = np.asarray(127 - pairs // 2).astype(np.uint64)[..., None] * np.uint64(0x0101010101010101)
    majority = (((inside + above) & _TOP_BITS) * _GATHER) >> np.uint64(56)
    return np.ascontiguousarray(majority.astype(np.uint8)).view(np.uint64).ravel()


def _whole_fingerprints(counts: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """As ``_fingerprints``, for stretches of any length: the pairs of long ones are counted part by part."""
    prints = _fingerprints(counts, at, np.minimum(size, MOST_COUNTED + 1))
    long = np.flatnonzero(size > MOST_COUNTED + 1)
    for first in range(0, len(long), 10_000):
        part = long[first:first + 10_000]
        begin, end = at[part], at[part] + size[part] - 1
        total = np.zeros((len(part), 64), np.int64)
        for done in range(0, int((end - begin).max()), MOST_COUNTED):
            inside = counts[np.minimum(begin + done + MOST_COUNTED, end)] - counts[np.minimum(begin + done, end)]
            total += inside.view(np.uint8).reshape(-1, 64)
        prints[part] = np.packbits(total > ((end - begin) // 2)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return prints


class BenchmarkIndex:
    """Finds benchmark items in texts; holds one bounded block of items."""

    def __init__(self, items: list[tuple[int, str | None]], shingle_words: int, threshold: float):
        self.shingle_words, self.threshold = shingle_words, threshold
        self.ids, self.sizes, self.shingles, whole = [], [], [], []
        windows: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item_id, text in items:
            words, bounds = self._words([text])
            n = len(words)
            if n > 1:
                size = next(w for w in WINDOWS if 2 * w <= n or w == 2)
                at = np.arange(n - size + 1)
                windows.setdefault(size, []).append((_fingerprints(_bit_counts(words), at, size), np.full(len(at), len(self.ids)), at))
                whole.append(_whole_fingerprints(_bit_counts(words), np.zeros(1, int), np.array([n]))[0])
                self.ids.append(item_id)
                self.sizes.append(n)
                self.shingles.append(np.unique(shingle_hashes(words, bounds, shingle_words)[0], return_counts=True))
        self.sizes = np.array(self.sizes, np.int64)
        self.whole = np.array(whole, np.uint64)
        every = np.concatenate([s for s, _ in self.shingles]) if self.ids else np.zeros(0, np.uint64)
        self.common, self.items_with = np.unique(every, return_counts=True)
        self.tables = {size: self._tables(*map(np.concatenate, zip(*parts))) for size, parts in windows.items()}

    @staticmethod
    def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes([(t or "").lower().encode("utf-8", "replace") for t in texts], PLAIN_WORDS)

    @staticmethod
    def _tables(prints: np.ndarray, item: np.ndarray, at: np.ndarray):
        near = np.concatenate([[0], 1 << np.arange(16)]).astype(np.uint16)
        blocks = []
        for block in prints.view(np.uint16).reshape(-1, 4).T:
            values = (block[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << 16))])
            blocks.append((starts, (order // 17).astype(np.int32)))
        return prints, item, at, blocks

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct rows (text, item, first word) of stretches whose fingerprints are close to an item's."""
        found, counts = [], _bit_counts(words)
        lengths = np.diff(bounds)
        for size, (prints, item, item_at, blocks) in self.tables.items():
            step = max(1, size // 4)
            n = np.maximum(0, (lengths - size) // step + 1)
            text = np.repeat(np.arange(len(lengths)), n)
            at = bounds[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
            own = _fingerprints(counts, at, size)
            for (starts, entries), values in zip(blocks, own.view(np.uint16).reshape(-1, 4).T):
                first = starts[values]
                hits = starts[values.astype(np.int64) + 1] - first
                window = np.repeat(np.arange(len(own)), hits)
                entry = entries[np.arange(len(window)) + np.repeat(first - (np.cumsum(hits) - hits), hits)]
                close = np.bitwise_count(own[window] ^ prints[entry]) <= RADIUS
                window, entry = window[close], entry[close]
                found.append(np.stack([text[window], item[entry], at[window] - item_at[entry]], axis=1))
        if not found:
            return np.zeros((0, 3), np.int64)
        text, item, at = np.concatenate(found).T
        start = np.maximum(at, bounds[text])
        size = np.minimum(at + self.sizes[item], bounds[text + 1]) - start
        close = np.bitwise_count(_whole_fingerprints(counts, start, size) ^ self.whole[item]) <= WHOLE_RADIUS
        return np.unique(np.stack([text, item, at], axis=1)[close], axis=0)

    def _similarity(self, item: int, stretch: np.ndarray) -> float:
        """Shared weight of two shingle multisets; a shingle that many items have weighs less."""
        own, own_counts = self.shingles[item]
        runs, _ = shingle_hashes(stretch, np.array([0, len(stretch)]), self.shingle_words)
        theirs, their_counts = np.unique(runs, return_counts=True)
        every = np.union1d(own, theirs)
        a, b = np.zeros(len(every)), np.zeros(len(every))
        a[np.searchsorted(every, own)] = own_counts
        b[np.searchsorted(every, theirs)] = their_counts
        at = np.minimum(np.searchsorted(self.common, every), len(self.common) - 1)
        weight = 1 / np.where(self.common[at] == every, self.items_with[at], 1)
        return float((np.minimum(a, b) * weight).sum() / (np.maximum(a, b) * weight).sum())

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item id, similarity, first word, words) of each item found in a text, at its best place."""
        lowered = [t and t.lower() for t in texts]
        for first, encoded in text_slices(lowered):
            words, bounds = word_hashes(encoded, PLAIN_WORDS)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for text, item, at in self._candidates(words, bounds).tolist():
                start, end = max(at, bounds[text]), min(at + self.sizes[item], bounds[text + 1])
                score = self._similarity(item, words[start:end])
                if score >= self.threshold and score > best.get((text, item), (0,))[0]:
                    best[text, item] = score, int(start - bounds[text]), int(end - start)
            for (text, item), where in sorted(best.items()):
                yield first + text, self.ids[item], *where


def _indexes(spark: SparkSession, benchmark: DataFrame, item_col: str, text_col: str, shingle_words: int, threshold: float):
    """Broadcast indexes over blocks of the benchmark, each within a fixed number of items and characters."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    n, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n // ITEMS_PER_PASS), -(-chars // CHARS_PER_PASS))
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        yield spark.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in block], shingle_words, threshold))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, similarity, first_word, n_words.

    Words are lower-cased runs of letters and digits.  The stretch of ``n_words`` words from
    ``first_word`` (counted from 0) is where the item is most similar.  Large benchmarks are
    searched in blocks, one pass over the documents each.  Null and empty texts match
    nothing on either side, nor do items of a single word; repeated rows are reported once each; null ids are kept.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    found = None
    for index in _indexes(docs.sparkSession, benchmark, item_col, item_text_col, shingle_words, threshold):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[row], *rest) for row, *rest in index.value.matches(batch.column(1).to_pylist())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        part = source.mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long, n_words long")
        found = found.unionAll(part) if found else part
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                               item_col: str = "item_id", item_text_col: str = "text",
                               shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose texts no benchmark item is found."""
    for index in _indexes(docs.sparkSession, benchmark, item_col, item_text_col, shingle_words, threshold):
        def run(batches: Iterator[pa.RecordBatch], index=index, at=docs.columns.index(text_col)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in index.value.matches(batch.column(at).to_pylist())]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
