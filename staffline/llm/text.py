"""Words and shingles of whole texts as 64-bit hashes, computed for many texts at once.

The functions here run inside Spark tasks on Arrow batches.  A word's hash is a polynomial
over random byte values, so all words of a batch come from a few array operations; texts
are taken in slices of about a megabyte, which bounds memory however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_WORD_STEP = np.uint64(0xD1342543DE82EF95)

_codes = np.arange(256)
#: Lower-cases A-Z and leaves every other byte alone.
_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Words are runs without ASCII white space.
SPACED_WORDS = ~((_codes == 32) | ((_codes >= 9) & (_codes <= 13)))
#: Words are runs of letters and digits; bytes of non-ASCII characters count as letters.
PLAIN_WORDS = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)

class _Powers:
    """Powers of the byte step and of its inverse modulo 2^64, grown on demand and never pickled."""

    def __init__(self) -> None:
        self.tables = [np.ones(1, np.uint64)] * 2

    def __reduce__(self):
        return _Powers, ()

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = [np.full(max(n, 2 * SLICE_BYTES), step, np.uint64) for step in (_STEP, _STEP_INVERSE)]
            for table in self.tables:
                table[0] = 1
                np.multiply.accumulate(table, out=table)
        return self.tables[0][:n], self.tables[1][:n]


_powers = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about SLICE_BYTES, each with the index of its first text.

    A null counts as an empty text.  Lone surrogates, which UTF-8 cannot hold, become '?'.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        held.append(data)
        size += len(data)
        if size >= SLICE_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def word_hashes(encoded: list[bytes], word_bytes: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's first word (one more at the end)."""
    hashes, bounds = word_part_hashes(encoded, (), word_bytes)
    return hashes[0], bounds


def word_part_hashes(encoded: list[bytes], beginnings: tuple[int, ...],
                     word_bytes: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, with more rows for the words' first bytes.

    Row k + 1 hashes each word's first ``beginnings[k]`` bytes, or is 0 where a word is shorter.
    """
    data = _LOWER[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)]
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers.first(len(data))
    sums = np.cumsum(_BYTE_VALUE[data] * powers, dtype=np.uint64)
    before, scale = sums[starts - 1], inverses[starts]
    hashes = np.zeros((1 + len(beginnings), len(starts)), np.uint64)
    hashes[0] = mixed((sums[ends - 1] - before) * scale)
    for row, size in enumerate(beginnings, 1):
        long = starts + size <= ends
        hashes[row, long] = mixed((sums[starts[long] + size - 1] - before[long]) * scale[long] + np.uint64(size))
    text_starts = np.cumsum([1, *(len(x) + 1 for x in encoded)])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first run.

    A text with fewer words has one run, its whole word sequence; a text without words has none.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    if not len(words):
        return words, first
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    joined = np.zeros(len(words), np.uint64)
    for k in range(size):
        joined = joined * _WORD_STEP + padded[k:k + len(words)]
    at = np.repeat(bounds[:-1] - first[:-1], counts) + np.arange(first[-1])
    runs = mixed(joined[at])
    for t in np.flatnonzero((lengths > 0) & (lengths < size)):
        whole = np.uint64(lengths[t])
        for w in words[bounds[t]:bounds[t + 1]]:
            whole = np.uint64((int(whole) * int(_WORD_STEP) + int(w)) % 2**64)
        runs[first[t]] = mixed(np.array([whole ^ np.uint64(0x5555555555555555)], np.uint64))[0]
    return runs, first


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes, words being runs without white space."""
    for _, encoded in text_slices(texts):
        runs, first = shingle_hashes(*word_hashes(encoded), size)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(runs[a:b])
