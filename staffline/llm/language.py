"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier on letter n-grams predicts
each bit.  The language whose codeword fits all predictions best wins, where each bit's loss
counts by how well its classifier separates the training texts.  If another codeword fits
almost as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.training import fit_logistic
from staffline.operators.topk import top_k_per_group

UNDETERMINED = "und"
BUCKETS = 4096
_LETTER = re.compile(r"[^\W\d_]")
_codes = np.arange(256)
#: Upper-case A-Z become lower case; bytes that are not letters become spaces.
_LETTERS = np.where((_codes >= 65) & (_codes <= 90), _codes + 32,
                    np.where(((_codes >= 97) & (_codes <= 122)) | (_codes >= 128), _codes, 32)).astype(np.uint32)


def letter_ngrams(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 2- and 3-grams of the lower-cased letters (UTF-8 bytes)."""
    data = _LETTERS[np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    pairs = data[1:] * np.uint32(256) + data[:-1]
    triples = pairs[1:] * np.uint32(256) + data[:-2]
    counts = np.zeros(BUCKETS)
    for grams in (pairs, triples):
        grams = grams[grams & np.uint32(0xFFFF) != 0x2020]
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of bits per language, rows differing in many places; no column is constant.

    Up to seven languages get every way to divide them in two, so rows differ in half of all
    columns.  For more, the best of many random codes of 12 bits per doubling is taken.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return ((splits[None, :] >> np.arange(languages)[:, None]) & 1).astype(np.int8)
    rng, best, apart = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.integers(0, 2, (languages, 12 * int(np.ceil(np.log2(languages)))), dtype=np.int8)
        distance = (code[:, None] != code[None]).sum(axis=2) + code.shape[1] * np.eye(languages, dtype=int)
        varied = (code.min(axis=0) < code.max(axis=0)).all()
        if varied and distance.min() > apart:
            best, apart = code, distance.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    bit_weights: np.ndarray

    def predict(self, texts: list[str | None], margin: float = 0.1) -> Iterator[tuple[str, float, bool]]:
        """Each text's language, the share of belief in it, and whether another is within ``margin`` of it."""
        for text in texts:
            if not self.languages or not text or not _LETTER.search(text):
                yield UNDETERMINED, 0.0, True
                continue
            outputs = letter_ngrams(text) @ self.weights + self.offsets
            losses = np.logaddexp(0, np.where(self.code > 0, -outputs, outputs)) @ self.bit_weights
            belief = np.exp(losses.min() - losses)
            belief /= belief.sum()
            first = int(belief.argmax())
            second = float(np.delete(belief, first).max()) if len(belief) > 1 else 0.0
            yield self.languages[first], float(belief[first]), float(belief[first]) - second < margin


def fit_languages(texts: list[str], names: list[str]) -> LanguageModel:
    """Fit one classifier per bit of the codewords of the distinct ``names``."""
    languages = sorted(set(names))
    code = codewords(len(languages))
    features = np.stack([letter_ngrams(t) for t in texts]) if texts else np.zeros((0, BUCKETS), np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((BUCKETS, code.shape[1])), np.zeros(code.shape[1]), np.ones(code.shape[1]))
    bits = code[np.searchsorted(languages, names)]
    weights, offsets = fit_logistic(features, bits.astype(np.float32))
    loss = np.logaddexp(0, np.where(bits > 0, -1, 1) * (features @ weights + offsets)).mean(axis=0)
    trust = np.maximum(1e-3, 1 - loss / np.log(2))
    # Codewords differ in about half of their bits; so scaled, losses add up like those of a few independent ones.
    return LanguageModel(languages, code, weights, offsets, trust / trust.mean() * min(1.0, 8 / code.shape[1]))


def train_languages(docs: DataFrame, learn: Column | None = None, texts_per_language: int = 1000,
                    text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn the non-null values of ``lang_col`` from at most ``texts_per_language`` texts of each, one for every id."""
    usable = docs.filter(learn) if learn is not None else docs
    usable = (usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).dropna().distinct()
              .withColumn("order", F.xxhash64("id")))
    chosen = top_k_per_group(usable, ["lang"], [F.col("order"), F.col("id")], texts_per_language, "id").select("id", "lang")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .filter(F.col("text").rlike(r"\p{L}")).join(F.broadcast(chosen), ["id", "lang"])
            .groupBy("id", "lang").agg(F.min("text").alias("text")).orderBy("id", "lang").toPandas())
    return fit_languages(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score (0 to 1) and ambiguous.

    Texts that are null or have no letter are ``und`` with score 0 and ambiguous.  Null ids
    and repeated rows are kept, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(model.predict(batch.column(1).to_pylist()))
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def with_clear_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts are in one learned language without doubt."""
    def run(batches: Iterator[pa.RecordBatch], at=docs.columns.index(text_col)) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not doubt for _, _, doubt in model.predict(batch.column(at).to_pylist())], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
