"""Text quality by hierarchical empirical Bayes over document evidence and its origin.

A classifier on the look of a text (symbols, capitals, repetition, per text and for its worst
lines) gives each document's evidence.  Grouped sums of it estimate how good a site is as a
whole and how good each section of it is; a group with few documents is shrunk toward the
one above it, and a site toward the global rate.  A document's score combines its own
evidence with the estimate of its innermost group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.text import SPACED_WORDS, word_hashes
from staffline.llm.training import fit_logistic, labelled_sample
from staffline.operators.materialize import materialize

_codes = np.arange(256)
_KIND = np.select([(_codes >= 97) & (_codes <= 122) | (_codes >= 128), (_codes >= 65) & (_codes <= 90),
                   (_codes >= 48) & (_codes <= 57), (_codes == 32) | (_codes >= 9) & (_codes <= 13),
                   np.isin(_codes, list(b".,;:'\"-?()"))], [0, 1, 2, 3, 4], 5).astype(np.uint8)


def _line_shares(data: np.ndarray) -> np.ndarray:
    """For each line of some length the shares of capitals, digits, stops and other symbols."""
    ends = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.append(0, ends[:-1] + 1)
    kinds = np.concatenate([np.zeros((1, 4)), np.cumsum(_KIND[data][:, None] == np.array([1, 2, 4, 5]), axis=0)])
    long = ends - starts >= 20
    if not long.any():
        starts, ends, long = np.array([0]), np.array([len(data)]), np.array([True])
    starts, ends = starts[long], ends[long]
    return (kinds[ends] - kinds[starts]) / np.maximum(ends - starts, 1)[:, None]


def look(text: str | None) -> np.ndarray:
    """Numbers between about 0 and 1 that describe how a text looks, whatever its language."""
    encoded = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(encoded, np.uint8)
    if not len(data):
        return np.zeros(15, np.float32)
    lines = _line_shares(data)
    words, _ = word_hashes([encoded], SPACED_WORDS)
    n = max(len(words), 1)
    repeated = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    return np.array([*lines.mean(axis=0), *lines.max(axis=0), repeated, min(1.0, 20 * repeated), len(np.unique(words)) / n,
                     min(1.0, len(data) / n / 20), min(1.0, n / 50), min(1.0, np.log1p(n) / 10), 1.0], np.float32)


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    offset: float
    rate: float

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Log odds of good quality by the texts alone."""
        looks = np.stack([look(t) for t in texts]) if texts else np.zeros((0, 15), np.float32)
        return np.clip(((looks - self.centre) / self.spread) @ self.weights + self.offset, -12, 12).astype(np.float64)


def fit_quality(texts: list[str], good: np.ndarray) -> QualityModel:
    """The evidence model for given texts and 0/1 labels; with one kind of label alone it is constant."""
    rate = float((good.sum() + 1) / (len(good) + 2))
    if not 0 < good.sum() < len(good):
        return QualityModel(np.zeros(15), np.ones(15), np.zeros(15), float(np.log(rate / (1 - rate))), rate)
    looks = np.stack([look(t) for t in texts])
    centre, spread = looks.mean(axis=0), looks.std(axis=0) + 1e-3
    weights, offset = fit_logistic((looks - centre) / spread, good[:, None].astype(np.float32), steps=600)
    return QualityModel(centre, spread, weights[:, 0], float(offset[0]), rate)


def train_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample_docs: int = 8000,
                  label: str = "quality") -> QualityModel:
    """Fit the evidence to at most ``sample_docs`` labelled documents."""
    return fit_quality(*labelled_sample(docs, labels, label, sample_docs, learn))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _with_evidence(docs: DataFrame, model: QualityModel, text_col: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` and the new column _evidence."""
    schema = docs.select(*columns).schema.add("_evidence", "double")

    def run(batches: Iterator[pa.RecordBatch], kept=len(columns)) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = pa.array(model.evidence(batch.column(kept).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], evidence], names=schema.names)

    return docs.select(*columns, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def group_rates(evidence: DataFrame, levels: Sequence[str], rate: float) -> DataFrame:
    """The shrunk rate of good documents of each innermost group: ``levels`` (as _g0, _g1, ...) and _rate.

    A group's rate is its mean belief, pulled toward the rate of the group above as if that
    had been seen in ``strength`` more documents.  The strength of a level follows from how
    much its groups differ: the less they do, the more they are shrunk.
    """
    names = [f"_g{k}" for k in range(len(levels))]
    belief = 1 / (1 + F.exp(-F.col("_evidence")))
    groups = materialize(evidence.groupBy(*(F.col(c).alias(g) for c, g in zip(levels, names)))
                         .agg(F.count("*").alias("_n"), F.sum(belief).alias("_good")))
    total = groups.agg(F.sum("_n"), F.sum("_good")).first()
    overall = (total[1] + rate) / (total[0] + 1) if total[0] else rate
    above = groups.withColumn("_rate", F.lit(overall))
    for depth in range(1, len(names) + 1):
        own = groups.groupBy(*names[:depth]).agg(F.sum("_n").alias("_n"), F.sum("_good").alias("_good"))
        parents = above.select(*names[:depth - 1], "_rate").distinct() if depth > 1 else None
        same = [own[g].eqNullSafe(parents[g]) for g in names[:depth - 1]] if depth > 1 else None
        joined = (own.join(parents, same).select(*(own[g] for g in names[:depth]), "_n", "_good", "_rate")
                  if depth > 1 else own.withColumn("_rate", F.lit(overall)))
        noise = F.col("_rate") * (1 - F.col("_rate"))
        between = F.sum(F.col("_n") * (F.col("_good") / F.col("_n") - F.col("_rate"))**2 - noise) / F.sum("_n")
        spread, within = joined.agg(between, F.avg(noise)).first()
        strength = float(min(max((within or 0) / max(spread or 0, 1e-6), 5.0), 1e4))
        above = joined.select(*names[:depth], ((F.col("_good") + strength * F.col("_rate")) / (F.col("_n") + strength)).alias("_rate"))
    return above


def _scored(evidence: DataFrame, rates: DataFrame, levels: Sequence[str], model: QualityModel) -> DataFrame:
    """``evidence`` with _rate and _score, the belief after both."""
    joined = evidence.join(rates, [evidence[c].eqNullSafe(rates[f"_g{k}"]) for k, c in enumerate(levels)])
    odds = F.col("_evidence") + _logit(F.col("_rate")) - F.lit(float(np.log(model.rate / (1 - model.rate))))
    return joined.withColumn("_score", 1 / (1 + F.exp(-odds)))


def score_quality(docs: DataFrame, model: QualityModel, levels: Sequence[str] = ("source", "lang"), threshold: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, evidence and site_rate (0 to 1), score and kept (score >= ``threshold``).

    ``levels`` names the columns of a document's origin from site to section.  A null there
    is a group of its own.  Null and empty texts are judged by the look of an empty text.
    Null ids and repeated rows are kept, and other columns are ignored.
    """
    columns = docs.select(F.col(id_col).alias("_id"), *(F.col(c).alias(f"_l{k}") for k, c in enumerate(levels)), F.col(text_col).alias("_t"))
    own = [f"_l{k}" for k in range(len(levels))]
    evidence = materialize(_with_evidence(columns, model, "_t", ["_id", *own]))
    return _scored(evidence, group_rates(evidence, own, model.rate), own, model).select(
        F.col("_id").alias("doc_id"), (1 / (1 + F.exp(-F.col("_evidence")))).alias("evidence"), F.col("_rate").alias("site_rate"),
        F.col("_score").alias("score"), (F.col("_score") >= threshold).alias("kept"))


def with_good_quality(docs: DataFrame, model: QualityModel, levels: Sequence[str] = ("source", "lang"),
                      threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`score_quality` keeps."""
    own = [f"_l{k}" for k in range(len(levels))]
    # The documents' own columns travel as one, so none of their names can clash.
    rows = docs.select(F.struct("*").alias("_document"), *(F.col(c).alias(name) for c, name in zip(levels, own)), F.col(text_col).alias("_t"))
    evidence = materialize(_with_evidence(rows, model, "_t", ["_document", *own]))
    scored = _scored(evidence, group_rates(evidence.select(*own, "_evidence"), own, model.rate), own, model)
    return scored.filter(F.col("_score") >= threshold).select("_document.*")
