"""Toxicity by multiple-instance learning: document labels teach a score for sentences.

A document is toxic if any of its sentences is, so its score is the noisy-or of its
sentences' scores.  Only documents are labelled; fitting the noisy-or to them shifts the
blame to the sentences that toxic documents have and others lack, which then can be located.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.llm.text import SLICE_BYTES, word_part_hashes
from staffline.llm.training import labelled_sample

#: Besides whole words, their first bytes count, so inflected forms share what is learned.
BEGINNINGS = (3, 4, 5, 6)
KEPT_FEATURES = 3000
LEAST_DOCUMENTS = 5
#: The most that sentences without evidence add up to.
MOST_USUAL = 0.05
_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+$")


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[list[str]]]]:
    """Texts as lists of sentences (one empty sentence at least), in runs of bounded size."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(_SENTENCE.findall(text or "") or [""])
        size += len(text or "")
        if size >= SLICE_BYTES // 2:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def _features(sentences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Features (one row per kind, one column per word) and each sentence's first word."""
    return word_part_hashes([s.lower().encode("utf-8", "replace") for doc in sentences for s in doc], BEGINNINGS)


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    offset: float

    def sentence_logits(self, sentences: list[list[str]]) -> np.ndarray:
        parts, bounds = _features(sentences)
        total = np.zeros(parts.shape[1] + 1)
        for row in parts:
            at = np.minimum(np.searchsorted(self.features, row), len(self.features) - 1)
            total[1:] += np.where(self.features[at] == row, self.weights[at], 0)
        total = np.cumsum(total)
        return self.offset + total[bounds[1:]] - total[bounds[:-1]]

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[str], np.ndarray]]:
        """Each text's score, its sentences and their scores.

        What sentences share with one that has no learned word counts for little, however
        many they are, so length alone makes no text toxic.
        """
        bare = np.logaddexp(0, self.offset)
        for _, docs in _slices(texts):
            logits = self.sentence_logits(docs)
            end = 0
            for sentences in docs:
                start, end = end, end + len(sentences)
                own = logits[start:end]
                blame = np.logaddexp(0, own)
                usual = np.minimum(blame, bare).sum()
                yield float(-np.expm1(-np.maximum(blame - bare, 0).sum() - usual / (1 + usual / MOST_USUAL))), sentences, 1 / (1 + np.exp(-own))


def _screened(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """The features whose frequency differs most between toxic and other documents."""
    def sets() -> Iterator[tuple[int, np.ndarray]]:
        for first, docs in _slices(texts):
            parts, bounds = _features(docs)
            end = 0
            for i, sentences in enumerate(docs, first):
                start, end = end, end + len(sentences)
                yield i, np.unique(parts[:, bounds[start]:bounds[end]])

    def standing_out(counts: np.ndarray, least: int) -> np.ndarray:
        seen = counts.sum(axis=0)
        expected = seen * labels.mean()
        score = np.where(seen >= least, np.abs(counts[1] - expected) / np.sqrt(expected + 1), 0)
        best = np.argsort(-score, kind="stable")[:KEPT_FEATURES]
        return best[score[best] > 2]

    # Frequencies by 22 bits of the hash first; the features behind the best are then told apart.
    rough = np.zeros((2, 1 << 22), np.int32)
    for i, own in sets():
        rough[int(labels[i]), np.unique(own >> np.uint64(42)).astype(np.int64)] += 1
    wanted = np.zeros(1 << 22, bool)
    wanted[standing_out(rough, LEAST_DOCUMENTS)] = True
    kept = [(i, own[wanted[(own >> np.uint64(42)).astype(np.int64)] & (own != 0)]) for i, own in sets()]
    values, at = np.unique(np.concatenate([own for _, own in kept]), return_inverse=True)
    toxic = np.repeat([labels[i] > 0 for i, _ in kept], [len(own) for _, own in kept])
    counts = np.stack([np.bincount(at[~toxic], minlength=len(values)), np.bincount(at[toxic], minlength=len(values))])
    return values[np.sort(standing_out(counts, LEAST_DOCUMENTS))]


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample_docs: int = 8000,
                   label: str = "toxic", steps: int = 300) -> ToxicityModel:
    """Fit the noisy-or of sentence scores to at most ``sample_docs`` labelled documents."""
    texts, toxic = labelled_sample(docs, labels, label, sample_docs, learn)
    return fit_toxicity(texts, toxic, steps)


def fit_toxicity(texts: list[str], toxic: np.ndarray, steps: int = 300) -> ToxicityModel:
    """The model for given texts and 0/1 labels; without both kinds of label all scores equal the share of toxic texts."""
    share = float(np.clip(toxic.mean(), 1e-4, 1 - 1e-4)) if len(toxic) else 1e-4
    features = _screened(texts, toxic) if 0 < toxic.sum() < len(toxic) else np.zeros(0, np.uint64)
    if not len(features):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(share / (1 - share))))
    columns, rows, document, sentences = [], [], [], 0
    for first, part in _slices(texts):
        parts, bounds = _features(part)
        sentence = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for row in parts:
            at = np.minimum(np.searchsorted(features, row), len(features) - 1)
            hit = features[at] == row
            columns.append(at[hit])
            rows.append(sentence[hit] + sentences)
        document.append(np.repeat(np.arange(first, first + len(part)), [len(s) for s in part]))
        sentences += len(bounds) - 1
    columns, rows, document = map(np.concatenate, (columns, rows, document))
    weights, offset = np.zeros(len(features)), -7.0
    first, second = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        logits = offset + np.bincount(rows, weights[columns], minlength=sentences)
        blame = np.bincount(document, np.logaddexp(0, logits), minlength=len(toxic))
        slope = np.where(toxic > 0, -1 / np.expm1(np.clip(blame, 1e-9, 50)), 1.0)
        by_sentence = slope[document] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(columns, by_sentence[rows], minlength=len(features)), by_sentence.sum()) / len(toxic)
        gradient[:-1] += 1e-4 * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        change = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= change[:-1]
        offset -= change[-1]
    return ToxicityModel(features, weights, float(offset))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, score, predicted (1 from ``threshold``) and offending.

    ``offending`` lists the sentences that score ``threshold`` or more alone, as start and end
    (in characters of the text) and score.  A null or empty text is one empty sentence.  Null
    ids and repeated rows are kept, and other columns are ignored.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [], []
            for score, sentences, each in model.score(batch.column(1).to_pylist()):
                scores.append(score)
                found = np.flatnonzero(each >= threshold)
                ends = np.cumsum([len(s) for s in sentences]) if len(found) else ()
                offending.append([{"start": int(ends[i]) - len(sentences[i]), "end": int(ends[i]), "score": float(each[i])} for i in found])
            scores = np.array(scores, np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(offending, spans)],
                names=["doc_id", "score", "predicted", "offending"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col))
    return source.mapInArrow(
        run, "doc_id long, score double, predicted int, offending array<struct<start:long,end:long,score:double>>")
