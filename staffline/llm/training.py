"""Bounded samples of labelled texts, and logistic classifiers fitted to them on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """At most ``rows`` labelled texts with their 0/1 labels: those with the least hash of their id.

    ``learn`` is a condition on ``id_col`` that rows to learn from meet.  Null ids, texts and
    labels are left out; of labels that contradict each other the larger counts, of texts that
    share an id the first in order.
    """
    usable = labels.select(F.col(id_col), F.col(label).alias("_label")).dropna()
    if learn is not None:
        usable = usable.filter(learn)
    ids = usable.groupBy(id_col).agg(F.max("_label").alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    found = (docs.select(F.col(id_col), F.col(text_col).alias("_text")).dropna()
             .join(F.broadcast(ids), id_col).groupBy(id_col).agg(F.min("_text").alias("_text"), F.first("_label").alias("_label"))
             .orderBy(id_col).toPandas())
    return found["_text"].tolist(), found["_label"].to_numpy(np.float64)


def fit_logistic(features: np.ndarray, targets: np.ndarray, steps: int = 300, rate: float = 0.05,
                 decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x targets) and offsets of one logistic classifier per column of 0/1 ``targets``."""
    n, k = targets.shape
    weights, offset = np.zeros((features.shape[1], k), np.float32), np.zeros(k, np.float32)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(offset), np.zeros_like(offset)]
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(features @ weights + offset))) - targets
        slopes = features.T @ error / n + decay * weights, error.mean(axis=0)
        for at, (value, slope) in enumerate(zip((weights, offset), slopes)):
            first, second = moments[2 * at], moments[2 * at + 1]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights, offset
