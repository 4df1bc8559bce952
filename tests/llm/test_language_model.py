"""Attention scores against a plain pass over each window, and the word baseline against counting."""

import itertools
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staffline.llm import language_model
from staffline.llm.language_model import HALF, WINDOW, fit_attention, score_texts
from staffline.llm.tokens import tokenizer_path


def test_every_subword_is_scored_once_with_what_stands_before_it():
    rng = np.random.default_rng(4)
    lengths = [0, 1, 15, 16, 17, 100, 0, 33]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    ids = rng.integers(0, 50, bounds[-1])
    model = fit_attention(ids, bounds, 50, steps=30)
    scores, at = model.log_probabilities(ids, bounds), 0
    for a, b in zip(bounds[:-1], bounds[1:]):
        stream = np.concatenate([[50], ids[a:b], [50]])
        for i in range(len(stream) - 1):
            first = i - i % HALF - HALF  # a window starts half a window before the half it scores
            window = np.full(WINDOW, -1)
            for k in range(max(first, 0), i + 1):
                window[k - first] = model.entry[stream[k]]
            logits = model.forward(window[None], WINDOW)[0][0, i - first]
            target = stream[i + 1]
            expected = logits[model.cls[target]] - np.log(np.exp(logits).sum()) + model.within[target]
            assert abs(scores[at] - expected) < 1e-3
            at += 1
    assert at == len(scores)


def test_probabilities_of_all_short_texts_sum_to_one_at_most():
    rng = np.random.default_rng(9)
    begins = np.array([True, True, False, False])  # a toy vocabulary: two subwords begin words, two go on
    texts = [np.concatenate([[rng.integers(2)], rng.choice(4, rng.integers(0, 3), p=[0.1, 0.2, 0.4, 0.3])]) for _ in range(400)]
    model = fit_attention(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), 4, steps=60)

    def words_of(text):
        return [tuple(w) for w in np.split(text, np.flatnonzero(begins[text])[1:])] if len(text) else []

    corpus = Counter(w for t in texts for w in [*words_of(t), "end"])
    total, sums = sum(corpus.values()), []
    for size in range(7):
        some = [np.array(t, int) for t in itertools.product(range(4), repeat=size) if not t or begins[t[0]]]
        ids, bounds = np.concatenate(some), np.cumsum([0, *map(len, some)])
        words = [[*words_of(t), "end"] for t in some]
        scores, _ = language_model.blended_scores(
            *model.log_probabilities(ids, bounds, begins), np.insert(begins[ids], bounds[1:], True), bounds + np.arange(len(bounds)),
            np.array([corpus[w] / total for t in words for w in t]), np.cumsum([0, *map(len, words)]))
        sums.append((10 ** scores).sum())
    assert 0.9 < sum(sums) < 1.0001


def test_baseline_equals_counting_and_order_matters(spark):
    rng = np.random.default_rng(6)
    # Invented texts in which every word has a usual follower.
    words = [f"{a}{b}" for a in "ka lo mi nu pe".split() for b in "ra so ti vu".split()]
    rows = []
    for i in range(300):
        at, text = int(rng.integers(20)), []
        for _ in range(40):
            text.append(words[at])
            at = (at * 7 + 3) % 20 if rng.random() < 0.9 else int(rng.integers(20))
        rows.append((i, " ".join(text)))
    shuffled = " ".join(rng.permutation(rows[299][1].split()))
    rows += [(1000, None), (1001, ""), (1002, "Unseen WORDS here\tKara"), (None, "kara"), (1003, shuffled)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    found = {r.doc_id: r for r in score_texts(docs, tokenizer_path("byte_bpe_50k.json"), F.col("doc_id") < 250, steps=400).collect()}

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    counts = Counter(t for i, text in rows if i is not None and i < 250 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        own, r = tokens(text), found[i]
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert abs(r.base_score - base) < 1e-6 and r.score < 0
    held_out = [found[i] for i in range(250, 300)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert found[299].score > found[1003].score


def test_counts_come_from_all_training_texts_however_few_are_sampled(spark):
    rng = np.random.default_rng(7)
    # Made-up texts; each set of words occurs in a few of them only.
    rows = [(i, " ".join(rng.choice([f"{a}{i % 40}{b}" for a in ("river", "stone") for b in ("ra", "so")], 30))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few, all_of_them = ({r.doc_id: r.score for r in score_texts(docs, tokenizer_path("byte_bpe_50k.json"), sample_docs=n, steps=0).collect()}
                        for n in (5, 200))
    assert all(abs(few[i] - all_of_them[i]) < 1e-6 for i in few)


def test_the_model_learns_from_every_training_text(spark):
    # Made-up texts: only the last few say what follows "amber".
    rows = [(i, "river stone garden paper " * 8) for i in range(60)] + [(i, "amber wheel amber wheel") for i in range(60, 66)]
    rows += [(100, "river amber wheel"), (101, "river amber paper")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few, all_of_them = ({r.doc_id: r.score for r in score_texts(docs, tokenizer_path("byte_bpe_50k.json"), F.col("doc_id") < 100,
                                                                sample_docs=n, steps=20).collect()} for n in (2, 66))
    assert all(abs(few[i] - all_of_them[i]) < 1e-6 for i in few)
    assert few[100] > few[101]


def test_score_does_not_depend_on_which_words_are_frequent(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"river stone garden{i % 9} river paper{i % 5}") for i in range(60)], "doc_id long, text string")

    def scores():
        return {r.doc_id: r.score for r in score_texts(docs, tokenizer_path("byte_bpe_50k.json"), steps=0).collect()}

    usual = scores()
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 3)
    assert all(abs(score - usual[i]) < 1e-6 for i, score in scores().items())
