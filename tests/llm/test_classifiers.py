"""Toxicity, language, quality and benchmark passages on small invented texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.llm.decontamination import BenchmarkIndex, benchmark_matches, without_benchmark_passages
from staffline.llm.language import codewords, identify_languages, train_languages, with_clear_language
from staffline.llm.quality import score_quality, train_quality, with_good_quality
from staffline.llm.toxicity import score_toxicity, train_toxicity

# All words and sentences below are made up for these tests.
PLAIN = "river stone garden paper window table morning letter bridge market silver cloud forest engine".split()
RUDE = ["you are a blorfing snark", "what a grumpled blorf"]


def sentence(rng, words=PLAIN, n=9):
    return " ".join(rng.choice(words, n)) + "."


@pytest.fixture(scope="module")
def rude_texts():
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        parts = [sentence(rng) for _ in range(rng.integers(2, 8))]
        if i % 4 == 0:
            parts.insert(int(rng.integers(len(parts))), RUDE[i % 8 // 4] + ".")
        rows.append((i, " ".join(parts), int(i % 4 == 0)))
    return rows


def test_toxicity_finds_the_offending_sentence(spark, rude_texts):
    docs = spark.createDataFrame([r[:2] for r in rude_texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rude_texts] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels, F.col("doc_id") < 300)
    texts = {i: t for i, t, _ in rude_texts}
    for r in score_toxicity(docs.filter("doc_id >= 300"), model).collect():
        assert r.predicted == int(r.doc_id % 4 == 0)
        assert ["blorf" in texts[r.doc_id][o.start:o.end] for o in r.offending] == [True] * r.predicted
    odd = spark.createDataFrame([(None, None, 1.0), (1, "", 1.0), (1, "", 1.0), (2, "calm. " * 50_000, 1.0)], "doc_id long, text string, score double")
    scores = [r.score for r in score_toxicity(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.3 for s in scores)
    assert score_toxicity(odd.limit(0), train_toxicity(odd.limit(0), labels)).count() == 0


def test_codewords_differ_in_many_places():
    for n in (2, 4, 7, 12, 30):
        code = codewords(n)
        apart = (code[:, None] != code[None]).sum(axis=2)[~np.eye(n, dtype=bool)]
        assert apart.min() >= code.shape[1] / 4


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(9)
    words = {"aa": "tolo mako sulo pato".split(), "bb": "schricht wurgst kranz brecht".split(), "cc": "ayin yuzlek gormek belgu".split()}
    rows = [(i, " ".join(rng.choice(words[l], 12)), l) for i, l in enumerate(["aa", "bb", "cc"] * 80)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", "bb"), (None, "tolo mako", None)], "doc_id long, text string, lang string")
    model = train_languages(docs, F.col("doc_id") < 150)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(found) == 243 and all(found[i].lang_pred == l and not found[i].ambiguous for i, _, l in rows)
    assert {(found[i].lang_pred, found[i].score) for i in (900, 901)} == {("und", 0.0)}
    mixed = spark.createDataFrame([(1, " ".join(words["aa"] * 3 + words["bb"] * 2), "x")], docs.schema)
    assert identify_languages(mixed, model).first().score < found[0].score
    clear = with_clear_language(docs, model)
    assert clear.columns == docs.columns and clear.count() == 241
    assert identify_languages(docs.limit(2), train_languages(docs.limit(0))).filter("lang_pred = 'und'").count() == 2


def test_quality_leans_on_the_site_when_texts_say_little(spark):
    rng = np.random.default_rng(10)
    rows, labels = [], []
    for i in range(600):
        site, good = ("good.example", rng.random() < 0.95) if i % 2 else ("bad.example", rng.random() < 0.2)
        rows.append((i, " ".join(sentence(rng).capitalize() for _ in range(4)) if good else "$$ BUY NOW!!! ## 99% OFF $$ " * 6, site, "en"))
        labels.append((i, int(good)))
    rows += [(1000, "", "good.example", "en"), (1001, "", "bad.example", "en"), (1002, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    model = train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.col("doc_id") < 300)
    found = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert len(found) == 603
    assert np.mean([found[i].kept == bool(q) for i, q in labels if i >= 300]) > 0.97
    assert found[1000].site_rate > found[1001].site_rate and found[1000].score > found[1001].score
    kept = with_good_quality(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert score_quality(docs.limit(0), model).count() == 0


def test_benchmark_items_are_found_inside_texts(spark):
    rng = np.random.default_rng(11)
    words = [f"{a}{b}" for a in PLAIN for b in PLAIN]
    items = [(i, " ".join(rng.choice(words, int(n)))) for i, n in enumerate(rng.integers(12, 90, 40))]
    changed = items[1][1].split()
    changed[0] = "another"
    filler = [" ".join(rng.choice(words, 300)) for _ in range(6)]
    rows = [(1, f"{filler[0]} {items[0][1].upper()}! {filler[1]}"), (2, f"{filler[2]} {' '.join(changed)}"), (3, filler[3]),
            (4, f"{items[5][1]}, {items[6][1]}"), (5, None), (6, ""), (7, " ".join(items[7][1].split()[:6])), (None, items[8][1]), (3, filler[3])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items + [(100, None), (101, "")], "item_id long, text string")
    found = benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (4, 5), (4, 6), (None, 8)}
    assert next(r for r in found if r.doc_id == 1).first_word == 300
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 3, 5, 6, 7]
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_long_items_with_another_opening_are_found():
    rng = np.random.default_rng(12)
    words = [f"{a}{b}" for a in PLAIN for b in PLAIN]
    items = [rng.choice(words, 2000) for _ in range(8)]
    index = BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)], 5, 0.8)
    texts = [" ".join([*rng.choice(words, 200), *item[200:]]) for item in items]
    assert [(text, item) for text, item, *_ in index.matches(texts)] == [(i, i) for i in range(8)]


def test_a_changed_middle_word_hides_no_item_wherever_it_stands():
    rng = np.random.default_rng(13)
    words = [f"{a}{b}" for a in PLAIN for b in PLAIN]
    items = [rng.choice(words, 64) for _ in range(100)]
    index = BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)], 5, 0.8)
    texts = [" ".join([*rng.choice(words, before), *item[:32], "another", *item[33:]]) for item in items for before in range(8)]
    assert [(text, item) for text, item, *_ in index.matches(texts)] == [(i, i // 8) for i in range(800)]
