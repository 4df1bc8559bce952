"""Near-duplicate texts and vectors against comparisons of every pair."""

import re

import numpy as np
import pytest

from staffline.llm.embedding_duplicates import vector_duplicates
from staffline.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def smallest_linked(ids, linked):
    """The smallest id reachable from each id through ``linked`` pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: groups of near and exact copies, short texts, and rows without words."""
    rng = np.random.default_rng(3)
    rows = []
    for group in range(12):
        words = [f"w{n}" for n in rng.integers(0, 400, 60)]
        for _ in range(rng.integers(1, 9)):
            copy = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 3)):
                copy[at] = "CHANGED"
            rows.append((len(rows) + 1, " ".join(copy)))
    more = [None, "", " \n\t", "one", "One", "two words", "two  words", "x " * 3000]
    return rows + [(len(rows) + 1 + i, t) for i, t in enumerate(more)]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_text_groups_equal_brute_force(spark, texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = smallest_linked(sets, linked)
    # Extra columns carry names that the operator might use itself.
    docs = spark.createDataFrame([(i, t, 1, "x", i) for i, t in texts], "doc_id long, text string, rep int, part string, node long")
    got = {tuple(r) for r in near_duplicate_groups(docs, shingle_words=size, percent=percent).collect()}
    assert got == {(i, len(sets[i]), least[i], least[i] == i) for i in sets}
    assert len(set(least.values())) < len(least)


def test_text_groups_of_odd_tables(spark):
    schema = "doc_id long, text string, lang string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    text = "a text of several words that is repeated here"
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "en"), (None, text, None), (2, text, "en"), (3, None, "en")], schema)
    rows = sorted(map(str, near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect()))
    assert len(rows) == 5 and sum("kept=True" in r for r in rows) == 4
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(30):
        centre = rng.standard_normal(16)
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), (centre + 0.25 * rng.standard_normal(16)).tolist(), int(group % 3)))
    usable = len(rows)
    for vector, label in [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), (rows[0][1], None), ([], 1)]:
        rows.append((len(rows), vector, label))
    rows.append((len(rows), [3 * x for x in rows[1][1]], rows[1][2]))
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in [*rows[:usable], rows[-1]]}
    label = {i: l for i, _, l in rows}
    linked = [(a, b) for a in units for b in units if a < b and label[a] == label[b] and units[a] @ units[b] >= 0.93]
    least = smallest_linked(range(len(rows)), linked)
    links = np.bincount(np.array(linked).ravel(), minlength=len(rows))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, bucket int")
    got = {tuple(r) for r in vector_duplicates(frame).collect()}
    want = {(i, int(links[i]), least[i], least[i] == i) for i in range(len(rows))}
    assert len(got & want) >= 0.97 * len(want)
    assert sum(r[1] for r in got) >= 0.97 * links.sum() > 50
    assert all(r[1] <= links[r[0]] for r in got)  # never a link below the limit
    assert vector_duplicates(frame.limit(0)).count() == 0
