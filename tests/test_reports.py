"""Reports on the stored tables against plain-Python versions over the row-by-row model."""

import collections
import datetime as dt
import random
import re
import statistics

import sequential_model
from staffline.plans import  skills

D2 = dt.date(2024, 6, 30)


def as_set(df, cols):
    out = set()
    for r in df.collect():
        out.add(tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in cols))
    return out


def by(rows, key):
    return {r[key]: r for r in rows}


def terms(text):
    return {t.strip(" ").lower() for t in text.split(";")} - {""}


def test_best_candidates_equal_all_pairs(spark):
    """Random lists, some too long to index, with repeated values and people without terms."""
    rng = random.Random(5)
    vocabulary = [f"t{i:02}" for i in range(14)]

    def some(most):
        return sorted(rng.sample(vocabulary, rng.randint(0, most)))

    jobs = [(j, rng.randint(1, 2), some(4 if j % 5 else 12), rng.choice([0.0, 0.5, 1.0])) for j in range(30)]
    people = [(c, rng.randint(1, 2), some(5 if c % 9 else 13), float(rng.randint(0, 3))) for c in range(150)]
    for least in (0, 1):
        expected = set()
        for j, city, terms, worth in jobs:
            shared = [(c, len(set(terms) & set(has)), value) for c, at, has, value in people if at == city]
            ranked = sorted((-(worth * n + value), c, n) for c, n, value in shared if n >= least)
            expected |= {(j, c, -points) for points, c, _ in ranked[:7]}
        got = skills.best_candidates(
            spark.createDataFrame(jobs, "job_id int, city_id int, terms array<string>, term_value double"),
            spark.createDataFrame(people, "candidate_id int, city_id int, terms array<string>, value double"), 7, least)
        assert as_set(got, ["job_id", "candidate_id", "points"]) == expected
