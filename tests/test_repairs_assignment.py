"""Name repairs against all pairs of one birth date, and assignments searched for pairs that would both gain."""

import datetime as dt
import random

from helpers import make_feeds
from staffline.plans import assignment, repairs

PEOPLE = "candidate_id int, first_name string, last_name string, birth_date date"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_suggestions_equal_all_pairs_compared(spark):
    rng = random.Random(4)
    days = [dt.date(1990, 1, d) for d in (1, 2, 3)]
    letters = "abé ñ🙂"  # invented names with accents, blanks and a letter of four bytes
    people = [(i, "".join(rng.choices(letters, k=rng.randint(0, 5))), "".join(rng.choices(letters, k=rng.randint(0, 6))), rng.choice(days))
              for i in range(150)]
    people += [(200, "Renée", "Smith", days[0]), (201, "RENEE", "Smith", days[0]), (202, "Renée", "Smyth", days[0])]
    asked = [("".join(rng.choices(letters, k=rng.randint(0, 5))), "".join(rng.choices(letters, k=rng.randint(0, 6))), str(rng.choice(days)))
             for _ in range(200)] + [("Rene", "Smith", "1990-01-01"), (None, "Smith", "1990-01-01"), ("Renée", None, "1990-01-01"),
                                     ("renée", "smith", "1990-01-01"), ("Renée", "Smitt", "1990-1-1"), ("Renée", "Smitt", None), ("Rene", "Smith", "1991-01-01")]
    row = ["candidate_first_name", "candidate_last_name", "candidate_birth_date"]
    feeds = make_feeds(spark, application_feed=[dict(zip(row, a), feed_row_id=i) for i, a in enumerate(asked)],
                       offer_feed=[dict(zip(row, asked[0]), feed_row_id=7), dict(zip(row, asked[0]), feed_row_id=7)])
    feeds._raw["offer_feed"] = feeds._raw["offer_feed"].drop("received_at").crossJoin(feeds._raw["offer_feed"].select("received_at").limit(1))
    tables = {"candidates": spark.createDataFrame(people, PEOPLE)}
    want = set()
    for table, rows in (("application_feed", enumerate(asked)), ("offer_feed", [(7, asked[0])])):
        for i, (first, last, born) in rows:
            if None in (first, last, born) or born == "1990-1-1":
                continue
            near = [(edits(f"{first} {last}".upper(), f"{f} {l}".upper()), c) for c, f, l, b in people if str(b) == born]
            best = min(near, default=(9,))[0]
            want |= {(table, i, c, n) for n, c in near if n == best and 0 < best <= 2}
    found = repairs.suggest_candidate_repairs(feeds, tables.__getitem__).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == want and len(want) > 100


def _market(spark, jobs, people):
    day = dt.date(2024, 6, 30)
    return {
        "jobs": spark.createDataFrame([(j, city, day, day) for j, city, _ in jobs], "job_id int, city_id int, valid_from date, valid_till date"),
        "job_details": spark.createDataFrame([(j, ";".join(t)) for j, _, t in jobs], "job_id int, requirements string"),
        "candidates": spark.createDataFrame([(c, city) for c, city, _ in people], "candidate_id int, city_id int"),
        "candidate_details": spark.createDataFrame([(c, "; ".join(t).upper()) for c, _, t in people], "candidate_id int, skills string"),
    }.__getitem__, day


def test_no_job_and_candidate_would_both_gain(spark):
    rng = random.Random(2)
    terms = [f"t{i}" for i in range(12)]
    jobs = [(i, rng.randint(1, 2), rng.sample(terms, rng.randint(0, 5))) for i in range(60)] + [(90, 1, terms)]
    people = [(i, rng.randint(1, 3), rng.sample(terms, rng.randint(0, 4))) for i in range(50)] + [(91, 1, terms), (92, 2, terms[:10])]
    tables, day = _market(spark, jobs, people)
    found = assignment.assign_candidates_to_jobs(tables, day).collect()
    job_got, person_got = {r.job_id: r.score for r in found}, {r.candidate_id: r.score for r in found}
    assert len(found) == len(job_got) == len(person_got) > 20
    score = {(j, c): len(set(a) & set(b)) for j, at, a in jobs for c, lives, b in people if at == lives}
    assert all(r.score == score[r.job_id, r.candidate_id] > 0 for r in found)
    assert not [pair for pair, n in score.items() if n > job_got.get(pair[0], 0) and n > person_got.get(pair[1], 0)]


def test_nobody_to_assign(spark):
    tables, day = _market(spark, [(1, 1, ["a"])], [(1, 2, ["a"]), (2, 1, ["b"])])
    assert assignment.assign_candidates_to_jobs(tables, day).count() == 0
