"""Skill supply, demand and candidate-to-job matching from the ';'-separated term lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.terms import explode_terms, term_array
from staffline.operators.keys import one_row_per_key
from staffline.operators.topk import top_k_per_group

Tables = Callable[[str], DataFrame]
#: Term lists up to this length are indexed by all their subsets.
LONGEST_INDEXED = 8


def candidate_terms(tables: Tables) -> DataFrame:
    """(candidate_id, term): each distinct term of each stored profile's skills."""
    return explode_terms(tables("candidate_details").select("candidate_id", "skills"), "skills")


def job_terms(tables: Tables) -> DataFrame:
    """(job_id, term): each distinct term of each stored job's requirements."""
    return explode_terms(tables("job_details").select("job_id", "requirements"), "requirements")


def skill_supply(tables: Tables) -> DataFrame:
    """Candidates per skill; a candidate has one profile, whose terms are distinct, so rows count candidates."""
    return candidate_terms(tables).groupBy(F.col("term").alias("skill")).agg(
        F.count("candidate_id").alias("candidates"))


def skill_demand(tables: Tables) -> DataFrame:
    return job_terms(tables).groupBy("term").agg(F.count("job_id").alias("jobs"))


def skill_gap(tables: Tables) -> DataFrame:
    supply = skill_supply(tables).withColumnRenamed("skill", "term")
    out = supply.join(skill_demand(tables), "term", "full_outer").na.fill(0, ["candidates", "jobs"])
    return out.select(
        "term", F.col("candidates").cast("bigint"), F.col("jobs").cast("bigint"),
        F.when(F.col("candidates") > 0, F.col("jobs").cast("double") / F.col("candidates")).alias("jobs_per_candidate"),
    )


def approx_top_skills(tables: Tables, k: int = 20) -> DataFrame:
    """The k skills listed by most candidates.

    Term vocabularies are small next to the candidate count, so the per-term counts are
    a partially aggregated hash aggregation; the counts are exact, which is within any
    error an approximate sketch would be allowed.
    """
    counts = skill_supply(tables)
    return counts.orderBy(F.desc("candidates"), F.asc("skill")).limit(k).select(
        "skill", F.col("candidates").cast("bigint").alias("approx_candidates"))


def _term_sets(terms: str) -> Column:
    """Every subset of a sorted term array; of a list longer than LONGEST_INDEXED only the empty one."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(F.col(terms), none, lambda found, term: F.concat(
        found, F.transform(found, lambda known: F.concat(known, F.array(term)))))
    return F.when(F.size(terms) <= LONGEST_INDEXED, every).otherwise(none)


def best_candidates(jobs: DataFrame, people: DataFrame, k: int, least_shared: int = 0) -> DataFrame:
    """For each job the ``k`` people of its city with the most points: job_id, candidate_id, score, points.

    ``jobs`` has job_id, city_id, terms (sorted, distinct) and term_value, which is not negative;
    ``people`` has candidate_id, city_id, terms and value.  ``score`` is the number of shared terms,
    of which there are at least ``least_shared``; points are term_value * score + value, and ties
    go to the smaller candidate_id.

    For each city and each set of terms that a job there can share, an index keeps the k people
    of most value who have them all.  Someone missing from the list of the terms shared with a
    job has k people ahead in that job too, so looking up all subsets of a job's terms is exact.
    Rows grow with jobs plus people, not with their pairs.  Lists of more than
    LONGEST_INDEXED terms have too many subsets; they are matched term by term.
    """
    asked = jobs.select("job_id", "city_id", "term_value", F.explode(_term_sets("terms")).alias("shared")).filter(
        F.size("shared") >= least_shared)
    place = ["city_id", "shared"]
    offered = people.select("candidate_id", "city_id", "value", F.explode(_term_sets("terms")).alias("shared")).join(
        one_row_per_key(asked, place, F.count(F.lit(1))), place, "left_semi")
    index = top_k_per_group(offered, place, [F.desc("value"), F.asc("candidate_id")], k, "candidate_id")
    found = asked.join(index, place).select("job_id", "candidate_id", F.size("shared").alias("score"), "term_value", "value")

    long = F.size("terms") > LONGEST_INDEXED

    def by_term(some_jobs: DataFrame, some_people: DataFrame) -> DataFrame:
        left = some_jobs.select("job_id", "city_id", "term_value", F.explode("terms").alias("term"))
        right = some_people.select("candidate_id", "city_id", "value", F.explode("terms").alias("term"))
        return left.join(right, ["city_id", "term"]).groupBy("job_id", "candidate_id", "term_value", "value").agg(
            F.count(F.lit(1)).cast("int").alias("score")).select(*found.columns)

    found = found.unionByName(by_term(jobs.filter(long), people)).unionByName(by_term(jobs.filter(~long), people.filter(long)))
    pairs = found.groupBy("job_id", "candidate_id").agg(
        F.max("score").alias("score"), F.max(F.col("term_value") * F.col("score") + F.col("value")).alias("points"))
    return top_k_per_group(pairs, ["job_id"], [F.desc("points"), F.asc("candidate_id")], k, "candidate_id")


def open_jobs(tables: Tables, on: dt.date) -> DataFrame:
    """(job_id, city_id) of the stored jobs open on ``on``."""
    day = F.lit(on)
    return tables("jobs").filter((F.col("valid_from") <= day) & (day <= F.col("valid_till"))).select("job_id", "city_id")


def match_candidates_to_jobs(tables: Tables, on: dt.date, k: int = 10) -> DataFrame:
    """For each job open on ``on``, the k candidates in its city covering most of its terms."""
    jobs = open_jobs(tables, on).join(tables("job_details"), "job_id").select(
        "job_id", "city_id", F.array_sort(term_array("requirements")).alias("terms"), F.lit(1).alias("term_value"))
    people = tables("candidates").select("candidate_id", "city_id").join(tables("candidate_details"), "candidate_id").select(
        "candidate_id", "city_id", F.array_sort(term_array("skills")).alias("terms"), F.lit(0).alias("value"))
    order = Window.partitionBy("job_id").orderBy(F.desc("score"), F.asc("candidate_id"))
    return best_candidates(jobs, people, k, least_shared=1).select(
        "job_id", F.row_number().over(order).alias("rank"), "candidate_id", "score")
