"""Proposing one candidate for each open job, the best matches first."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.terms import term_array
from staffline.operators.materialize import materialize, stage_scope
from staffline.operators.ranks import numbered_in_group
from staffline.plans.skills import open_jobs

Tables = Callable[[str], DataFrame]
PLACE = ["city_id", "shared"]


def _longer(sets: DataFrame) -> DataFrame:
    """Each term set with one more term of its owner, from behind its last one."""
    later = F.slice("terms", F.col("_used") + 1, F.size("terms"))
    return sets.select("id", "city_id", "terms", "shared", "_used", F.posexplode(later).alias("_skipped", "_term")).select(
        "id", "city_id", "terms", F.concat("shared", F.array("_term")).alias("shared"),
        (F.col("_used") + F.col("_skipped") + 1).alias("_used"))


def common_term_sets(jobs: DataFrame, people: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each size from 1: the term sets that both a job and a person of one city have, with their owners.

    Both sides have id, city_id and terms (sorted, distinct).  A set that both sides have grows out of one that
    both have, so sets are extended term by term and dropped as soon as one side lacks them.
    """
    def begin(side: DataFrame) -> DataFrame:
        return side.select("id", "city_id", "terms", F.array().cast("array<string>").alias("shared"), F.lit(0).alias("_used"))

    found, jobs, people = [], begin(jobs), begin(people)
    while True:
        asked = materialize(_longer(jobs))
        people = materialize(_longer(people).join(asked.select(*PLACE).distinct(), PLACE, "left_semi"))
        if people.isEmpty():
            return found
        jobs = materialize(asked.join(people.select(*PLACE).distinct(), PLACE, "left_semi"))
        found.append((jobs, people))


def match_within_sets(jobs: DataFrame, people: DataFrame) -> DataFrame:
    """Pairs (job_id, candidate_id) that share a set, each owner once, until no set has both a job and a person left.

    In each round the first job of a set meets its first person, the second its second, and so on.
    Someone who meets several through different sets goes to the one of least hash.
    """
    matched = None
    while True:
        met = materialize(
            numbered_in_group(jobs, PLACE, "id", "_place").select(*PLACE, "_place", F.col("id").alias("job_id"))
            .join(numbered_in_group(people, PLACE, "id", "_place").select(*PLACE, "_place", F.col("id").alias("candidate_id")),
                  [*PLACE, "_place"])
            .select("job_id", "candidate_id", F.xxhash64("job_id", "candidate_id").alias("_order")).distinct())
        if met.isEmpty():
            return matched
        least = [met.groupBy(side).agg(F.min(F.struct("_order", "job_id", "candidate_id")).alias("_pair")).select("_pair.*")
                 for side in ("job_id", "candidate_id")]
        pairs = materialize(least[0].join(least[1], ["_order", "job_id", "candidate_id"]).select("job_id", "candidate_id"))
        matched = pairs if matched is None else matched.unionByName(pairs)
        jobs = materialize(jobs.join(pairs.select(F.col("job_id").alias("id")), "id", "left_anti"))
        people = materialize(people.join(pairs.select(F.col("candidate_id").alias("id")), "id", "left_anti"))


def assign_candidates_to_jobs(tables: Tables, on: dt.date) -> DataFrame:
    """One candidate for each job open on ``on``, from its city: job_id, candidate_id, score.

    The score is the number of the job's terms that the candidate's skills cover.  No job and candidate score
    higher with each other than both do in the result.  Scores are dealt from the highest down: once no
    unassigned pair shares a set of n terms, every remaining pair scores less than n.
    """
    spark = tables("jobs").sparkSession
    jobs = open_jobs(tables, on).join(tables("job_details"), "job_id").select(
        F.col("job_id").alias("id"), "city_id", F.array_sort(term_array("requirements")).alias("terms"))
    people = tables("candidates").select("candidate_id", "city_id").join(tables("candidate_details"), "candidate_id").select(
        F.col("candidate_id").alias("id"), "city_id", F.array_sort(term_array("skills")).alias("terms"))
    with stage_scope(spark) as scope:
        assigned = spark.createDataFrame([], "job_id int, candidate_id int, score int")
        sets = common_term_sets(jobs, people)
        for score in range(len(sets), 0, -1):
            left = [side.join(assigned.select(F.col(taken).alias("id")), "id", "left_anti")
                    for side, taken in zip(sets[score - 1], ("job_id", "candidate_id"))]
            pairs = match_within_sets(*left)
            if pairs is not None:
                assigned = materialize(assigned.unionByName(pairs.withColumn("score", F.lit(score))))
        result = materialize(assigned)
        scope.paths.pop()
    return result
