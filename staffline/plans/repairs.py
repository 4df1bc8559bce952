"""Suggesting the stored candidate that a misspelt name probably meant."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import person_key, strict_date
from staffline.operators.lookups import NOT_FOUND
from staffline.plans.loads import with_candidate
from staffline.sources.feeds import Feeds

Tables = Callable[[str], DataFrame]
NAMED_IN = ["service_orders", "application_feed", "interview_feed", "offer_feed"]
PERSON = ["candidate_first_name", "candidate_last_name", "candidate_birth_date"]


def lost_for_their_candidate(feeds: Feeds, tables: Tables) -> DataFrame:
    """Feed rows that name no stored candidate: table_name, feed_row_id, name (upper-cased) and birth_date."""
    named = None
    for feed in NAMED_IN:
        rows = feeds.raw(feed).select(F.lit(feed).alias("table_name"), "feed_row_id", *PERSON).distinct()
        named = rows if named is None else named.unionByName(rows)
    return with_candidate(named, tables, *PERSON).filter(F.col("candidate_status") == NOT_FOUND).select(
        "table_name", "feed_row_id", person_key(*PERSON[:2]).alias("name"), strict_date(PERSON[2]).alias("birth_date")).dropna()


def near_names(names: DataFrame, people: DataFrame, most: int) -> DataFrame:
    """The people whose name is within ``most`` edits of each name with the same birth date.

    ``names`` has distinct (name, birth_date), ``people`` candidate_id, stored_name and birth_date.
    Cut a stored name into one part more than there are edits, and at least one part stands unchanged in
    the other name, moved by no more characters than there are edits.  So stored names are found by
    their parts, and only those that share one are compared.
    """
    parts = most + 1

    def bounds(length: str) -> tuple:
        begin = F.floor(F.col("_part") * F.col(length) / parts).cast("int")
        return begin, F.floor((F.col("_part") + 1) * F.col(length) / parts).cast("int") - begin

    part = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("_part")
    begin, size = bounds("_length")
    indexed = people.select("*", F.length("stored_name").alias("_length"), part).withColumn(
        "_text", F.substring("stored_name", begin + 1, size))
    asked = names.select("*", F.explode(F.sequence(F.greatest(F.length("name") - most, F.lit(0)), F.length("name") + most)).alias("_length"))
    asked = asked.select("*", part).select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("_moved"))
    at = begin + F.col("_moved")
    asked = asked.filter((at >= 0) & (at + size <= F.length("name"))).withColumn(
        "_text", F.substring("name", at + 1, size)).drop("_moved").distinct()
    return (asked.join(indexed, ["birth_date", "_length", "_part", "_text"]).select("name", "birth_date", "candidate_id", "stored_name")
            .distinct().withColumn("distance", F.levenshtein("name", "stored_name")).filter(F.col("distance") <= most).drop("stored_name"))


def suggest_candidate_repairs(feeds: Feeds, tables: Tables, most: int = 2) -> DataFrame:
    """For each feed row without a stored candidate, those of the same birth date with the nearest name.

    Distance counts inserted, deleted and replaced characters of the upper-cased full names, ``most`` at
    the most; all candidates at the smallest distance are suggested.  Rows without a name or a real
    birth date, or with nobody near enough, have no suggestion.
    """
    lost = lost_for_their_candidate(feeds, tables)
    people = tables("candidates").select("candidate_id", person_key("first_name", "last_name").alias("stored_name"), "birth_date")
    near = near_names(lost.select("name", "birth_date").distinct(), people, most)
    found = near.groupBy("name", "birth_date", "distance").agg(F.collect_set("candidate_id").alias("_ids")).groupBy(
        "name", "birth_date").agg(F.min(F.struct("distance", "_ids")).alias("_nearest"))
    return lost.join(found, ["name", "birth_date"]).select(
        "table_name", "feed_row_id", F.explode("_nearest._ids").alias("candidate_id"), F.col("_nearest.distance").alias("distance"))
